"""Streaming event dispatcher.

Events must be applied in ID order, however late they arrive: a late churn event retracts the usage that followed
it. Every event is therefore stored in a journal, and a late event is processed together with the journaled events
that share its customer, ticket or email. An in-order feed never reads the journal.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepline.events import corrections, dispatch
from keepline.events.dispatch import EVENT_COUNTS, OUTCOMES
from keepline.events.feed import size_tasks_for_events
from keepline.functions.sql import literals
from keepline.operators.keyed import union_by_name
from keepline.schemas import EVENT_KINDS, INVOICES, READINGS, Table
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Store, Upsert
from keepline.streaming.runner import StreamTarget

JOURNAL = "event_journal"

logger = logging.getLogger(__name__)


def start_dispatcher(
    events: DataFrame, target: StreamTarget, clock: Callable[[], datetime]
) -> StreamingQuery:
    """Apply streamed events to the six customer tables exactly once, in event ID order.

    Each batch also publishes the outcomes, the failed events and the running counts per event type. Generated
    IDs follow arrival order, since a published row's ID is never reassigned.
    """
    return target.start(
        events, lambda store, batch_df: _apply_batch(store, batch_df, clock())
    )


def _apply_batch(store: Store, batch_df: DataFrame, loaded_at: datetime) -> None:
    with size_tasks_for_events(batch_df):
        events_df = new_events_df = materialize(
            store.unseen(OUTCOMES, batch_df, ["event_id"]).dropDuplicates(["event_id"])
        )
    min_event_id, max_event_id = new_events_df.selectExpr(
        "min(event_id)", "max(event_id)"
    ).first()
    if min_event_id is None:
        return

    rolled_back_rows = {}
    high_water_mark = store.notes.get("last_event_id", min_event_id)
    if min_event_id < high_water_mark:
        affected_df = _find_affected_events(
            store, new_events_df.filter(f"event_id < {high_water_mark}"), min_event_id
        )
        if not affected_df.isEmpty():
            events_df = union_by_name([new_events_df, affected_df])
            rolled_back_rows = corrections.roll_back_events(store, affected_df)
    decisions_df = dispatch.decide_events(store, events_df)
    versions = _build_row_versions(store, decisions_df, rolled_back_rows, loaded_at)
    undo_upsert = Upsert(
        corrections.build_undo_records(versions), ["event_id"], replacing=decisions_df
    )
    history_writes = {
        JOURNAL: Append(new_events_df, "event_id"),
        corrections.OVERWRITTEN_VALUES: undo_upsert,
    }
    writes = dispatch.build_batch_writes(store, decisions_df, versions) | history_writes
    if not rolled_back_rows:
        # Every event is new, so append instead of upserting.
        writes |= {
            name: Append(writes[name].rows, "event_id")
            for name in (OUTCOMES, corrections.OVERWRITTEN_VALUES)
        }
    store.stage(writes)
    if rolled_back_rows:
        corrections.retract_events(store, decisions_df.filter("lane = 'withdrawn'"))
    store.notes["last_event_id"] = max(high_water_mark, max_event_id)
    _log_counts(store)


def _build_row_versions(
    store: Store,
    decisions_df: DataFrame,
    rolled_back_rows: dict[Table, DataFrame],
    loaded_at: datetime,
) -> dict[Table, DataFrame]:
    """Build a batch's row versions per table. Upserted rows are materialized because they are read several times."""
    versions = dispatch.row_versions(store, decisions_df, loaded_at)
    versions |= {
        table: corrections.restore_ids_and_load_times(table, versions[table], df)
        for table, df in rolled_back_rows.items()
    }
    upsert_tables = [table for table in versions if table not in (INVOICES, READINGS)]
    return versions | run_concurrently(
        store.spark,
        {table: partial(materialize, versions[table]) for table in upsert_tables},
    )


def _find_affected_events(
    store: Store, late_events_df: DataFrame, min_event_id: int
) -> DataFrame:
    """Return the journaled events that the late events may affect, each with its `earlier_outcome`."""
    journal_df, outcomes_df = (
        store.read(name).filter(f"event_id > {min_event_id}")
        for name in (JOURNAL, OUTCOMES)
    )
    affected_df = materialize(
        corrections.find_affected_events(journal_df, late_events_df)
    )
    return materialize(
        affected_df.join(
            outcomes_df.selectExpr("event_id", "outcome AS earlier_outcome"), "event_id"
        )
    )


def _log_counts(store: Store) -> None:
    if logger.isEnabledFor(logging.INFO):
        counts_df = store.read(EVENT_COUNTS).filter(
            f"event_type IN ({literals(EVENT_KINDS)})"
        )
        logger.info(
            "events so far: %s",
            [row.asDict() for row in counts_df.take(len(EVENT_KINDS))],
        )
