"""Streaming CDC jobs: store and database sinks, periodic model refreshes and incremental revenue aggregation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepline.cdc import sink
from keepline.cdc.decode import decode_table_changes
from keepline.cdc.merge import merge_changes
from keepline.functions.numbers import amount
from keepline.functions.rules import IS_OVERDUE
from keepline.functions.sql import exprs
from keepline.operators.keyed import union_by_name
from keepline.plans.models import Models
from keepline.plans.refresh import build_marts, publish_models
from keepline.plans.staging import exclude_deleted, decode_epoch_columns
from keepline.schemas import INVOICES, LANDING_TABLES, Table
from keepline.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from keepline.sources.scratch import materialize, scratch_scope
from keepline.sources.store import Replace, Store, Upsert
from keepline.streaming.runner import StreamTarget

REFRESH_SECONDS = 300
REVENUE_TREND = "revenue_trend"

logger = logging.getLogger(__name__)


def start_sink(
    log: DataFrame,
    target: StreamTarget,
    clock: Callable[[], datetime],
    tables: Sequence[Table] = LANDING_TABLES,
) -> StreamingQuery:
    """Stream changes into the landing and dead-letter tables. `clock` supplies each batch's load timestamp."""
    prepared_df = sink.prepare_batch(log, tables)
    return target.start(
        prepared_df,
        lambda store, batch_df: sink.land_batch(store, batch_df, clock(), tables),
        "destination",
    )


def start_database_sink(
    log: DataFrame,
    target: StreamTarget,
    database: Database,
    clock: Callable[[], datetime],
    tables: Sequence[Table] = LANDING_TABLES,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamingQuery:
    """Stream changes into a relational database, initializing its tables from the target's seed.

    The target stores dead-letter records and stream progress. The database is written before a batch is committed,
    so a crash replays the batch; the log positions stored in each row make the replay idempotent.
    """
    sink.seed_database_if_needed(target.store.reopen(), database, tables, batch_size)

    def write_batch(store: Store, batch_df: DataFrame) -> None:
        sink.deliver_batch(store, batch_df, database, clock(), tables, batch_size)

    return target.start(sink.prepare_batch(log, tables), write_batch, "destination")


def follow_with_marts(
    sink_query: StreamingQuery,
    landing: Store,
    marts: Store,
    as_of: Callable[[], date],
    interval: float = REFRESH_SECONDS,
    prefix: str = "",
) -> Store:
    """Refresh all catalog models periodically while the sink runs, and once more when it terminates.

    Each refresh reads a committed snapshot of the landing tables, so it doesn't block the sink.
    It is skipped until the tables exist, and when both their version and the as-of date are unchanged.
    A failed refresh is logged, leaves the previous marts in place and is retried after the next interval;
    only a failure of the final refresh is raised. Returns the most recently published marts.
    """
    published_state = None
    try:
        while True:
            has_terminated = sink_query.awaitTermination(interval)
            try:
                landing, marts = landing.reopen(), marts.reopen()
                published_state = _refresh_marts_and_catalog(
                    Models(landing, as_of()), marts, prefix, published_state
                )
            except Exception:
                if has_terminated:
                    raise
                logger.exception(
                    "the refresh failed and will be tried again in %s seconds", interval
                )
            if has_terminated:
                return marts
    finally:
        sink_query.stop()


def _refresh_marts_and_catalog(
    models: Models, marts: Store, prefix: str, published_state: dict | None
) -> dict | None:
    """Refresh the marts and catalog if stale, and return the source version and as-of date they now reflect."""
    if not all(models.store.has(table.name) for table in LANDING_TABLES):
        return None
    source_state = {"version": models.store.version, "as_of": models.as_of.isoformat()}
    if marts.notes.get("built_from") != source_state:
        marts.notes["built_from"] = source_state
        with scratch_scope():
            build_marts(models, marts)
    if published_state != source_state:
        publish_models(models, marts, prefix)
    return source_state


def start_revenue_trend(log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `revenue_trend` incrementally, retracting the old amounts of updated and deleted invoices."""
    return target.start(decode_table_changes(log, INVOICES), _adjust_revenue)


def _adjust_revenue(store: Store, changes: DataFrame) -> None:
    """Subtract changed invoices' old values and add their new ones. Only the first batch aggregates all invoices."""
    before_df = materialize(store.matching(INVOICES.name, changes, [INVOICES.key]))
    after_df = merge_changes(before_df, changes, INVOICES.key)
    is_first_batch = not store.has(REVENUE_TREND)
    baseline_df = (
        _revenue_deltas(store.read_or_empty(INVOICES.name), 1)
        if is_first_batch
        else store.read(REVENUE_TREND)
    )
    agg_exprs = exprs(
        f"IF(sum(priced) > 0, {amount('sum(revenue)')}, NULL) AS revenue",
        *(
            f"sum({name}) AS {name}"
            for name in ("invoices", "overdue_invoices", "priced")
        ),
    )
    combined_df = union_by_name(
        [baseline_df, _revenue_deltas(before_df, -1), _revenue_deltas(after_df, 1)]
    )
    totals_df = (
        combined_df.groupBy("billing_month").agg(*agg_exprs).filter("invoices > 0")
    )
    store.stage(
        {
            INVOICES.name: Upsert(after_df, [INVOICES.key]),
            REVENUE_TREND: Replace(totals_df),
        }
    )


def _revenue_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    return exclude_deleted(invoices).selectExpr(
        *decode_epoch_columns("billing_month"),
        f"{sign} * total_amount AS revenue",
        f"{sign} AS invoices",
        f"IF({IS_OVERDUE}, {sign}, 0) AS overdue_invoices",
        f"IF(total_amount IS NULL, 0, {sign}) AS priced",
    )
