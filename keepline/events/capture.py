"""Capture the row changes caused by business events as a change log for downstream replication."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from keepline.cdc import encode
from keepline.events import dispatch, usage
from keepline.functions.sql import literal
from keepline.operators.keyed import union_by_name
from keepline.operators.ordered import scan_groups
from keepline.schemas import LANDING_TABLES, SUBSCRIPTIONS, USAGE, Table
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import AppendLog, Store

PARTITIONS_PER_TOPIC = 6

# Table schemas after events are applied, with widened usage columns. Sinks of a captured log must use these.
CAPTURED_TABLES = tuple(
    usage.SUMMED_USAGE if table is USAGE else table for table in LANDING_TABLES
)


def dispatch_with_log(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Dispatch events and publish the tables, plus a change record for each row that an event inserts or updates.

    Records are envelopes with before and after images, appended to one table per topic. They are partitioned
    by key and offsets follow event order, so replaying the log into `CAPTURED_TABLES` reproduces the
    target's rows, however large the usage totals become.
    """
    classified = dispatch.classify_new_events(target, events)
    lazy_versions = dispatch.row_versions(
        target, classified, loaded_at, usage.step_by_step
    )
    # Materialize the row versions so that the table and log writes don't each repeat the same shuffles.
    versions = run_concurrently(
        target.spark,
        {table: partial(materialize, df) for table, df in lazy_versions.items()},
    )
    final_versions = versions | {
        USAGE: versions[USAGE].filter("_is_last").drop("_is_last")
    }
    append_tasks = {
        encode.get_topic_name(table): partial(
            _build_topic_write, target, table, df, classified
        )
        for table, df in versions.items()
    }
    target.publish(
        dispatch.build_batch_writes(target, classified, final_versions)
        | run_concurrently(target.spark, append_tasks)
    )


def read_captured_log(store: Store) -> DataFrame:
    """Read all captured records as a single change log, including `event_id`, `row_key` and `op`."""
    return union_by_name(
        store.read(encode.get_topic_name(table)) for table in dispatch.EVENT_TABLES
    )


def _compute_offset_shift(
    target: Store, topic: str, batch: DataFrame, position_expr: str
) -> int:
    """Return the amount to add to a batch's positions so that they come after the topic's existing offsets."""
    if not target.has(topic):
        return 0
    offsets = union_by_name(
        [
            target.read(topic).select("log_offset"),
            batch.selectExpr(f"{position_expr} AS position"),
        ]
    )
    return offsets.selectExpr(
        "greatest(max(log_offset) + 1 - min(position), 0)"
    ).first()[0]


def _build_topic_write(
    target: Store, table: Table, versions: DataFrame, decided: DataFrame
) -> AppendLog:
    topic = encode.get_topic_name(table)
    changes = versions.selectExpr("*", f"{literal(topic)} AS topic")
    if table is SUBSCRIPTIONS:
        # One churn event can end several subscriptions, so the event id alone is not a unique offset.
        changes = scan_groups(
            changes, ["topic"], ["_event_id", table.key], totals={"_place": "1"}
        )
        offset_expr = f"_place + {_compute_offset_shift(target, topic, decided, '1L')}"
    else:
        offset_expr = (
            f"_event_id + {_compute_offset_shift(target, topic, decided, 'event_id')}"
        )
    captured_table = CAPTURED_TABLES[LANDING_TABLES.index(table)]
    records = changes.selectExpr(
        f"{offset_expr} AS log_offset",
        "topic",
        f"pmod(hash({table.key}), {PARTITIONS_PER_TOPIC}) AS log_partition",
        "timestamp_millis(_cdc_ts) AS logged_at",
        *encode.record_columns(
            captured_table,
            "_cdc_op",
            "_cdc_ts",
            "_before" if "_before" in changes.columns else "NULL",
        ),
        "_event_id AS event_id",
        f"CAST({table.key} AS string) AS row_key",
        "_cdc_op AS op",
    )
    return AppendLog(records)
