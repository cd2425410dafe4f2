"""CDC source: publish the initial snapshot and one feed of flattened records per table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from keepline.cdc import encode
from keepline.cdc.decode import POSITION, decode, filter_by_topic, decode_valid_changes
from keepline.cdc.sink import DEAD_LETTERS, new_dead_letters
from keepline.functions.sql import literal
from keepline.operators.keyed import last_per_key, union_by_name
from keepline.operators.sizing import in_small_tasks
from keepline.plans.staging import exclude_deleted
from keepline.schemas import LANDING_TABLES, Table
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Replace, Store

# Records repeat their schema, so file size is a poor estimate of the uncompressed text that a task has to sort.
TEXT_BYTES_PER_TASK = 2**26


def get_feed_name(table: Table) -> str:
    """Return the name under which a table's flattened records are stored."""
    return f"feed.{table.name}"


def publish_snapshot(
    source: Store,
    target: Store,
    snapshot_time: datetime,
    tables: Sequence[Table] = LANDING_TABLES,
    topic_prefix: str = encode.TOPIC_PREFIX,
) -> DataFrame:
    """Publish each non-deleted row as a change record with op `r`, without a shuffle, and return all records.

    Each topic is written to a target table of the same name, which is overwritten on rerun.
    """

    def build_snapshot_records(table: Table, topic: str) -> DataFrame:
        return exclude_deleted(source.read(table.name)).selectExpr(
            f"{literal(topic)} AS topic",
            f"CAST({table.key} AS string) AS row_key",
            "'r' AS op",
            (
                "customer_id"
                if "customer_id" in table.columns
                else "CAST(NULL AS string) AS customer_id"
            ),
            *encode.record_columns(
                table, "'r'", f"unix_millis({literal(snapshot_time)})"
            ),
        )

    topics = {encode.get_topic_name(table, topic_prefix): table for table in tables}
    target.publish(
        {
            topic: Replace(build_snapshot_records(table, topic))
            for topic, table in topics.items()
        }
    )
    return union_by_name(map(target.read, topics))


def publish_feeds(
    log: DataFrame, target: Store, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Flatten and deduplicate a log's changes, append them to one feed per selected table, and return the feeds.

    A delete is emitted as its last row image marked `__deleted`. Tombstones pass through so that consumers
    can drop the key during compaction. Invalid records go to the dead-letter table.
    """
    filtered_log = filter_by_topic(log, tables)
    decoded = decode(filtered_log, tables)
    change_exprs = {
        "op": "op",
        "is_deleted": "op = 'd'",
        "ts_ms": "ts_ms",
        "customer_id": "row.customer_id",
    }
    flattened = encode.with_flat_value(decoded).selectExpr(
        *("topic", "log_partition", "log_offset", "table_name", "row_key"),
        "record_value IS NULL AS is_tombstone",
        *(
            f"IF(is_valid, {expr}, NULL) AS {name}"
            for name, expr in change_exprs.items()
        ),
        *("flat_value", "logged_at", "record_key", "reason"),
        "IF(is_valid, NULL, record_value) AS record_value",
    )
    (text_bytes,) = filtered_log.selectExpr(
        "sum(octet_length(concat_ws('', topic, record_key, record_value)))"
    ).first()
    with in_small_tasks(log.sparkSession, 1 + (text_bytes or 0) // TEXT_BYTES_PER_TASK):
        # Repartition first to avoid a sort in the scan tasks. A single sort then deduplicates and clusters by table.
        deduplicated = flattened.repartition(*POSITION).dropDuplicates(
            ["table_name", *POSITION]
        )
        records = materialize(deduplicated, cluster_by="table_name")

    def build_feed_append(table: Table) -> Append:
        table_records = records.filter(
            f"table_name = {literal(table.name)} AND reason IS NULL"
        ).drop("reason", "record_value")
        return Append(
            target.unseen(get_feed_name(table), table_records, POSITION).select(
                *table_records.columns
            ),
            "log_offset",
        )

    feed_writes = {get_feed_name(table): build_feed_append(table) for table in tables}
    target.publish({**feed_writes, DEAD_LETTERS: new_dead_letters(target, records)})
    return union_by_name(map(target.read, feed_writes))


def compact_log(log: DataFrame, tables: Sequence[Table] = LANDING_TABLES) -> DataFrame:
    """Return the latest valid record per key, unchanged. Replaying these produces the same tables as the full log."""
    changes = decode_valid_changes(log, tables).selectExpr(
        "table_name", "row_key", *log.columns
    )
    return last_per_key(changes, ["table_name", "row_key"], POSITION).selectExpr(
        *log.columns
    )
