"""Predefined CDC queries. Jobs that write use scratch storage and read their results back from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepline.cdc import audit, evolve, history, repair, sink, source, verify
from keepline.cdc.decode import (
    deduplicate_records,
    image_columns,
    decode_table_changes,
    decode_valid_changes,
)
from keepline.cdc.merge import merge_changes
from keepline.defaults import LOAD_TIME, RESTORE_TIME, SNAPSHOT_TIME
from keepline.functions.sql import literal
from keepline.operators.keyed import union_by_name
from keepline.plans.staging import exclude_deleted, decode_epoch_columns
from keepline.schemas import (
    CHANGE_LOG,
    CUSTOMERS,
    INVOICES,
    LANDING_TABLES,
    READINGS,
    SOURCE_COPY,
    SUBSCRIPTIONS,
    TICKETS,
)
from keepline.sources.jdbc import DEFAULT_BATCH_SIZE
from keepline.sources.sqlite import open_database
from keepline.sources.store import Store


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(CHANGE_LOG)


def cdc_initial_snapshot(
    spark: SparkSession, data_dir: str, taken_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish every non-deleted row of the seven tables as a change record to bootstrap replication."""
    return source.publish_snapshot(
        Store(spark, data_dir), Store.scratch(spark), taken_at
    )


def cdc_source_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log as one feed per table, flattening envelopes, rewriting deletes and keeping tombstones."""
    return source.publish_feeds(
        _read_change_log(spark, data_dir), Store.scratch(spark)
    ).drop("logged_at", "record_key")


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest valid record per key. Replaying it produces the same tables."""
    return Store.scratch(spark).replace(
        CHANGE_LOG, source.compact_log(_read_change_log(spark, data_dir))
    )


def cdc_sink_replay(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the full log into the seven tables and return the key and audit columns of every row."""
    target = Store.scratch(spark, seed=data_dir)
    sink.replay_log(target.read(CHANGE_LOG), target, loaded_at)
    return union_by_name(
        target.read(table.name).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"CAST({table.key} AS string) AS row_key",
            *(name for name in ("customer_id", "created_at") if name in table.columns),
            *("_cdc_op", "_cdc_ts", "_loaded_at"),
        )
        for table in LANDING_TABLES
    )


def cdc_upsert_customers(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert each customer's latest change by log position and return the merged table."""
    target = Store.scratch(spark, seed=data_dir)
    changes_df = decode_table_changes(target.read(CHANGE_LOG), CUSTOMERS, loaded_at)
    merged_df = merge_changes(target.read(CUSTOMERS.name), changes_df, CUSTOMERS.key)
    return target.replace(CUSTOMERS.name, merged_df).selectExpr(
        *CUSTOMERS.landing_columns
    )


def cdc_bootstrap_invoices(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Bootstrap an invoice replica from a snapshot and subsequent changes, tagging each row with its origin."""
    store = Store(spark, data_dir)
    replica = Store.scratch(spark)
    sink.load_snapshot(store.read(INVOICES.name), INVOICES, replica, loaded_at)
    changes_df = decode_table_changes(store.read(CHANGE_LOG), INVOICES, loaded_at)
    merged_df = replica.replace(
        INVOICES.name,
        merge_changes(replica.read(INVOICES.name), changes_df, INVOICES.key),
    )
    return exclude_deleted(merged_df).selectExpr(
        *decode_epoch_columns(*INVOICES.business_columns),
        "IF(_cdc_offset IS NULL, 'snapshot', 'log') AS origin",
        "coalesce(_cdc_offset, -1) AS log_offset",
    )


def cdc_schema_evolve(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Add new columns found in the log to the table schemas and return each row's values for them."""
    target = Store.scratch(spark, seed=data_dir)
    return sink.evolve_table_schemas(target.read(CHANGE_LOG), target, loaded_at)


def relational_sink(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write the tickets and their changes to a relational database, then read the table back.

    Connects to `url` if given, otherwise to the `open_database` default.
    """
    store = Store(spark, data_dir)
    database = open_database(spark, url)
    sink.seed_database(store.read(TICKETS.name), TICKETS, database, batch_size)
    sink.deliver(
        decode_table_changes(store.read(CHANGE_LOG), TICKETS, LOAD_TIME),
        TICKETS,
        database,
        batch_size,
    )
    return database.read(TICKETS.name, TICKETS.key).selectExpr(*TICKETS.landing_columns)


def cdc_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid records to the dead-letter table and return them with their log position and reason."""
    target = Store.scratch(spark)
    target.publish(
        {
            sink.DEAD_LETTERS: sink.new_dead_letters(
                target, sink.prepare_batch(_read_change_log(spark, data_dir))
            )
        }
    )
    return target.read(sink.DEAD_LETTERS)


def cdc_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode network reading changes into typed columns, regardless of wire format."""
    changes_df = decode_valid_changes(_read_change_log(spark, data_dir), [READINGS])
    typed_df = deduplicate_records(changes_df, "op", "ts_ms", *image_columns(READINGS))
    return typed_df.selectExpr(*decode_epoch_columns(*typed_df.columns))


def cdc_subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each subscription with its validity interval (SCD Type 2)."""
    store = Store(spark, data_dir)
    tracked_columns = ("customer_id", "plan_id", "is_active", "auto_renew", "end_date")
    versions_df = history.build_version_history(
        store.read(SUBSCRIPTIONS.name),
        store.read(CHANGE_LOG),
        SUBSCRIPTIONS,
        tracked_columns,
    )
    return Store.scratch(spark).replace(
        "subscription_history",
        versions_df.selectExpr(*decode_epoch_columns(*versions_df.columns)),
    )


def cdc_tickets_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_TIME
) -> DataFrame:
    """Return the support tickets as of the given timestamp."""
    store = Store(spark, data_dir)
    tickets_df = history.restore_as_of(
        store.read(TICKETS.name), store.read(CHANGE_LOG), TICKETS, moment
    )
    return tickets_df.selectExpr(
        *decode_epoch_columns(*TICKETS.business_columns), "_cdc_offset AS log_offset"
    )


def cdc_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, distinct records, tombstones, dead letters and operations per topic, routed or not."""
    return audit.summarize_topics(_read_change_log(spark, data_dir))


def cdc_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last log offset at which each column and wire type was seen."""
    return Store.scratch(spark).replace(
        "schema_history", audit.build_schema_history(_read_change_log(spark, data_dir))
    )


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often source updates change each column, including changes to and from null."""
    return audit.count_column_changes(_read_change_log(spark, data_dir))


def cdc_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are stale because their latest change was dead-lettered."""
    return audit.find_stale_rows(_read_change_log(spark, data_dir))


def cdc_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes inconsistent with the row's previous state, which indicates lost or out-of-order events."""
    store = Store(spark, data_dir)
    return verify.find_continuity_violations(store, store.read(CHANGE_LOG))


def cdc_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ between the stored tables and the result of replaying the log."""
    store = Store(spark, data_dir)
    return verify.detect_drift_from_log(store.read(CHANGE_LOG), store)


def cdc_replica_resync(
    spark: SparkSession, data_dir: str, repaired_at: datetime = LOAD_TIME
) -> DataFrame:
    """Replay the log, resync the replica from the source copy, and return every row with its repair action."""
    replica = Store.scratch(spark, seed=data_dir)
    sink.replay_log(replica.read(CHANGE_LOG), replica, LOAD_TIME)
    repairs_df = repair.resync(replica.read(SOURCE_COPY), replica, repaired_at)
    rows_df = union_by_name(
        evolve.format_rows_as_text(replica.read(table.name), table)
        for table in LANDING_TABLES
    )
    return rows_df.join(repairs_df, ["table_name", "row_key"], "left").selectExpr(
        *rows_df.columns[:2], "coalesce(action, 'kept') AS action", *rows_df.columns[2:]
    )


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate source-to-log replication lag per table and day."""
    return audit.compute_replication_lag(_read_change_log(spark, data_dir))
