"""CDC sink: apply a change log to Parquet tables or a relational database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from keepline.cdc import evolve
from keepline.cdc.decode import (
    POSITION,
    POSITION_COLUMNS,
    to_landing_rows,
    decode,
    deduplicate_records,
    image_columns,
    filter_by_topic,
)
from keepline.cdc.merge import merge_changes
from keepline.functions.sql import literal
from keepline.operators.keyed import empty, last_per_key, union_by_name
from keepline.plans.staging import exclude_deleted
from keepline.schemas import EVENT_COLUMNS, LANDING_TABLES, Table
from keepline.session import run_concurrently
from keepline.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Replace, Store, Upsert

DEAD_LETTERS = "dead_letters"

_NO_POSITION = [
    f"CAST(NULL AS {data_type}) AS {name}"
    for name, data_type in zip(POSITION_COLUMNS, ("bigint", "int", "string"))
]


def prepare_batch(
    log: DataFrame, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Decode a change log for merging, setting each record's `destination` to its table or the dead-letter table.

    Only invalid records retain their raw key and value, so the result is much smaller than the log.
    """
    decoded = decode(
        filter_by_topic(log, tables).filter("record_value IS NOT NULL"), tables
    )
    return evolve.with_added_members(decoded).selectExpr(
        f"IF(is_valid, table_name, {literal(DEAD_LETTERS)}) AS destination",
        *POSITION,
        *(
            "table_name",
            "row_key",
            "op",
            "ts_ms",
            "row",
            "added",
            "is_envelope",
            "schema_json",
            "reason",
        ),
        *(
            f"IF(is_valid, NULL, {column}) AS {column}"
            for column in ("record_key", "record_value")
        ),
    )


def new_dead_letters(target: Store, decoded: DataFrame) -> Append:
    """Build an append of the invalid records that are not already in the dead-letter table."""
    invalid = deduplicate_records(
        decoded.filter("reason IS NOT NULL"), "reason", "record_key", "record_value"
    )
    return Append(
        target.unseen(DEAD_LETTERS, invalid, POSITION).select(*invalid.columns),
        "log_offset",
    )


def _get_table_changes(
    table: Table,
    existing: DataFrame,
    batch: DataFrame,
    added_columns: evolve.AddedColumns,
    loaded_at: datetime,
) -> DataFrame:
    changes = to_landing_rows(
        _filter_by_destination(batch, table.name), table, loaded_at, "added"
    )
    return evolve.evolve_schema(
        changes, added_columns.get(table.name, {}), dict(existing.dtypes)
    )


def _filter_by_destination(batch: DataFrame, destination: str) -> DataFrame:
    return batch.filter(f"destination = {literal(destination)}")


def land_batch(
    target: Store,
    batch: DataFrame,
    loaded_at: datetime,
    tables: Sequence[Table] = LANDING_TABLES,
) -> None:
    """Stage the upserts and dead letters for a materialized batch from `prepare_batch`.

    Missing tables are created and new columns are added. Unaffected partitions are not rewritten.
    """
    added_columns = evolve.find_added_columns(batch)

    def build_upsert(table: Table) -> Upsert:
        keys = _filter_by_destination(batch, table.name).selectExpr(
            image_columns(table)[0]
        )
        existing = target.matching(table.name, keys, [table.key])
        changes = _get_table_changes(table, existing, batch, added_columns, loaded_at)
        return Upsert(
            merge_changes(existing, changes, table.key),
            [table.key],
            replacing=keys.distinct(),
        )

    tables_to_write = [
        table
        for table in tables
        if table.name in added_columns or not target.has(table.name)
    ]
    writes = run_concurrently(
        target.spark,
        {table.name: partial(build_upsert, table) for table in tables_to_write},
    )
    target.stage(
        {
            **writes,
            DEAD_LETTERS: new_dead_letters(
                target, _filter_by_destination(batch, DEAD_LETTERS)
            ),
        }
    )


def _rewrite_tables(
    target: Store,
    batch: DataFrame,
    added_columns: evolve.AddedColumns,
    loaded_at: datetime,
    tables: Sequence[Table],
) -> None:
    def build_replace(table: Table) -> Replace:
        existing = target.read_or_empty(table.name)
        return Replace(
            merge_changes(
                existing,
                _get_table_changes(table, existing, batch, added_columns, loaded_at),
                table.key,
            )
        )

    writes = run_concurrently(
        target.spark, {table.name: partial(build_replace, table) for table in tables}
    )
    target.publish(
        {
            **writes,
            DEAD_LETTERS: new_dead_letters(
                target, _filter_by_destination(batch, DEAD_LETTERS)
            ),
        }
    )


def replay_log(
    log: DataFrame,
    target: Store,
    loaded_at: datetime,
    tables: Sequence[Table] = LANDING_TABLES,
) -> None:
    """Merge a full change log into the tables and publish each as a single directory, along with the dead letters.

    Missing tables are created and new columns are added.
    """
    batch = materialize(prepare_batch(log, tables), cluster_by="destination")
    _rewrite_tables(target, batch, evolve.find_added_columns(batch), loaded_at, tables)


def evolve_table_schemas(
    log: DataFrame, target: Store, loaded_at: datetime
) -> DataFrame:
    """Replay a log into only the tables that gain columns, and return each row's values for the new columns."""
    batch = materialize(prepare_batch(log), cluster_by="destination")
    added_columns = evolve.find_added_columns(batch)
    evolved_tables = [
        table for table in LANDING_TABLES if added_columns.get(table.name)
    ]
    _rewrite_tables(target, batch, added_columns, loaded_at, evolved_tables)
    added_values = (
        evolve.get_added_values(
            target.read(table.name),
            _filter_by_destination(batch, table.name),
            table,
            added_columns[table.name],
        )
        for table in evolved_tables
    )
    return union_by_name(
        [empty(target.spark, evolve.ADDED_VALUES_SCHEMA), *added_values]
    )


def load_snapshot(
    source_rows: DataFrame, table: Table, replica: Store, loaded_at: datetime
) -> None:
    """Merge a table snapshot into a replica, creating the table if it does not exist.

    Snapshot rows have no log position, so change records take precedence regardless of arrival order.
    """
    snapshot = exclude_deleted(source_rows).selectExpr(
        *table.columns,
        "'r' AS _cdc_op",
        "_cdc_ts",
        f"{literal(loaded_at)} AS _loaded_at",
        *_NO_POSITION,
    )
    if replica.has(table.name):
        snapshot = merge_changes(replica.read(table.name), snapshot, table.key)
    replica.publish({table.name: Replace(snapshot)})


def seed_database(
    df: DataFrame,
    table: Table,
    database: Database,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Copy a landing table into a database without overwriting existing rows."""
    seed_rows = (
        df if POSITION_COLUMNS[0] in df.columns else df.selectExpr("*", *_NO_POSITION)
    )
    database.upsert(
        _to_database_rows(seed_rows),
        table.name,
        table.key,
        POSITION_COLUMNS,
        batch_size=batch_size,
    )


def _to_database_rows(df: DataFrame) -> DataFrame:
    json_columns = {
        name: to_json(name) for name in df.columns if name == evolve.UNCASTABLE_VALUES
    }
    return df.withColumns(json_columns).drop(*EVENT_COLUMNS)


def deliver(
    changes: DataFrame,
    table: Table,
    database: Database,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Deduplicate a table's changes to the latest per key in Spark, then upsert them into a database."""
    latest_changes = last_per_key(
        _to_database_rows(changes), [table.key], POSITION_COLUMNS
    )
    database.upsert(
        latest_changes,
        table.name,
        table.key,
        POSITION_COLUMNS,
        ["_loaded_at"],
        batch_size,
    )


def deliver_batch(
    target: Store,
    batch: DataFrame,
    database: Database,
    loaded_at: datetime,
    tables: Sequence[Table] = LANDING_TABLES,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Upsert a materialized batch from `prepare_batch` into a database, and stage its dead letters in the target.

    Missing tables are created and new columns are added. Delivery is idempotent.
    """
    added_columns = evolve.find_added_columns(batch)
    for table in (table for table in tables if table.name in added_columns):
        changes = to_landing_rows(
            _filter_by_destination(batch, table.name), table, loaded_at, "added"
        )
        existing_types = database.column_types(table.name)
        column_capacity = database.column_room(
            {*existing_types, *changes.columns, evolve.UNCASTABLE_VALUES}
        )
        deliver(
            evolve.evolve_schema(
                changes, added_columns[table.name], existing_types, column_capacity
            ),
            table,
            database,
            batch_size,
        )
    target.stage(
        {
            DEAD_LETTERS: new_dead_letters(
                target, _filter_by_destination(batch, DEAD_LETTERS)
            )
        }
    )


def seed_database_if_needed(
    target: Store,
    database: Database,
    tables: Sequence[Table] = LANDING_TABLES,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Seed the database from the target or its seed store, skipping tables the target has marked as seeded."""
    seeded_tables = target.notes.setdefault("seeded_in_database", [])
    for table in (table for table in tables if table.name not in seeded_tables):
        seed_database(target.read_or_empty(table.name), table, database, batch_size)
        seeded_tables.append(table.name)
        target.commit()


def read_database_table(database: Database, table: Table) -> DataFrame:
    """Read a database table in the store's format, parsing uncastable values from JSON back into a map."""
    df = database.read(table.name, table.key)
    if evolve.UNCASTABLE_VALUES not in df.columns:
        return df
    return df.withColumn(
        evolve.UNCASTABLE_VALUES,
        from_json(evolve.UNCASTABLE_VALUES, "map<string, string>"),
    )
