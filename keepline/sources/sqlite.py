"""Embedded relational database backed by a SQLite file in a folder shared by all executors."""

from __future__ import annotations

import sqlite3
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.functions.sql import quote
from keepline.sources.jdbc import (
    DEFAULT_BATCH_SIZE,
    URL_SETTING,
    Database,
    format_identifiers,
    newer_version_condition,
    quoted,
)
from keepline.sources.scratch import scratch_folder

ROWS_PER_READ = 2**16

_FETCH_SIZE = 1000
_LOCK_WAIT_SECONDS = 3600

# Timestamps are stored as epoch microseconds. Unlisted types are stored as text, since SQLite would round a
# decimal to a double and convert NaN to null.
_INTEGER_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint", "timestamp")


def open_database(spark: SparkSession, url: str | None = None) -> Database:
    """Open the database at a JDBC URL, falling back to `spark.keepline.jdbc.url`, then to a new scratch database.

    SQLite requires scratch space on a mounted filesystem. Any other storage uses `Database.default`.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    scheme, _, folder = scratch_folder(spark, "database").partition(":")
    return (
        SqliteDatabase(spark, Path(folder, "tables.sqlite"))
        if scheme == "file"
        else Database.default(spark)
    )


class SqliteDatabase(Database):
    """A SQLite file opened directly by each task. All hosts need it at the same path, with working file locks."""

    def __init__(
        self, spark: SparkSession, path: Path, rows_per_read: int = ROWS_PER_READ
    ):
        super().__init__(spark, path.absolute().as_uri())
        self.rows_per_read = rows_per_read
        sqlite3.connect(path).close()
        # With mode=rw, a host that can't access the file fails instead of creating a separate database.
        self._open = partial(
            sqlite3.connect,
            f"{self.url}?mode=rw",
            uri=True,
            timeout=_LOCK_WAIT_SECONDS,
            isolation_level=None,
        )

    def column_types(self, table: str) -> dict[str, str]:
        """Return the Spark type of each column, or an empty dict if the table doesn't exist."""
        with closing(self._open()) as connection:
            columns = connection.execute(
                "SELECT name, type FROM pragma_table_info(?) ORDER BY cid", [table]
            )
            return {name: _spark_type(declared_type) for name, declared_type in columns}

    def column_room(self, columns: Collection[str]) -> int:
        """Return how many columns can be added to `columns` within SQLite's column limit."""
        with closing(self._open()) as connection:
            return max(
                connection.getlimit(sqlite3.SQLITE_LIMIT_COLUMN) - len(set(columns)), 0
            )

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table in parallel by rowid range, which keeps partitions balanced regardless of key skew."""
        dtypes = self.column_types(table)
        connect = self._open
        step = self.rows_per_read
        with closing(connect()) as connection:
            (max_rowid,) = connection.execute(
                f"SELECT coalesce(max(_rowid_), 0) FROM {quoted(table)}"
            ).fetchone()
        select_sql = f"SELECT {format_identifiers(list(dtypes))} FROM {quoted(table)} WHERE _rowid_ >= ? AND _rowid_ < ?"
        schema = pa.schema(
            {
                name: "int64" if dtype in _INTEGER_TYPES else "string"
                for name, dtype in dtypes.items()
            }
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(select_sql, [start, start + step])
                    while rows := cursor.fetchmany(_FETCH_SIZE):
                        yield pa.record_batch(list(zip(*rows)), schema=schema)

        raw_df = self.spark.range(
            0, max_rowid + 1, step, max_rowid // step + 1
        ).mapInArrow(read_partition, from_arrow_schema(schema))
        return raw_df.selectExpr(
            *(_to_spark_expr(name, dtype) for name, dtype in dtypes.items())
        )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key: str,
        version: Sequence[str],
        insert_only: Sequence[str] = (),
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> None:
        """Upsert rows with the semantics of `Database.upsert`, in one transaction per task.

        Tasks batch-insert into their own staging tables in parallel; only the merges are serialized. Each task
        is atomic and idempotent, so a failed write is safe to retry.
        """
        if batch_size < 1:
            raise ValueError(f"a batch needs at least one row, not {batch_size}")
        table_columns = self._ensure_table(table, key, dict(df.dtypes))
        update_columns = [
            name for name in table_columns if name not in (key, *insert_only)
        ]
        merge_sql = _upsert_statement(
            table,
            key,
            df.columns,
            update_columns,
            newer_version_condition(version, dict(df.dtypes), "excluded"),
        )
        create_sql = f"CREATE TABLE temp.incoming ({format_identifiers(df.columns)})"
        insert_sql = (
            f"INSERT INTO temp.incoming VALUES ({', '.join('?' * len(df.columns))})"
        )
        index_sql = f"CREATE INDEX temp.incoming_keys ON incoming ({quoted(key)})"
        connect = self._open

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                connection.execute(create_sql)
                connection.execute("BEGIN")
                for batch in batches:
                    for offset in range(0, batch.num_rows, batch_size):
                        connection.executemany(
                            insert_sql,
                            zip(*batch.slice(offset, batch_size).to_pydict().values()),
                        )
                for statement in (
                    index_sql,
                    "COMMIT",
                    "BEGIN IMMEDIATE",
                    merge_sql,
                    "COMMIT",
                ):
                    connection.execute(statement)
            yield from ()

        encoded_df = df.selectExpr(
            *(_to_sqlite_expr(name, dtype) for name, dtype in df.dtypes)
        )
        encoded_df.mapInArrow(write_partition, encoded_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def _ensure_table(
        self, table: str, key: str, dtypes: Mapping[str, str]
    ) -> list[str]:
        """Create the table or add its missing columns, and return all of its column names."""
        existing_columns = self.column_types(table)
        missing_columns = {
            name: f"{quoted(name)} {_sqlite_type(dtype)}"
            for name, dtype in dtypes.items()
            if name not in existing_columns
        }
        if existing_columns:
            statements = [
                f"ALTER TABLE {quoted(table)} ADD COLUMN {column}"
                for column in missing_columns.values()
            ]
        else:
            # SQLite allows nulls in a primary key unless it is declared NOT NULL.
            missing_columns[key] += " NOT NULL PRIMARY KEY"
            statements = [
                f"CREATE TABLE {quoted(table)} ({', '.join(missing_columns.values())})"
            ]
        with closing(self._open()) as connection:
            for statement in ("BEGIN IMMEDIATE", *statements, "COMMIT"):
                connection.execute(statement)
        return [*existing_columns, *missing_columns]


def _sqlite_type(spark_type: str) -> str:
    """Return a column type that sets the SQLite type affinity and lets `_spark_type` recover the Spark type."""
    if spark_type in _INTEGER_TYPES:
        return spark_type.upper()
    return "TEXT" if spark_type == "string" else f"TEXT {spark_type.upper()}"


def _spark_type(declared_type: str) -> str:
    return declared_type.removeprefix("TEXT").strip().lower() or "string"


def _to_sqlite_expr(name: str, spark_type: str) -> str:
    column = quote(name)
    if spark_type == "timestamp":
        return f"unix_micros({column}) AS {column}"
    value = (
        f"bigint({column})"
        if spark_type in _INTEGER_TYPES
        else f"make_valid_utf8(string({column}))"
    )
    return f"{value} AS {column}"


def _to_spark_expr(name: str, spark_type: str) -> str:
    column = quote(name)
    value = (
        f"timestamp_micros({column})"
        if spark_type == "timestamp"
        else f"CAST({column} AS {spark_type})"
    )
    return f"{value} AS {column}"


def _upsert_statement(
    table: str,
    key: str,
    columns: list[str],
    update_columns: list[str],
    update_condition: str,
) -> str:
    """Build the upsert from the staging table. Rows are sorted by key so each index page is visited only once."""
    assignments = ", ".join(
        f"{name} = excluded.{name}" for name in map(quoted, update_columns)
    )
    return (
        f"INSERT INTO main.{quoted(table)} AS stored ({format_identifiers(columns)})"
        f" SELECT * FROM temp.incoming ORDER BY {quoted(key)}"
        f" ON CONFLICT ({quoted(key)}) DO UPDATE SET {assignments} WHERE {update_condition}"
    )
