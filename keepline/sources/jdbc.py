"""JDBC reads and upserts for relational databases that support the standard MERGE statement."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, length

from keepline.session import is_local

URL_SETTING = "spark.keepline.jdbc.url"
DEFAULT_BATCH_SIZE = 100

# Strings that are indexed or compared need a bounded type. Unmapped types use their Spark type name.
_VARCHAR_TYPE = "VARCHAR(1000)"
_STANDARD_TYPES = {"double": "DOUBLE PRECISION"}
_JDBC_SMALLINT = 5

# Derby's MERGE counts the columns of both tables toward its limit of 1,012. Derby also ignores trailing spaces
# in string comparisons, so on Derby the length of a string key is included in the primary key.
_DERBY_MAX_COLUMNS = 500
_KEY_LENGTH = "_key_length"
_ARRIVAL = "_arrival"


def quoted(name: str) -> str:
    """Quote a name as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


class Database:
    """A JDBC database client. Executors transfer rows over at most `max_connections` connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections

    @classmethod
    def default(cls, spark: SparkSession) -> Database:
        """Return the database at `spark.keepline.jdbc.url`, falling back to a new embedded one in local mode.

        An embedded database runs in the driver JVM, so remote executors can't reach it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:keepline-{uuid4().hex};create=true")

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=1000, **self.properties
        )

    def column_types(self, table: str) -> dict[str, str]:
        """Return the Spark type of each column, or an empty dict if the table doesn't exist."""
        with self._connect() as connection:
            jdbc_types = _declared_types(connection, table)
        if not jdbc_types:
            return {}
        # Spark widens SMALLINT to int on read, but values must still fit the database column.
        spark_types = self._reader().load(dbtable=quoted(table)).dtypes
        return {
            name: "smallint" if jdbc_types[name] == _JDBC_SMALLINT else data_type
            for name, data_type in spark_types
        }

    def column_room(self, columns: Collection[str]) -> int | None:
        """Return how many columns can be added to a table with `columns`, or None if the database has no limit."""
        with self._connect() as connection:
            limit = (
                connection.getMetaData().getMaxColumnsInTable()
                or self._is_derby
                and _DERBY_MAX_COLUMNS
            )
        return max(limit - len({*columns, _KEY_LENGTH, _ARRIVAL}), 0) if limit else None

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table, range-partitioned by its primary key if the key is an integer."""
        reader = self._reader()
        bounds_query = f'SELECT min({quoted(key)}) AS "least", max({quoted(key)}) AS "greatest" FROM {quoted(table)}'
        lower_bound, upper_bound = reader.load(
            dbtable=f"({bounds_query}) AS limits"
        ).first()
        if isinstance(lower_bound, int):
            reader.options(
                partitionColumn=key,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load(dbtable=quoted(table)).drop(_KEY_LENGTH)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key: str,
        version_columns: Sequence[str],
        insert_only: Sequence[str] = (),
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> None:
        """Upsert rows, one per primary key, after creating the table or adding any missing columns.

        A row is updated only if the incoming `version_columns` are greater, with nulls ordered first. Updates
        preserve `insert_only` columns and set columns missing from `df` to null. Executors write batches to a
        staging table that is merged in one transaction, so failed or retried tasks never affect the target table.
        """
        keys = [key]
        if self._is_derby and dict(df.dtypes)[key] == "string":
            df, keys = df.withColumn(_KEY_LENGTH, length(key)), [key, _KEY_LENGTH]
        types = {
            name: self._column_type(data_type, name == key)
            for name, data_type in df.dtypes
        }
        # Unlike `uuid()`, this differs between task attempts, and unlike an identity column it needs no lock.
        staging_df = df.withColumn(
            _ARRIVAL, expr("reflect('java.util.UUID', 'randomUUID')")
        )
        with self._connect() as connection:
            target_columns = _ensure_table(connection, table, keys, types)
            update_columns = [
                name for name in target_columns if name not in (*keys, *insert_only)
            ]
            with _staging_table(connection, types) as staging_table:
                writer = staging_df.write.options(
                    batchsize=batch_size, numPartitions=self.connections
                )
                writer.jdbc(self.url, quoted(staging_table), "append", self.properties)
                merge_sql = _merge_statement(
                    staging_table,
                    table,
                    keys,
                    list(types),
                    update_columns,
                    newer_version_condition(version_columns, dict(df.dtypes)),
                )
                _execute_transaction(
                    connection,
                    *_deduplication_statements(staging_table, keys),
                    merge_sql,
                )

    def _column_type(self, data_type: str, is_key: bool) -> str:
        if data_type != "string":
            return _STANDARD_TYPES.get(data_type, data_type.upper())
        if is_key:
            return _VARCHAR_TYPE
        return "CLOB" if self._is_derby else "TEXT"

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _execute_transaction(connection: JavaObject, *statements: str) -> None:
    jdbc_statement = connection.createStatement()
    try:
        for sql in statements:
            jdbc_statement.execute(sql)
        connection.commit()
    finally:
        jdbc_statement.close()
        connection.rollback()


def _column_definitions(types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def format_identifiers(names: Sequence[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def _key_join_condition(left: str, right: str, keys: Sequence[str]) -> str:
    return " AND ".join(f"{left}.{name} = {right}.{name}" for name in map(quoted, keys))


def _declared_types(connection: JavaObject, table: str) -> dict[str, int]:
    """Return the JDBC type code of each column in a table."""
    result_set = connection.getMetaData().getColumns(
        None, connection.getSchema(), table, None
    )
    jdbc_types = {}
    while result_set.next():
        jdbc_types[result_set.getString("COLUMN_NAME")] = result_set.getInt("DATA_TYPE")
    result_set.close()
    return jdbc_types


def _ensure_table(
    connection: JavaObject, table: str, keys: Sequence[str], types: Mapping[str, str]
) -> list[str]:
    """Create the table or add its missing columns, and return all of its column names."""
    if existing_columns := _declared_types(connection, table):
        missing_columns = (
            _column_definitions({name: data_type})
            for name, data_type in types.items()
            if name not in existing_columns
        )
        _execute_transaction(
            connection,
            *(
                f"ALTER TABLE {quoted(table)} ADD COLUMN {column}"
                for column in missing_columns
            ),
        )
    else:
        _execute_transaction(
            connection,
            f"CREATE TABLE {quoted(table)} ({_column_definitions(types)}, PRIMARY KEY ({format_identifiers(keys)}))",
        )
    return list({**existing_columns, **types})


@contextmanager
def _staging_table(connection: JavaObject, types: Mapping[str, str]) -> Iterator[str]:
    """Create a uniquely named staging table and drop it on exit."""
    name = f"incoming_{uuid4().hex}"
    columns_ddl = _column_definitions({**types, _ARRIVAL: "VARCHAR(36)"})
    _execute_transaction(connection, f"CREATE TABLE {quoted(name)} ({columns_ddl})")
    try:
        yield name
    finally:
        _execute_transaction(connection, f"DROP TABLE {quoted(name)}")


def _deduplication_statements(staging_table: str, keys: Sequence[str]) -> list[str]:
    """Build statements that delete the duplicate rows written when a task is retried after committing."""
    table = quoted(staging_table)
    row_id = quoted(_ARRIVAL)
    is_duplicate = f"{_key_join_condition('twin', table, keys)} AND twin.{row_id} < {table}.{row_id}"
    return [
        f"CREATE INDEX {quoted(staging_table + '_keys')} ON {table} ({format_identifiers([*keys, _ARRIVAL])})",
        f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {table} twin WHERE {is_duplicate})",
    ]


def newer_version_condition(
    version_columns: Sequence[str],
    spark_types: Mapping[str, str],
    incoming_alias: str = "incoming",
) -> str:
    """Build a predicate that the incoming row is newer than the stored row, comparing `version_columns` in order."""

    def column_expr(alias: str, name: str) -> str:
        column = f"{alias}.{quoted(name)}"
        return (
            f"CAST({column} AS {_VARCHAR_TYPE})"
            if spark_types[name] == "string"
            else column
        )

    condition = "1 = 0"
    for name in reversed(version_columns):
        new = column_expr(incoming_alias, name)
        old = column_expr("stored", name)
        condition = f"({new} > {old} OR {old} IS NULL AND {new} IS NOT NULL OR {new} = {old} AND {condition})"
    return condition


def _merge_statement(
    staging_table: str,
    table: str,
    keys: list[str],
    columns: list[str],
    update_columns: list[str],
    is_newer: str,
) -> str:
    incoming_columns = {name: f"incoming.{quoted(name)}" for name in columns}
    assignments = ", ".join(
        f"{quoted(name)} = {incoming_columns.get(name, 'NULL')}"
        for name in update_columns
    )
    return (
        f"MERGE INTO {quoted(table)} stored USING {quoted(staging_table)} incoming ON {_key_join_condition('stored', 'incoming', keys)}"
        f" WHEN MATCHED AND {is_newer} THEN UPDATE SET {assignments}"
        f" WHEN NOT MATCHED THEN INSERT ({format_identifiers(columns)}) VALUES ({', '.join(incoming_columns.values())})"
    )
