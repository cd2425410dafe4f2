"""Tests for database selection and for writing to a SQLite file shared by all executors."""

import sqlite3
from contextlib import closing
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from keepline.catalog import QUERIES
from keepline.cdc.expected_sql import RELATIONAL_SINK
from keepline.sources import sqlite
from keepline.sources.jdbc import URL_SETTING, Database
from keepline.sources.scratch import scratch_folder
from keepline.sources.sqlite import SqliteDatabase, open_database
from keepline.streaming.expected_sql import RELATIONAL_SINK_STREAM
from tests.support.compare import assert_same_rows, collect_rows, run_sql

SINKS = {
    "relational_sink": RELATIONAL_SINK,
    "relational_sink_stream": RELATIONAL_SINK_STREAM,
}


@pytest.fixture
def database(spark, tmp_path):
    return SqliteDatabase(spark, tmp_path / "100% odd?.sqlite", rows_per_read=500)


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the session with its scratch space initialized and a fake non-local master URL."""
    scratch_folder(spark, "shared")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    return spark


@pytest.mark.parametrize("name", SINKS)
def test_sink_runs_on_cluster_without_jdbc_url(cluster, awkward_dir, name):
    assert_same_rows(
        collect_rows(QUERIES[name](cluster, awkward_dir)),
        run_sql(SINKS[name], awkward_dir),
    )


@pytest.mark.parametrize("name", SINKS)
def test_sink_writes_to_explicit_jdbc_url(spark, data_dir, name):
    jdbc_db = Database.default(spark)
    assert_same_rows(
        collect_rows(QUERIES[name](spark, data_dir, jdbc_db.url)),
        run_sql(SINKS[name], data_dir),
    )
    assert jdbc_db.column_types("support_tickets")["ticket_id"] == "bigint"


def test_open_database_prefers_explicit_url_then_config_then_sqlite(spark):
    session = spark.newSession()
    assert isinstance(open_database(session), SqliteDatabase)
    session.conf.set(URL_SETTING, "jdbc:derby:memory:set")
    assert open_database(session).url == "jdbc:derby:memory:set"
    assert (
        open_database(session, "jdbc:derby:memory:passed").url
        == "jdbc:derby:memory:passed"
    )


def test_cluster_without_mounted_scratch_folder_requires_jdbc_url(cluster, monkeypatch):
    monkeypatch.setattr(
        sqlite, "scratch_folder", Mock(return_value="hdfs://cluster.invalid/scratch")
    )
    with pytest.raises(RuntimeError, match=URL_SETTING):
        open_database(cluster)


def test_round_trip_preserves_values_and_types(spark, database):
    exprs = {
        "big": "9223372036854775807",
        "small": "smallint(-32768)",
        "flag": "true",
        "exact": "99999999999999999999.000000000000000010",
        "not_a_number": "double('NaN')",
        "minus_zero": "double('-0.0')",
        "third": "1D / 3",
        "moment": "timestamp_micros(-1)",
        "digits": "'007'",
        "text": "' Ab' || char(0) || repeat('ル😀', 40000) || ' '",
        "rowid": "-5",
    }
    df = spark.range(2).selectExpr(
        "id", *(f"IF(id = 0, {expr}, NULL) AS {name}" for name, expr in exprs.items())
    )
    database.upsert(df, "values", "id", ["big"])
    stored_df = database.read("values", "id")
    assert stored_df.dtypes == df.dtypes
    assert repr(collect_rows(stored_df.orderBy("id"))) == repr(collect_rows(df))


@pytest.mark.parametrize("batch_size", [1, 100])
def test_concurrent_upserts_keep_latest_row_per_key(spark, database, batch_size):
    df = spark.range(0, 6000, 1, 8).selectExpr("id % 1500 AS key", "id AS version")
    for _ in range(2):
        database.upsert(df, "numbers", "key", ["version"], batch_size=batch_size)
        assert sorted(database.read("numbers", "key").collect()) == [
            (n, n + 4500) for n in range(1500)
        ]


def test_newer_version_updates_all_except_insert_only_columns(spark, database):
    def upsert(extra_column, *rows):
        updates_df = spark.createDataFrame(
            rows, f"key string, version int, first string, {extra_column} string"
        )
        database.upsert(updates_df, "notes", "key", ["version"], ["first"])

    upsert("old", ("a", None, "one", "x"), ("a ", 5, "one", "x"), ("A", 5, "one", "x"))
    upsert(
        "new",
        ("a", 1, "two", "y"),
        ("a ", 4, "two", "y"),
        ("A", 5, "two", "y"),
        ("b", 1, "two", "y"),
    )
    assert sorted(database.read("notes", "key").collect()) == [
        ("A", 5, "one", "x", None),
        ("a", 1, "one", None, "y"),
        ("a ", 5, "one", "x", None),
        ("b", 1, "two", None, "y"),
    ]


def test_failed_task_rolls_back_its_writes(spark, tmp_path):
    database = SqliteDatabase(spark, tmp_path / "strict.sqlite")
    df = spark.range(0, 300, 1, 1)
    with closing(sqlite3.connect(tmp_path / "strict.sqlite")) as connection:
        connection.execute(
            "CREATE TABLE numbers (id BIGINT PRIMARY KEY CHECK (id < 299), version INT)"
        )
    with pytest.raises(PythonException, match="CHECK constraint failed"):
        database.upsert(
            df.selectExpr("id", "1 AS version"), "numbers", "id", ["version"]
        )
    assert database.read("numbers", "id").collect() == []


def test_upsert_rejects_null_key(spark, database):
    with pytest.raises(PythonException, match="NOT NULL constraint failed"):
        database.upsert(
            spark.sql("SELECT int(NULL) AS id, 1 AS version"),
            "numbers",
            "id",
            ["version"],
        )


def test_read_with_string_keys_bounds_partition_size(spark, database):
    database.upsert(
        spark.range(2000).selectExpr("'C' || id AS key", "id"), "names", "key", ["id"]
    )
    sizes = [
        size
        for _, size in database.read("names", "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (sum(sizes), max(sizes)) == (2000, 500)
