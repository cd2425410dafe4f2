"""Tests for atomic multi-table publishing and scratch table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from keepline.sources import store as stores
from keepline.sources.scratch import materialize, scratch_scope
from keepline.sources.store import Append, AppendLog, Replace, Store, Upsert
from tests.support.tables import write_tables


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def values(spark, rows_sql, columns="key, value"):
    return spark.sql(f"VALUES {rows_sql} AS given({columns})")


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish(
        {
            "a": Replace(values(spark, "(1, 'old')")),
            "b": Replace(values(spark, "(1, 'old')")),
        }
    )
    failing_df = spark.range(1).selectExpr(
        "id AS key", "CAST(raise_error('disk full') AS string) AS value"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.publish(
            {"a": Replace(values(spark, "(1, 'new')")), "b": Replace(failing_df)}
        )
    assert [collect_sorted_tuples(store.reopen().read(name)) for name in "ab"] == [
        [(1, "old")]
    ] * 2


def test_reader_keeps_snapshot_and_conflicting_commit_fails(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.replace("a", values(spark, "(1, 'old')"))
    reader = writer.reopen()
    writer.replace("a", values(spark, "(1, 'new')"))
    assert collect_sorted_tuples(reader.read("a")) == [(1, "old")]
    with pytest.raises(FileExistsError):
        reader.commit()


def test_store_falls_back_to_seed_without_modifying_it(spark, tmp_path):
    seed = write_tables(
        tmp_path / "seed",
        customers=[{"customer_id": "a"}],
        subscription_plans=[{"plan_id": 1}],
    )
    seed_files = sorted(Path(seed).rglob("*"))
    append_op = Append(values(spark, "('b')", "customer_id"), "customer_id")
    Store(spark, str(tmp_path / "target"), seed).publish({"customers": append_op})

    store = Store(spark, str(tmp_path / "target"))
    assert collect_sorted_tuples(store.read("customers").select("customer_id")) == [
        ("a",),
        ("b",),
    ]
    assert store.read("subscription_plans").count() == 1
    assert sorted(Path(seed).rglob("*")) == seed_files
    with pytest.raises(FileNotFoundError):
        store.read("handsets")
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "other"), seed + "-mistyped")


@pytest.fixture
def partitioned(spark, tmp_path, monkeypatch):
    """Return a store whose table `t` holds keys 0 to 9,999 across multiple partitions."""
    monkeypatch.setattr(stores, "PARTITION_BYTES", 5000)
    monkeypatch.setattr(stores, "KEY_RANGE", 1000)
    store = Store(spark, str(tmp_path))
    store.publish(
        {
            "t": Append(
                spark.range(10_000).selectExpr("id AS key", "int(id) AS value"), "key"
            )
        }
    )
    return store.reopen()


def test_upsert_reads_and_writes_only_affected_partitions(spark, partitioned):
    files_before = set(partitioned.read("t").inputFiles())
    batch_df = values(spark, "(3L, -3), (10000L, -1)")
    files_read = set(partitioned.matching("t", batch_df, ["key"]).inputFiles())
    partitioned.publish({"t": Upsert(batch_df, ["key"])})

    result_df = partitioned.reopen().read("t")
    assert len(files_before) == 10 and len(files_read) == 1
    assert (
        files_before - set(result_df.inputFiles()) == files_read
        and len(set(result_df.inputFiles()) - files_before) == 2
    )
    assert collect_sorted_tuples(result_df) == sorted(
        ({key: key for key in range(10_000)} | {3: -3, 10_000: -1}).items()
    )


def test_upsert_can_empty_a_single_partition_or_widen_its_schema(spark, partitioned):
    widened_df = values(spark, "(5L, 3000000000L, 'new')", "key, value, note")
    partitioned.publish(
        {"t": Upsert(widened_df, ["key"], replacing=spark.range(5, 2000).toDF("key"))}
    )

    result_df = partitioned.read("t")
    assert result_df.count() == 8006
    assert collect_sorted_tuples(result_df.filter("key BETWEEN 4 AND 2000")) == [
        (4, 4, None),
        (5, 3 * 10**9, "new"),
        (2000, 2000, None),
    ]
    assert (
        spark.read.schema(result_df.schema).parquet(partitioned.location("t")).count()
        == 8006
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_append_log_extends_seed_and_keeps_existing_files(spark, tmp_path):
    Store(spark, str(tmp_path / "seed")).publish(
        {"log": AppendLog(values(spark, "(1, 'a')"))}
    )
    store = Store(spark, str(tmp_path / "target"), str(tmp_path / "seed"))
    store.publish({"log": AppendLog(values(spark, "(2, 'b')"))})
    files_before = set(store.read("log").inputFiles())
    store.publish({"log": AppendLog(values(spark, "(3, 'c')"))})

    result_df = store.reopen().read("log")
    assert files_before < set(result_df.inputFiles())
    assert (
        collect_sorted_tuples(result_df)
        == collect_sorted_tuples(spark.read.parquet(store.location("log")))
        == [(1, "a"), (2, "b"), (3, "c")]
    )


def test_append_keeps_existing_files_and_new_rows_support_lookup_and_upsert(
    spark, partitioned
):
    files_before = set(partitioned.read("t").inputFiles())
    partitioned.publish({"t": Append(values(spark, "(10000L, 1), (11000L, 2)"), "key")})
    assert files_before < set(partitioned.read("t").inputFiles())

    batch_df = values(spark, "(10000L, -1)")
    assert collect_sorted_tuples(partitioned.matching("t", batch_df, ["key"])) == [
        (10_000, 1)
    ]
    partitioned.publish({"t": Upsert(batch_df, ["key"])})
    assert collect_sorted_tuples(partitioned.reopen().read("t")) == [
        *((key, key) for key in range(10_000)),
        (10_000, -1),
        (11_000, 2),
    ]


def test_repeated_appends_stay_within_partition_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_PARTITION", 2)
    store = Store(spark, str(tmp_path))
    for key in range(5):
        store.publish({"t": Append(values(spark, f"({key}, 'a')"), "key")})
        assert len({Path(file).parent for file in store.read("t").inputFiles()}) <= 2
    assert collect_sorted_tuples(store.read("t")) == [(key, "a") for key in range(5)]
