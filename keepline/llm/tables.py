"""Helpers for reading corpus tables, sampling training data, and limiting disk usage in long jobs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from keepline.operators.sizing import estimated_bytes, get_shuffle_partitions
from keepline.session import temporary_settings
from keepline.sources.scratch import (
    materialize,
    read_parquet,
    scratch_folder,
    scratch_scope,
    write_parquet,
)

# Parquet can't be split below a row group, so a table with less than this per core leaves most cores idle.
MIN_BYTES_PER_CORE = 2**22

MAX_HASH_JOIN_BYTES_PER_TASK = 2**24

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table before expensive per-row work. Large tables already have enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) < cores * MIN_BYTES_PER_CORE
        else df
    )


def hint_hash_join_if_fits(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the larger side, if each build-side partition fits in memory."""
    fits_in_memory = (
        estimated_bytes(build_df)
        <= get_shuffle_partitions(build_df) * MAX_HASH_JOIN_BYTES_PER_TASK
    )
    return build_df.hint("shuffle_hash") if fits_in_memory else build_df


def collect_training_sample(
    df: DataFrame, key: str, size: int, *columns: Column | str
) -> pa.Table:
    """Collect `key` and `columns` for a hash-based sample of at most `size` keys, with one row per key.

    The columns are computed only for sampled rows. The sampled keys do not depend on row order or file layout.
    """
    key_hash = xxhash64(lit("training"), key)
    sample_df = df.filter(pmod(key_hash, max(df.count(), 1)) < size).dropDuplicates(
        [key]
    )
    return sample_df.select(key, *columns).orderBy(key_hash).limit(size).toArrow()


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and delete its shuffle files to free disk space."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job, materialize its result, and delete its intermediate scratch tables."""
    result_path = scratch_folder(spark, "result")
    with scratch_scope(), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = job()
        write_parquet(result_df, result_path)
    return read_parquet(spark, result_path, result_df.schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches none of the lowercased column names in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
