"""Spark sessions whose query planning settings differ from the shared session's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def with_fixed_partitions(
    spark: SparkSession, num_partitions: int, broadcasts: bool
) -> SparkSession:
    """Create a session with AQE partition coalescing disabled, so even tiny shuffles span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def max_rows_per_task(table_df: DataFrame) -> int:
    """Return the maximum number of rows a single task wrote to a Parquet table, measured per file."""
    return max(
        table_df.sparkSession.read.parquet(file).count()
        for file in table_df.inputFiles()
    )
