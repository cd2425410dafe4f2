"""Batch and streaming readers for the change log and business event feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from keepline.operators.sizing import estimated_bytes, get_shuffle_partitions
from keepline.schemas import DECLARED_SCHEMAS
from keepline.sources.scratch import scratch_folder, write_parquet
from keepline.sources.store import Store

REPLAY_BATCHES = 3

# Target minimum input size per task and micro-batch when replaying an archive.
MIN_TASK_BYTES = 2**17


def read_feed(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Read the Parquet files of a feed, such as `change_log`, with its declared schema."""
    return spark.read.schema(DECLARED_SCHEMAS[feed]).parquet(location)


def stream_feed(
    spark: SparkSession, location: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed from a folder of incoming Parquet files."""
    reader = spark.readStream.schema(DECLARED_SCHEMAS[feed])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(location)


def replay_feed(
    archive: Store, feed: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream an archived feed in several micro-batches, e.g. for a backfill.

    Micro-batches consist of whole files. An archive with enough files is read in place; otherwise it is first
    repartitioned into more files in scratch space.
    """
    df = archive.read(feed)
    location = archive.location(feed)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        tasks_per_batch = min(
            1 + estimated_bytes(df) // (num_batches * MIN_TASK_BYTES),
            get_shuffle_partitions(df),
        )
        num_files = num_batches * tasks_per_batch
        location = scratch_folder(archive.spark, "feed")
        write_parquet(df.repartition(num_files), location)
    return stream_feed(
        archive.spark, location, feed, math.ceil(num_files / num_batches)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert batch or streaming records from Spark's Kafka source to the change log schema."""
    return records.selectExpr(
        "offset AS log_offset",
        "topic",
        "partition AS log_partition",
        "timestamp AS logged_at",
        "CAST(key AS string) AS record_key",
        "CAST(value AS string) AS record_value",
    )


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic_pattern: str
) -> DataFrame:
    """Stream CDC topics from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())
