"""Size estimation and task sizing from optimizer statistics and session settings, without running a Spark job."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from keepline.session import temporary_settings

TINY_TABLE_BYTES = 2**20

# Compressed input size of a small task, in bytes, for file scans and shuffle reads.
_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 2**24,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**23,
}
_TINY_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": TINY_TABLE_BYTES}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain table scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def broadcast_if_tiny(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most `TINY_TABLE_BYTES`, regardless of the session threshold.

    Shuffling on the few keys of such a table would concentrate all the work in a few tasks.
    """
    return broadcast(df) if estimated_bytes(df) <= TINY_TABLE_BYTES else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def in_small_tasks(
    spark: SparkSession, num_tasks: int, tiny_broadcasts: bool = False
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes and use at least `num_tasks` shuffle partitions. No-op if `num_tasks` <= 1.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions. For rows that expand greatly in a
    sort or hash table, memory per task would therefore grow with the data. Stricter existing settings are kept.

    The broadcast threshold also uses compressed bytes, and every task holds the entire broadcast table. With
    `tiny_broadcasts`, only tiny tables are broadcast and the rest use shuffle joins.
    """
    if num_tasks <= 1:
        return nullcontext()
    limits = (
        _SMALL_TASK_CONF | _TINY_BROADCAST_CONF if tiny_broadcasts else _SMALL_TASK_CONF
    )
    settings = {
        name: min(size, _get_conf_bytes(spark, name)) for name, size in limits.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    return temporary_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
