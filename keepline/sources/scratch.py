"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepline.session import is_local
from keepline.sources.files import Folder, TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = Folder(spark, Path(tempfile.gettempdir()).as_uri()).temporary_child(
        "keepline"
    )
    spark.sparkContext.setCheckpointDir(temp_folder.location)
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that lasts until the application or `scratch_scope` exits."""
    folder = Folder(spark, _get_checkpoint_dir(spark)).temporary_child(
        f"keepline-{label}"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a long-running stream."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def write_parquet(
    rows: DataFrame,
    location: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write Parquet to a new or empty folder. No `_SUCCESS` marker is written; the caller tracks completion."""
    writer = rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(location, partitionBy=partition_by, compression=compression)


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, so an empty folder is still readable."""
    return spark.read.schema(schema).parquet(location)


def materialize(
    rows: DataFrame, cluster_by: str | None = None, session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `session` if provided.

    This truncates the lineage like a checkpoint. Parquet also gives the optimizer accurate size statistics
    and enables column pruning, as well as page skipping for filters on `cluster_by`.
    """
    location = scratch_folder(session or rows.sparkSession, "rows")
    write_parquet(
        rows.sortWithinPartitions(cluster_by) if cluster_by else rows, location
    )
    return read_parquet(session or rows.sparkSession, location, rows.schema)
