"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# Performance tuning only; results don't depend on any of these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream runs the same few hundred stages in every micro-batch, so keep their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, each stream recompiles those classes and resolves every class name remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated after every stage, and "formatted" is the most expensive explain mode.
    "spark.sql.ui.explainMode": "simple",
    # Recording Python call sites costs a dozen JVM calls for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("keepline").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. The overrides affect all threads using the session."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent actions concurrently, so that small jobs can use task slots left idle by large ones.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
