"""Shared fixtures for the Spark session, test datasets and cached results of the built-in queries."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from functools import cached_property
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from keepline.catalog import QUERIES
from keepline.session import build_session
from tests.support import early
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import collect_rows
from tests.support.sessions import with_fixed_partitions
from tests.support.tables import write_tables

# The tests run thousands of tiny stages and file writes. These options reduce the overhead of each.
JVM_OPTIONS = (
    "-Xmx8g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)
LOW_OVERHEAD_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}

# These queries publish under the same catalog names, so they must not run concurrently.
CATALOG_QUERIES = ("refresh_marts", "refresh_marts_stream", "serve_live_models")


def _params(item: pytest.Item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _uses_background_work(item: pytest.Item) -> bool:
    return "pool" in item.fixturenames or bool(early.needed_by(item))


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that need no background jobs first, while the pool is busy, and tests that monkeypatch last."""
    items.sort(
        key=lambda item: (
            "monkeypatch" in item.fixturenames,
            _uses_background_work(item),
        )
    )


@pytest.fixture(scope="session")
def pool(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool for slow jobs. Tiny stages mostly wait on each other, so concurrency costs little."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def _start_slow_jobs(request: pytest.FixtureRequest) -> None:
    if any(map(early.needed_by, request.session.items)):
        early.start(request, request.getfixturevalue("pool"))
    if any("results" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    os.environ.setdefault("_JAVA_OPTIONS", JVM_OPTIONS)
    settings = {
        **LOW_OVERHEAD_CONFIG,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unassisted(spark: SparkSession) -> SparkSession:
    """Return a session that plans as if every table were large: no broadcast joins or partition coalescing."""
    return with_fixed_partitions(spark, 3, broadcasts=False)


class DataDirs:
    """Directories of the two test datasets, keyed by name. Only the sample dataset needs `TEST_DATA_DIR`."""

    def __init__(self, awkward_dir: str):
        self._awkward_dir = awkward_dir

    @cached_property
    def sample_data(self) -> Path:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return Path(os.environ["TEST_DATA_DIR"])

    def __contains__(self, name: str) -> bool:
        return name == "awkward" or name == "sample" and "TEST_DATA_DIR" in os.environ

    def __getitem__(self, name: str) -> str:
        return (
            self._awkward_dir if name == "awkward" else str(self.sample_data / "sf0.01")
        )


@pytest.fixture(scope="session")
def sample_data(data_dirs: DataDirs) -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    return data_dirs.sample_data


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def data_dirs(awkward_dir: str) -> DataDirs:
    return DataDirs(awkward_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest, data_dirs: DataDirs) -> str:
    """Parametrize a test over the sample and edge-case dataset directories."""
    return data_dirs[request.param]


class QueryResults:
    """Cached results of the built-in queries. Each runs once per dataset, concurrently if started in advance."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark = spark
        self._pool = pool
        self._futures: dict[tuple[str, str], Future] = {}
        self._catalog = Lock()
        self.types: dict[str, list[tuple[str, str]]] = {}

    def _run(self, name: str, data_dir: str) -> list[dict]:
        with self._catalog if name in CATALOG_QUERIES else nullcontext():
            result = QUERIES[name](self._spark, data_dir)
        self.types[name] = result.dtypes
        return collect_rows(result)

    def start(self, name: str, data_dir: str) -> Future:
        if (name, data_dir) not in self._futures:
            self._futures[name, data_dir] = self._pool.submit(self._run, name, data_dir)
        return self._futures[name, data_dir]

    def __call__(self, name: str, data_dir: str) -> list[dict]:
        return self.start(name, data_dir).result()


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    data_dirs: DataDirs,
) -> QueryResults:
    """Return the query result cache, prefetching for selected tests parametrized by `query` and `data_dir`."""
    query_results = QueryResults(spark.newSession(), pool)
    for params in map(_params, request.session.items):
        if "query" in params and params.get("data_dir") in data_dirs:
            query_results.start(params["query"], data_dirs[params["data_dir"]])
    return query_results
