"""Built-in streaming queries. Each replays an archived feed in several micro-batches into a scratch store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keepline.cdc.evolve import format_rows_as_text
from keepline.cdc.sink import read_database_table
from keepline.defaults import LOAD_TIME
from keepline.events.impact import compute_account_totals
from keepline.operators.keyed import union_by_name
from keepline.plans.refresh import KPI_SUMMARY, catalog_report
from keepline.plans.revenue import sort_kpi_summary
from keepline.schemas import BUSINESS_EVENTS, CHANGE_LOG, LANDING_TABLES, USAGE
from keepline.sources.feeds import replay_feed
from keepline.sources.jdbc import DEFAULT_BATCH_SIZE
from keepline.sources.scratch import materialize, scratch_folder
from keepline.sources.sqlite import open_database
from keepline.sources.store import Store
from keepline.streaming import changes, dispatcher, monitors
from keepline.streaming.runner import StreamTarget

_Job = Callable[[DataFrame, StreamTarget], StreamingQuery]

_start_sink = partial(changes.start_sink, clock=lambda: LOAD_TIME)
_start_dispatcher = partial(dispatcher.start_dispatcher, clock=lambda: LOAD_TIME)


def _start(
    spark: SparkSession, data_dir: str, feed: str, job: _Job
) -> tuple[StreamingQuery, Store]:
    target = StreamTarget(
        Store.scratch(spark, seed=data_dir), scratch_folder(spark, "progress")
    )
    return job(replay_feed(Store(spark, data_dir), feed), target), target.store


def _replay(spark: SparkSession, data_dir: str, feed: str, job: _Job) -> Store:
    """Run a job to completion over a feed in `data_dir`, and return the resulting store."""
    query, store = _start(spark, data_dir, feed, job)
    query.awaitTermination()
    return store.reopen()


def cdc_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC stream into all seven landing tables, and return the final usage rows."""
    return (
        _replay(spark, data_dir, CHANGE_LOG, _start_sink)
        .read(USAGE.name)
        .selectExpr(*USAGE.landing_columns)
    )


def refresh_marts_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOAD_TIME.date(),
    interval: float = changes.REFRESH_SECONDS,
    prefix: str = "",
) -> DataFrame:
    """Merge the CDC stream, rebuild the marts periodically, and return the final KPI summary."""
    query, landing_store = _start(spark, data_dir, CHANGE_LOG, _start_sink)
    marts = changes.follow_with_marts(
        query, landing_store, Store.scratch(spark), lambda: as_of, interval, prefix
    )
    return sort_kpi_summary(marts.read(KPI_SUMMARY))


def serve_live_models(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOAD_TIME.date(),
    interval: float = changes.REFRESH_SECONDS,
    prefix: str = "",
) -> DataFrame:
    """Merge the CDC stream, keep all catalog models up to date, and list them from a separate session."""
    query, landing_store = _start(spark, data_dir, CHANGE_LOG, _start_sink)
    changes.follow_with_marts(
        query, landing_store, Store.scratch(spark), lambda: as_of, interval, prefix
    )
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return materialize(catalog_report(reader_session, prefix), session=spark)


def relational_sink_stream(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write the CDC stream to the seven tables of a relational database, and read all their rows back.

    Connects to `url` if given, otherwise to the default database of `open_database`.
    """
    database = open_database(spark, url)
    job = partial(
        changes.start_database_sink,
        database=database,
        clock=lambda: LOAD_TIME,
        batch_size=batch_size,
    )
    _replay(spark, data_dir, CHANGE_LOG, job)
    return union_by_name(
        format_rows_as_text(read_database_table(database, table), table)
        for table in LANDING_TABLES
    )


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue incrementally from invoice changes, retracting old amounts on update or delete."""
    store = _replay(spark, data_dir, CHANGE_LOG, changes.start_revenue_trend)
    return store.read(changes.REVENUE_TREND).drop("priced")


def dispatch_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each streamed event to the customer tables exactly once, and return totals per customer."""
    return compute_account_totals(
        _replay(spark, data_dir, BUSINESS_EVENTS, _start_dispatcher)
    )


def running_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and cumulative counts of the streamed events by type."""
    return _replay(spark, data_dir, BUSINESS_EVENTS, monitors.start_event_counts).read(
        monitors.HOURLY_COUNTS
    )


def stream_network_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed network readings by state over six-hour windows that slide hourly."""
    store = _replay(spark, data_dir, BUSINESS_EVENTS, monitors.start_network_health)
    return store.read(monitors.NETWORK_HEALTH).drop("signals", "signal_sum")


def stream_data_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first streamed usage event that takes each customer over their plan's data limit in a month."""
    return _replay(spark, data_dir, BUSINESS_EVENTS, monitors.start_limit_alerts).read(
        monitors.LIMIT_ALERTS
    )


def stream_ticket_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed ticket open and close events to report resolution times and unresolved tickets."""
    store = _replay(spark, data_dir, BUSINESS_EVENTS, monitors.start_ticket_resolution)
    return store.read(monitors.TICKET_RESOLUTION)
