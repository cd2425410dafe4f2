"""The command line: one subcommand per job. `keepline <job> --help` lists a job's options."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keepline.billing.rating import OVERAGE_RATE, run_billing
from keepline.catalog import QUERIES
from keepline.cdc import repair, sink, source, verify
from keepline.events import capture, impact, single_kind
from keepline.events.dispatch import dispatch
from keepline.loading import bulk, constraints
from keepline.loading.setup import initialize
from keepline.plans import refresh
from keepline.plans.customers import PlanScope
from keepline.plans.models import Models
from keepline.schemas import (
    BILLING_INPUTS,
    BUSINESS_EVENTS,
    CHANGE_LOG,
    IMPORT_ROWS,
    LANDING_TABLES,
    SOURCE_COPY,
    TABLES_BY_NAME,
    Table,
)
from keepline.session import build_session
from keepline.sources.feeds import read_feed, stream_feed, stream_kafka
from keepline.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from keepline.sources.scratch import materialize
from keepline.sources.store import Store
from keepline.streaming import changes, monitors
from keepline.streaming.dispatcher import start_dispatcher
from keepline.streaming.runner import StreamTarget

MAX_DISPLAY_ROWS = 100

_SINGLE_KIND_JOBS = {
    "usage": single_kind.accumulate_usage,
    "invoices": single_kind.append_invoices,
    "monthly-invoices": single_kind.upsert_invoices,
    "readings": single_kind.append_readings,
    "tickets": single_kind.apply_ticket_events,
    "signups": single_kind.apply_signups,
    "churn": lambda events, target, _: single_kind.apply_churn(events, target),
}
_MONITORS = {
    "counts": monitors.start_event_counts,
    "network": monitors.start_network_health,
    "data-limits": monitors.start_limit_alerts,
    "tickets": monitors.start_ticket_resolution,
}

_OPTIONS = {
    "--source": {"required": True, "help": "folder or store with the landing tables"},
    "--target": {"required": True, "help": "store to publish into"},
    "--seed": {
        "help": "folder or store with the tables to start from, where the target lacks them"
    },
    "--replica": {
        "required": True,
        "help": "folder or store with the copy of the landing tables",
    },
    "--marts": {"required": True, "help": "store to publish the marts into"},
    "--log": {
        "required": True,
        "help": "parquet change log; with --kafka, a pattern of topics",
    },
    "--kafka": {"metavar": "SERVERS", "help": "read the log from these Kafka servers"},
    "--events": {"required": True, "help": "parquet business events"},
    "--batch": {"required": True, "help": "parquet import lines"},
    "--inputs": {"required": True, "help": "parquet discount and payment facts"},
    "--tables": {
        "nargs": "+",
        "choices": list(TABLES_BY_NAME),
        "default": list(TABLES_BY_NAME),
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to report on (default: today)",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp on new rows (default: now)",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running; without it, stop when caught up",
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch reads"},
    "--interval": {
        "type": float,
        "default": changes.REFRESH_SECONDS,
        "help": "seconds between rebuilds",
    },
    "--overage-rate": {
        "type": Decimal,
        "default": OVERAGE_RATE,
        "help": "price of a GB over the limit",
    },
    "--plan-scope": {
        "choices": [scope.value for scope in PlanScope],
        "default": PlanScope.ACTIVE.value,
    },
    "--prefix": {
        "default": "",
        "help": "prefix of the catalog namespaces staging, intermediate and marts",
    },
    "--copy": {"required": True, "help": "parquet copy of the source's tables"},
    "--repair-time": {
        "type": datetime.fromisoformat,
        "dest": "load_time",
        "help": "default: now",
    },
    "--captured": {
        "action": "store_true",
        "help": "the log was written by `capture`, with its wider usage columns",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per JDBC batch",
    },
    "--output": {"help": "new folder to write the result to, instead of showing it"},
    "kind": {"choices": list(_SINGLE_KIND_JOBS)},
    "view": {"choices": list(_MONITORS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "Spark SQL over the staging and intermediate views and the marts"
    },
}

_Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}
_STREAM_OPTIONS = "--target --seed --progress --every --files-per-batch"


def _register_command(name: str, options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, options.split())
        return handler

    return register


def _resolve_load_time(args: Namespace) -> datetime:
    return args.load_time or datetime.now(timezone.utc)


def _resolve_as_of(args: Namespace) -> date:
    return args.as_of or datetime.now(timezone.utc).date()


def _tables(args: Namespace) -> list[Table]:
    available_tables = (
        capture.CAPTURED_TABLES if getattr(args, "captured", False) else LANDING_TABLES
    )
    return [table for table in available_tables if table.name in args.tables]


def _open_target_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.target, getattr(args, "seed", None))


def _open_stream_target(spark: SparkSession, args: Namespace) -> StreamTarget:
    return StreamTarget(_open_target_store(spark, args), args.progress, args.every)


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return stream_kafka(spark, args.kafka, args.log)
    return stream_feed(spark, args.log, CHANGE_LOG, args.files_per_batch)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_feed(spark, args.events, BUSINESS_EVENTS)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


@_register_command("init", "--target --load-time")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the missing landing tables, with a starter plan catalog."""
    initialize(_open_target_store(spark, args), _resolve_load_time(args))


@_register_command("snapshot", "--source --target --tables --load-time")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish every existing row as a change record."""
    source.publish_snapshot(
        Store(spark, args.source),
        _open_target_store(spark, args),
        _resolve_load_time(args),
        _tables(args),
    )


@_register_command("publish", "--log --target --tables")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a change log as one feed of flat records per table."""
    source.publish_feeds(
        read_feed(spark, args.log, CHANGE_LOG),
        _open_target_store(spark, args),
        _tables(args),
    )


@_register_command("replay", "--log --target --seed --tables --captured --load-time")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Merge a whole change log into the landing tables."""
    log = read_feed(spark, args.log, CHANGE_LOG)
    sink.replay_log(
        log, _open_target_store(spark, args), _resolve_load_time(args), _tables(args)
    )


@_register_command(
    "deliver",
    "--log --url --target --seed --tables --captured --batch-size --load-time",
)
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Upsert a change log into a relational database, and keep its dead letters in the target."""
    database = Database(spark, args.url)
    target = _open_target_store(spark, args)
    tables = _tables(args)
    sink.seed_database_if_needed(target, database, tables, args.batch_size)
    batch = materialize(
        sink.prepare_batch(read_feed(spark, args.log, CHANGE_LOG), tables),
        "destination",
    )
    sink.deliver_batch(
        target, batch, database, _resolve_load_time(args), tables, args.batch_size
    )
    target.commit()


@_register_command(
    "deliver-stream",
    f"--log --kafka --url {_STREAM_OPTIONS} --tables --captured --batch-size --load-time",
)
def _deliver_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a relational database current from the change stream, and its dead letters in the target."""
    log = _read_log_stream(spark, args)
    target = _open_stream_target(spark, args)
    database = Database(spark, args.url)
    query = changes.start_database_sink(
        log,
        target,
        database,
        lambda: _resolve_load_time(args),
        _tables(args),
        args.batch_size,
    )
    query.awaitTermination()


@_register_command("resync", "--copy --replica --tables --repair-time")
def _resync(spark: SparkSession, args: Namespace) -> None:
    """Repair a replica from a fresh copy of its source, changing only the rows that are wrong."""
    source_copy = read_feed(spark, args.copy, SOURCE_COPY)
    repaired = repair.resync(
        source_copy, Store(spark, args.replica), _resolve_load_time(args), _tables(args)
    )
    _write_or_show(
        repaired.groupBy("table_name", "action").count().orderBy("table_name", "action")
    )


@_register_command("compare", "--source --replica --tables --output")
def _compare(spark: SparkSession, args: Namespace) -> None:
    """List the rows in which a replica differs from its source."""
    _write_or_show(
        verify.detect_drift(
            Store(spark, args.source), Store(spark, args.replica), _tables(args)
        ),
        args.output,
    )


@_register_command(
    "sink-stream", f"--log --kafka {_STREAM_OPTIONS} --tables --captured --load-time"
)
def _sink_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the landing tables current from the change stream."""
    log = _read_log_stream(spark, args)
    target = _open_stream_target(spark, args)
    changes.start_sink(
        log, target, lambda: _resolve_load_time(args), _tables(args)
    ).awaitTermination()


@_register_command("load", "--batch --target --seed --load-time")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of import lines into six tables, all or nothing."""
    import_rows = read_feed(spark, args.batch, IMPORT_ROWS)
    _write_or_show(
        bulk.summarize_load(
            bulk.load_batch(
                import_rows, _open_target_store(spark, args), _resolve_load_time(args)
            )
        )
    )


@_register_command("validate", "--source --target")
def _validate(spark: SparkSession, args: Namespace) -> int:
    """Test the landing tables against the source's rules; the exit status is 1 if any is broken."""
    target = _open_target_store(spark, args)
    passed = constraints.validate(Store(spark, args.source), target)
    _write_or_show(
        target.read(constraints.VIOLATIONS).orderBy("table_name", "column_name", "rule")
    )
    print("PASS" if passed else "FAIL")
    return 0 if passed else 1


@_register_command("bill", "--source --inputs --target --as-of --overage-rate")
def _bill(spark: SparkSession, args: Namespace) -> None:
    """Invoice every customer for every month of service."""
    models = Models.at(spark, args.source, _resolve_as_of(args))
    inputs = read_feed(spark, args.inputs, BILLING_INPUTS)
    run_billing(models, inputs, _open_target_store(spark, args), args.overage_rate)


@_register_command("dispatch", "--events --target --seed --load-time")
def _dispatch(spark: SparkSession, args: Namespace) -> None:
    """Apply a mixed batch of business events to the customer tables."""
    _write_or_show(
        dispatch(
            _read_events(spark, args),
            _open_target_store(spark, args),
            _resolve_load_time(args),
        )
    )


@_register_command("apply", "kind --events --target --seed --load-time")
def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply the events of one kind, without checking their customers."""
    _SINGLE_KIND_JOBS[args.kind](
        _read_events(spark, args),
        _open_target_store(spark, args),
        _resolve_load_time(args),
    )


@_register_command("dispatch-stream", f"--events {_STREAM_OPTIONS} --load-time")
def _dispatch_stream(spark: SparkSession, args: Namespace) -> None:
    """Apply business events continuously, each exactly once."""
    events = stream_feed(spark, args.events, BUSINESS_EVENTS, args.files_per_batch)
    start_dispatcher(
        events, _open_stream_target(spark, args), lambda: _resolve_load_time(args)
    ).awaitTermination()


@_register_command("capture", "--events --target --seed --load-time")
def _capture(spark: SparkSession, args: Namespace) -> None:
    """Apply business events and publish the row changes that they cause as a change log."""
    capture.dispatch_with_log(
        _read_events(spark, args),
        _open_target_store(spark, args),
        _resolve_load_time(args),
    )


@_register_command("rescore", "--events --target --seed --as-of --load-time --output")
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Apply business events, rebuild the customer dimension and list the risk scores that moved."""
    scores = impact.rescore(
        _read_events(spark, args),
        _open_target_store(spark, args),
        _resolve_as_of(args),
        _resolve_load_time(args),
    )
    changed_scores = scores.filter("churn_risk_score IS DISTINCT FROM previous_score")
    _write_or_show(
        changed_scores.select("customer_id", "previous_score", "churn_risk_score"),
        args.output,
    )


@_register_command("monitor", f"view --events {_STREAM_OPTIONS}")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view of the event stream."""
    events = stream_feed(spark, args.events, BUSINESS_EVENTS, args.files_per_batch)
    _MONITORS[args.view](events, _open_stream_target(spark, args)).awaitTermination()


@_register_command("revenue-stream", f"--log --kafka {_STREAM_OPTIONS}")
def _revenue_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep monthly revenue current from the invoice changes."""
    changes.start_revenue_trend(
        _read_log_stream(spark, args), _open_stream_target(spark, args)
    ).awaitTermination()


@_register_command("refresh", "--source --target --as-of --plan-scope --prefix")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all models from the landing tables."""
    models = Models(
        Store(spark, args.source), _resolve_as_of(args), PlanScope(args.plan_scope)
    )
    _write_or_show(
        refresh.refresh(models, _open_target_store(spark, args), args.prefix)
    )


@_register_command(
    "refresh-stream",
    f"--log --kafka {_STREAM_OPTIONS} --marts --prefix --interval --as-of --load-time",
)
def _refresh_stream(spark: SparkSession, args: Namespace) -> None:
    """Merge the change stream and refresh all models in the catalog at an interval."""
    target = _open_stream_target(spark, args)
    query = changes.start_sink(
        _read_log_stream(spark, args), target, lambda: _resolve_load_time(args)
    )
    marts = Store(spark, args.marts)
    changes.follow_with_marts(
        query,
        target.store,
        marts,
        lambda: _resolve_as_of(args),
        args.interval,
        args.prefix,
    )


@_register_command("query", "name --source --output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(QUERIES[args.name](spark, args.source), args.output)


@_register_command("sql", "statement --source --marts --as-of --output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run an SQL statement over the models."""
    refresh.register_views(Models(Store(spark, args.source), _resolve_as_of(args)))
    marts = Store(spark, args.marts)
    for name in filter(marts.has, refresh.MARTS):
        marts.read(name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return its exit status."""
    parser = argparse.ArgumentParser(prog="keepline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.job]
    return handler(SparkSession.getActiveSession() or build_session(), args) or 0
