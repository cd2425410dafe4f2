"""Check that streaming results match a batch run over the same input despite crashes, restarts and late events."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import StreamingQueryException

from keepline.cdc import sink
from keepline.cdc.evolve import UNCASTABLE_VALUES, format_rows_as_text
from keepline.defaults import LOAD_TIME
from keepline.events import dispatch
from keepline.events.dispatch import EVENT_COUNTS, OUTCOMES
from keepline.plans.refresh import DIMENSION, catalog_report
from keepline.plans.staging import exclude_deleted
from keepline.schemas import (
    BUSINESS_EVENTS,
    CHANGE_LOG,
    CUSTOMERS,
    INVOICES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
)
from keepline.sources import store as stores
from keepline.sources.feeds import replay_feed, stream_feed
from keepline.sources.jdbc import Database
from keepline.sources.sqlite import SqliteDatabase
from keepline.sources.store import Store
from keepline.streaming import changes, expected_sql, monitors
from keepline.streaming.dispatcher import start_dispatcher
from keepline.streaming.runner import StreamTarget
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tests.support.one_by_one import LandingTableState
from tests.support.tables import (
    days,
    make_event,
    read_rows,
    make_change_record,
    write_rows,
    write_tables,
)

JANUARY = date(2024, 1, 1)

start_sink = partial(changes.start_sink, clock=lambda: LOAD_TIME)


class StreamHarness:
    """Write files to a source directory one at a time and restart the streaming job after each."""

    def __init__(self, spark, base_dir, seed, feed, job):
        self.inbox = base_dir / "inbox"
        self.feed = feed
        self.job = job
        self.target = StreamTarget(
            Store(spark, str(base_dir / "tables"), seed), str(base_dir / "progress")
        )

    def start(self, *rows):
        if rows:
            write_rows(
                self.inbox / f"{len(list(self.inbox.glob('*')))}.parquet",
                self.feed,
                rows,
            )
        return self.job(
            stream_feed(self.target.store.spark, str(self.inbox), self.feed),
            self.target,
        )

    def deliver(self, *rows):
        self.start(*rows).awaitTermination()
        return self.target.store.reopen()


@pytest.mark.parametrize(
    ("feed", "job", "table", "statement"),
    [
        (
            CHANGE_LOG,
            partial(start_sink, tables=[USAGE]),
            USAGE.name,
            "CDC_SINK_STREAM",
        ),
        (
            CHANGE_LOG,
            changes.start_revenue_trend,
            changes.REVENUE_TREND,
            "STREAM_REVENUE_TREND",
        ),
        (
            BUSINESS_EVENTS,
            monitors.start_event_counts,
            monitors.HOURLY_COUNTS,
            "RUNNING_EVENT_COUNTS",
        ),
        (
            BUSINESS_EVENTS,
            monitors.start_network_health,
            monitors.NETWORK_HEALTH,
            "STREAM_NETWORK_HEALTH",
        ),
        (
            BUSINESS_EVENTS,
            monitors.start_ticket_resolution,
            monitors.TICKET_RESOLUTION,
            "STREAM_TICKET_RESOLUTION",
        ),
    ],
    ids=["sink", "revenue", "counts", "network", "tickets"],
)
def test_crash_after_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch, feed, job, table, statement
):
    rows = read_rows(awkward_dir, feed)
    harness = StreamHarness(spark, tmp_path, awkward_dir, feed, job)
    original_commit = Store.commit

    def commit_and_crash(store):
        original_commit(store)
        if store.root == harness.target.store.root:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        harness.deliver(*rows[:600])
    published_df = harness.deliver(*rows[500:]).read(table)

    expected = run_sql(getattr(expected_sql, statement), awkward_dir)
    assert_same_rows(collect_rows(published_df.select(*expected[0])), expected)


@pytest.mark.parametrize("files", [1, 6], ids=["one file", "read in place"])
def test_replays_entire_archive_in_three_batches(spark, tmp_path, files):
    for file_index in range(files):
        rows = [make_event(n, "usage") for n in range(file_index, 30, files)]
        write_rows(
            tmp_path
            / "archive"
            / f"{BUSINESS_EVENTS}.parquet"
            / f"{file_index}.parquet",
            BUSINESS_EVENTS,
            rows,
        )
    batches = []
    target = StreamTarget(
        Store(spark, str(tmp_path / "tables")), str(tmp_path / "progress")
    )
    stream = replay_feed(Store(spark, str(tmp_path / "archive")), BUSINESS_EVENTS)
    target.start(
        stream,
        lambda _, batch_df: batches.append(
            [row.event_id for row in batch_df.collect()]
        ),
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(event_id for batch in batches for event_id in batch) == list(
        range(30)
    )


def test_late_correction_retracts_alert(spark, tmp_path):
    seed = write_tables(
        tmp_path / "seed",
        customers=[{"customer_id": "a"}],
        subscription_plans=[{"plan_id": 1, "data_limit_gb": 5}],
        customer_subscriptions=[
            {"subscription_id": 1, "customer_id": "a", "plan_id": 1, "is_active": 1}
        ],
    )
    harness = StreamHarness(
        spark, tmp_path, seed, BUSINESS_EVENTS, monitors.start_limit_alerts
    )

    def collect_alerts_after(*increments):
        events = (
            make_event(n, "usage", "a", billing_month=JANUARY, data_used_gb=Decimal(gb))
            for n, gb in increments
        )
        return (
            harness.deliver(*events)
            .read(monitors.LIMIT_ALERTS)
            .select("event_id", "total_gb")
            .collect()
        )

    assert collect_alerts_after((10, 5), (20, 1)) == [(20, 6)]
    assert collect_alerts_after((15, -3), (20, 1)) == []
    assert collect_alerts_after((5, 2)) == [(10, 7)]


@pytest.fixture
def decided(monkeypatch):
    """Record the event IDs that the dispatcher evaluates in each batch."""
    batches = []
    original_decide_events = dispatch.decide_events

    def record_and_decide(tables, events_df):
        batches.append(
            sorted(row.event_id for row in events_df.select("event_id").collect())
        )
        return original_decide_events(tables, events_df)

    monkeypatch.setattr(dispatch, "decide_events", record_and_decide)
    return batches


def make_dispatcher_with_advancing_clock():
    timestamps = (LOAD_TIME + timedelta(days=day_offset) for day_offset in count())
    return partial(start_dispatcher, clock=partial(next, timestamps))


def assert_matches_in_order_processing(tables, seed, events):
    expected_state = LandingTableState(seed)
    outcomes = expected_state.dispatch(events)
    expected_state.assert_matches(tables, with_generated_ids=False)
    assert {
        n: row["outcome"]
        for n, row in collect_by_key(tables.read(OUTCOMES), "event_id").items()
    } == outcomes


def test_late_churn_retracts_subsequent_events_for_that_customer_only(
    spark, tmp_path, decided
):
    seed = write_tables(
        tmp_path / "seed",
        customers=[
            {"customer_id": customer_id, "is_churned": 0} for customer_id in "ab"
        ],
    )
    harness = StreamHarness(
        spark, tmp_path, seed, BUSINESS_EVENTS, make_dispatcher_with_advancing_clock()
    )
    first_batch = [
        make_event(n, "network", customer_id, event_date=JANUARY, dropped_calls=n)
        for n, customer_id in zip((10, 20, 30), "aab")
    ]
    second_batch = [
        make_event(40, "usage", "a", billing_month=JANUARY, sms_sent=1),
        make_event(
            41, "support_open", "a", ticket_id=9, ticket_date=JANUARY, category="Device"
        ),
        make_event(42, "usage", "b", billing_month=JANUARY, sms_sent=2),
    ]
    late_events = [
        make_event(15, "churn", "a", churn_date=JANUARY),
        make_event(16, "usage", "b", billing_month=JANUARY, sms_sent=4),
    ]
    for batch in (first_batch, second_batch, [*late_events, first_batch[0]]):
        tables = harness.deliver(*batch)

    assert decided == [[10, 20, 30], [40, 41, 42], [15, 16, 20, 40, 41]]
    assert_matches_in_order_processing(
        tables, seed, first_batch + second_batch + late_events
    )
    expected_counts = [
        ("churn", 1, 0, 0),
        ("network", 2, 1, 0),
        ("support_open", 0, 1, 0),
        ("usage", 2, 1, 0),
    ]
    assert sorted(tables.read(EVENT_COUNTS).collect()) == expected_counts
    assert {
        row["_loaded_at"].date() for row in collect_rows(tables.read(READINGS.name))
    } == {LOAD_TIME.date()}


def test_late_signup_reprocesses_dependent_events_and_unchanged_rows_keep_id_and_load_time(
    spark, tmp_path, decided
):
    def make_signup(event_id, customer_id, email):
        payload = {
            "first_name": "Ana",
            "last_name": "Vale",
            "signup_date": JANUARY,
            "plan_id": 1,
        }
        return make_event(
            event_id,
            "new_customer",
            customer_id,
            email=f"{email}@mail.example",
            **payload,
        )

    seed = write_tables(tmp_path / "seed", subscription_plans=[{"plan_id": 1}])
    harness = StreamHarness(
        spark, tmp_path, seed, BUSINESS_EVENTS, make_dispatcher_with_advancing_clock()
    )
    events = [
        make_signup(10, "a", "x"),
        make_signup(11, "a", "y"),
        make_signup(12, "b", "y"),
        make_signup(13, "other", "z"),
    ]
    events += [make_event(14, "churn", "b", churn_date=JANUARY)]
    harness.deliver(*events)
    tables = harness.deliver(make_signup(5, "first", "X"))

    assert decided[1] == [5, 10, 11, 12, 14]
    assert_matches_in_order_processing(
        tables, seed, [*events, make_signup(5, "first", "X")]
    )
    subscriptions = collect_by_key(
        exclude_deleted(tables.read(SUBSCRIPTIONS.name)), "customer_id"
    )
    assert {
        customer_id: (row["subscription_id"], row["_loaded_at"].day)
        for customer_id, row in subscriptions.items()
    } == {
        "a": (2, 4),
        "other": (4, 4),
        "first": (5, 5),
    }


def test_database_sink_evolves_schema_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    seed = write_tables(tmp_path / "seed", customers=[{"customer_id": "old"}])
    database = Database.default(spark)
    job = partial(
        changes.start_database_sink,
        database=database,
        clock=lambda: LOAD_TIME,
        tables=[CUSTOMERS],
    )
    harness = StreamHarness(spark, tmp_path, seed, CHANGE_LOG, job)
    malformed_record = make_change_record(CUSTOMERS, 3, "b", "{cut on purpose")
    harness.deliver(
        *(
            make_change_record(CUSTOMERS, n, key, {"loyalty_tier": "Gold"})
            for n, key in ((5, "a"), (6, "a "))
        ),
        malformed_record,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", Mock(side_effect=RuntimeError("power cut")))
        harness.deliver(
            malformed_record,
            make_change_record(CUSTOMERS, 4, "a", {"city": "older"}),
            make_change_record(CUSTOMERS, 7, "a ", {"city": "newer"}),
        )
    tables = harness.deliver()

    formatted_df = format_rows_as_text(
        sink.read_database_table(database, CUSTOMERS), CUSTOMERS
    ).select("row_key", "row_text")
    assert sorted(formatted_df.collect()) == [
        ("a", "loyalty_tier=Gold"),
        ("a ", "city=newer"),
        ("old", ""),
    ]
    assert tables.read(sink.DEAD_LETTERS).select("log_offset", "reason").collect() == [
        (3, "bad_json")
    ]


def test_sinks_handle_record_with_thousands_of_new_fields(spark, tmp_path):
    new_fields = {f"extra_{n}": str(n) for n in range(2001)}
    database = Database.default(spark)
    store_job = partial(start_sink, tables=[READINGS])
    database_job = partial(
        changes.start_database_sink,
        database=database,
        clock=lambda: LOAD_TIME,
        tables=[READINGS],
    )
    tables, _ = (
        StreamHarness(spark, tmp_path / name, None, CHANGE_LOG, job).deliver(
            make_change_record(READINGS, 1, 1, new_fields)
        )
        for name, job in (("store", store_job), ("database", database_job))
    )
    assert new_fields.items() <= collect_rows(tables.read(READINGS.name))[0].items()
    (database_row,) = collect_rows(sink.read_database_table(database, READINGS))
    assert (
        new_fields.items()
        <= (database_row | dict(database_row[UNCASTABLE_VALUES])).items()
    )


def test_sqlite_sink_resumes_after_crash(spark, tmp_path, monkeypatch):
    seed = write_tables(tmp_path / "seed", customers=[{"customer_id": "old"}])
    database = SqliteDatabase(spark, tmp_path / "tables.sqlite")
    job = partial(
        changes.start_database_sink,
        database=database,
        clock=lambda: LOAD_TIME,
        tables=[CUSTOMERS],
    )
    harness = StreamHarness(spark, tmp_path, seed, CHANGE_LOG, job)
    malformed_record = make_change_record(CUSTOMERS, 3, "b", "{cut on purpose")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            sink, "new_dead_letters", Mock(side_effect=RuntimeError("power cut"))
        )
        harness.deliver(
            *(
                make_change_record(CUSTOMERS, n, key, {"loyalty_tier": "Gold"})
                for n, key in ((5, "a"), (6, "a "))
            ),
            malformed_record,
        )
    later_records = (
        make_change_record(CUSTOMERS, 4, "a", {"city": "older"}),
        make_change_record(CUSTOMERS, 7, "a ", {"city": "newer"}),
    )
    harness.deliver()
    tables = harness.deliver(malformed_record, *later_records)

    formatted_df = format_rows_as_text(
        sink.read_database_table(database, CUSTOMERS), CUSTOMERS
    ).select("row_key", "row_text")
    assert sorted(formatted_df.collect()) == [
        ("a", "loyalty_tier=Gold"),
        ("a ", "city=newer"),
        ("old", ""),
    ]
    assert tables.read(sink.DEAD_LETTERS).select("log_offset", "reason").collect() == [
        (3, "bad_json")
    ]


def test_sqlite_sink_preserves_fields_beyond_column_limit(spark, tmp_path):
    new_fields = {f"extra_{n}": str(n) for n in range(2001)}
    database = SqliteDatabase(spark, tmp_path / "tables.sqlite")
    job = partial(
        changes.start_database_sink,
        database=database,
        clock=lambda: LOAD_TIME,
        tables=[READINGS],
    )
    StreamHarness(spark, tmp_path, None, CHANGE_LOG, job).deliver(
        make_change_record(READINGS, 1, 1, new_fields)
    )
    (formatted_row,) = (
        format_rows_as_text(sink.read_database_table(database, READINGS), READINGS)
        .select("row_text")
        .collect()
    )
    assert formatted_row.row_text == "|".join(
        f"{name}={value}" for name, value in sorted(new_fields.items())
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.start_event_counts, monitors.HOURLY_COUNTS),
        (monitors.start_network_health, monitors.NETWORK_HEALTH),
    ],
    ids=["counts", "network"],
)
def test_small_batch_rewrites_only_affected_daily_partitions(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    harness = StreamHarness(spark, tmp_path, awkward_dir, BUSINESS_EVENTS, job)
    week_events = [
        make_event(minute, "network", "a", event_date=JANUARY)
        for minute in range(600, 9600, 60)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(stores, "PARTITION_BYTES", 100)
        files_before = set(harness.deliver(*week_events).read(table).inputFiles())
    files_after = set(
        harness.deliver(make_event(9301, "network", "a", event_date=JANUARY))
        .read(table)
        .inputFiles()
    )
    assert len(files_before) == 7 and len(files_before - files_after) == 1


def test_catalog_syncs_with_sink_after_failed_refresh(
    spark, tmp_path, monkeypatch, caplog
):
    harness = StreamHarness(spark, tmp_path, None, CHANGE_LOG, start_sink)
    landing = harness.target.store
    marts = Store(spark, str(tmp_path / "marts"))
    sync_marts = partial(
        changes.follow_with_marts, landing=landing, marts=marts, prefix="following_"
    )
    signups = [
        make_change_record(CUSTOMERS, n, customer_id, {"signup_date": days(JANUARY)})
        for n, customer_id in enumerate("ab")
    ]
    sync_marts(harness.start(signups[0]), as_of=lambda: date(2024, 1, 11))

    # Simulate a sink that runs for three refresh intervals: the first refresh fails and the last finds no new data.
    harness.deliver(signups[1])
    mock_query = Mock(**{"awaitTermination.side_effect": [False, False, True]})
    mock_build_marts = Mock(
        wraps=changes.build_marts, side_effect=[RuntimeError("disk full"), DEFAULT]
    )
    monkeypatch.setattr(changes, "build_marts", mock_build_marts)
    assert sync_marts(mock_query, as_of=lambda: date(2024, 1, 11)).version == 2
    assert "disk full" in caplog.text
    assert [name for name, *_ in mock_query.method_calls] == [
        "awaitTermination"
    ] * 3 + ["stop"]

    new_session = spark.newSession()
    tenure_df = new_session.sql(
        "SELECT customer_id, tenure_days FROM following_marts.dim_customers"
    )
    assert sorted(tenure_df.collect()) == [("a", 10), ("b", 10)]
    report = collect_by_key(catalog_report(new_session, "following_"), "model")
    assert (
        report[DIMENSION]["statistics_rows"],
        report["stg_customers"]["row_count"],
    ) == (2, 2)


@pytest.mark.parametrize("query", ["dispatch_events_stream"])
def test_streaming_totals_match_in_order_processing(results, query, data_dir):
    expected_state = LandingTableState(data_dir)
    expected_state.dispatch(read_rows(data_dir, BUSINESS_EVENTS))
    metrics = {
        "active_subscriptions": (SUBSCRIPTIONS, lambda row: row["is_active"] == 1),
        "invoices": (INVOICES, lambda row: 1),
        "readings": (READINGS, lambda row: 1),
        "open_tickets": (TICKETS, lambda row: row["status"] in ("Open", "In Progress")),
        "data_used_gb": (USAGE, lambda row: row["data_used_gb"] or 0),
        "billed_amount": (INVOICES, lambda row: row["total_amount"] or 0),
    }
    expected = {
        key: {name: row[name] for name in ("customer_id", "is_churned", "churn_date")}
        | dict.fromkeys(metrics, 0)
        for key, row in expected_state.rows[CUSTOMERS].items()
    }
    for name, (table, get_increment) in metrics.items():
        for row in expected_state.rows[table].values():
            if row["customer_id"] in expected:
                expected[row["customer_id"]][name] += get_increment(row)

    actual = [
        row | {"churn_date": days(row["churn_date"])}
        for row in results(query, data_dir)
    ]
    assert_same_rows(actual, list(expected.values()))
