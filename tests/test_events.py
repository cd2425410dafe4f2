"""Tests that processing business events is equivalent to applying them sequentially in event ID order."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from keepline.cdc import sink
from keepline.defaults import LOAD_TIME
from keepline.events import capture, dispatch, feed, impact, single_kind
from keepline.plans.expected_sql import DIM_CUSTOMERS
from keepline.schemas import BUSINESS_EVENTS, TABLES_BY_NAME
from keepline.sources.scratch import materialize
from keepline.sources.store import Store
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
)
from tests.support.one_by_one import LandingTableState
from tests.support.sessions import max_rows_per_task, with_fixed_partitions
from tests.support.tables import (
    days,
    make_event,
    make_df,
    payload_of,
    read_rows,
    write_tables,
)

JANUARY = date(2024, 1, 1)
TODAY = date(2024, 1, 30)
PERSON = {"first_name": "Ana", "last_name": "Vale", "signup_date": TODAY, "plan_id": 1}


@pytest.fixture
def one_life(spark, tmp_path):
    """Write an existing customer and lifecycle events for a new one, from signup through churn to a repeat signup."""
    return write_tables(
        tmp_path / "source",
        customers=[{"customer_id": "old", "is_churned": 0}],
        subscription_plans=[{"plan_id": 1}],
        usage_records=[
            {
                "usage_id": 7,
                "customer_id": "old",
                "billing_month": days(JANUARY),
                "data_used_gb": 1,
            }
        ],
        business_events=[
            make_event(1, "usage", "new", billing_month=JANUARY, sms_sent=1),
            make_event(2, "new_customer", "new", **PERSON),
            make_event(3, "support_close", ticket_id=9),
            make_event(
                4,
                "support_open",
                "new",
                ticket_id=9,
                ticket_date=TODAY,
                category="Device",
            ),
            make_event(5, "support_close", ticket_id=9, satisfaction_score=4),
            make_event(6, "usage", "new", billing_month=JANUARY, sms_sent=10),
            make_event(7, "usage", "new", billing_month=JANUARY, sms_sent=100),
            make_event(8, "churn", "new", churn_date=TODAY),
            make_event(9, "network", "new", event_date=TODAY),
            make_event(10, "new_customer", "new", **PERSON),
            make_event(11, "billing", "old", billing_month=JANUARY),
            *(
                make_event(
                    n,
                    "usage",
                    "old",
                    billing_month=JANUARY,
                    data_used_gb=Decimal("0.005"),
                )
                for n in (12, 13, 13)
            ),
        ],
    )


def test_dispatch_records_reason_for_each_unapplied_event(spark, one_life, tmp_path):
    target = Store(spark, str(tmp_path / "target"), one_life)
    for _ in range(2):
        counts_df = dispatch.dispatch(target.read(BUSINESS_EVENTS), target, LOAD_TIME)

    outcomes = collect_by_key(target.read(dispatch.OUTCOMES), "event_id")
    assert {
        event_id: row["reason"] for event_id, row in outcomes.items() if row["reason"]
    } == {
        1: "unknown_customer",
        3: "ticket_not_open",
        9: "customer_churned",
        10: "id_taken",
        11: "missing_base_charge",
    }
    assert list(collect_by_key(target.read(dispatch.FAILED_EVENTS), "event_id")) == [11]
    assert collect_by_key(counts_df, "event_type")["usage"]["applied"] == 4
    assert collect_by_key(target.read("usage_records"), "usage_id")[7][
        "data_used_gb"
    ] == Decimal("1.02")
    subscriptions = collect_by_key(
        target.read("customer_subscriptions"), "subscription_id"
    )
    assert [subscriptions[n]["is_active"] for n in (1, 2)] == [0, 1]


def test_dispatch_matches_reference_without_broadcasts(
    unassisted, awkward_dir, tmp_path
):
    target = Store(unassisted, str(tmp_path), awkward_dir)
    dispatch.dispatch(target.read(BUSINESS_EVENTS), target, LOAD_TIME)

    reference = LandingTableState(awkward_dir)
    reference.dispatch(read_rows(awkward_dir, BUSINESS_EVENTS))
    reference.assert_matches(target.reopen())


@pytest.mark.parametrize("query", ["dispatch_events"])
def test_outcomes_match_reference(results, query, data_dir):
    expected = LandingTableState(data_dir).dispatch(
        read_rows(data_dir, BUSINESS_EVENTS)
    )
    assert sorted(
        (row["event_id"], row["outcome"]) for row in results(query, data_dir)
    ) == list(expected.items())


@pytest.mark.parametrize("query", ["event_summary"])
def test_summary_counts_outcomes_by_event_type(results, query, data_dir):
    events = read_rows(data_dir, BUSINESS_EVENTS)
    event_types = {row["event_id"]: row["event_type"] for row in events}
    outcomes = LandingTableState(data_dir).dispatch(events)
    counts = Counter(
        (event_types[event_id], outcome) for event_id, outcome in outcomes.items()
    )
    total_applied = Counter(outcomes.values())["applied"]
    expected = [
        {
            "event_type": event_type,
            "applied": counts[event_type, "applied"],
            "skipped": counts[event_type, "skipped"],
        }
        | {
            "errors": counts[event_type, "error"],
            "applied_share": counts[event_type, "applied"] / total_applied,
        }
        for event_type in set(event_types.values())
    ]
    assert_same_rows(results(query, data_dir), expected)


@pytest.mark.parametrize("query", ["apply_signups"])
def test_signups_match_reference(results, query, data_dir):
    events = read_rows(data_dir, BUSINESS_EVENTS)
    signups = {
        row["event_id"]: row for row in events if row["event_type"] == "new_customer"
    }
    reference = LandingTableState(data_dir)
    expected = [
        {
            name: signups[event_id][name]
            for name in ("event_id", "customer_id", "plan_id")
        }
        | {
            "customer_inserted": outcome == "applied",
            "subscription_id": reference.subscribed_by.get(event_id),
        }
        | {
            "phone_number": (phone := signups[event_id]["payload"]["phone_number"])
            and phone[:20]
        }
        for event_id, outcome in reference.dispatch(list(signups.values())).items()
        if outcome != "error"
    ]
    assert_same_rows(results(query, data_dir), expected)


@pytest.mark.parametrize("query", ["events_to_risk_scores"])
def test_risk_scores_reflect_updated_tables(results, query, data_dir, tmp_path):
    reference = LandingTableState(data_dir)
    reference.dispatch(read_rows(data_dir, BUSINESS_EVENTS))
    updated = {
        table.name: list(rows.values()) for table, rows in reference.rows.items()
    } | {"usage_records": []}
    rescore_sql = DIM_CUSTOMERS.replace("2024-01-31", "2024-02-04").replace(
        "2023-11-02", "2023-11-06"
    )
    previous_scores = {
        row["customer_id"]: row["churn_risk_score"]
        for row in run_sql(rescore_sql, data_dir)
    }

    actual = results(query, data_dir)
    expected = [
        {name: row.get(name) for name in actual[0]}
        | {"previous_score": previous_scores.get(row["customer_id"])}
        for row in run_sql(rescore_sql, write_tables(tmp_path, **updated))
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", ["events_to_change_log"])
def test_replaying_cdc_row_images_reproduces_final_state(results, query, data_dir):
    replica = LandingTableState(data_dir)
    final_state = LandingTableState(data_dir)
    final_state.dispatch(read_rows(data_dir, BUSINESS_EVENTS))
    records = sorted(results(query, data_dir), key=lambda row: row["log_offset"])
    assert len({(row["topic"], row["log_offset"]) for row in records}) == len(records)

    def get_business_values(table, row):
        return row and {name: row[name] for name in table.business_columns}

    for row in records:
        table, change = TABLES_BY_NAME[row["topic"].rpartition(".")[2]], payload_of(
            row["record_value"]
        )
        key = payload_of(row["record_key"])[table.key]
        assert get_business_values(table, change["before"]) == get_business_values(
            table, replica.rows[table].get(key)
        )
        assert change["op"] == ("u" if change["before"] else "c")
        replica.rows[table][key] = change["after"]
    for table, rows in final_state.rows.items():
        assert {
            key: get_business_values(table, row)
            for key, row in replica.rows[table].items()
        } == {key: get_business_values(table, row) for key, row in rows.items()}


def test_cdc_replica_matches_source_with_overflowing_sums_and_late_events(
    spark, one_life, tmp_path
):
    source, replica = (
        Store(spark, str(tmp_path / name), one_life) for name in ("captured", "replica")
    )
    events = [
        row for row in read_rows(one_life, BUSINESS_EVENTS) if row["event_id"] != 8
    ]
    late_events = [
        make_event(-2, "usage", "new", billing_month=JANUARY, sms_sent=5),
        make_event(-1, "churn", "new", churn_date=TODAY),
    ]
    overflow_usage = {
        "billing_month": JANUARY,
        "data_used_gb": Decimal(600_000),
        "sms_sent": 2**31 - 1,
    }
    events += [make_event(n, "usage", "old", **overflow_usage) for n in (20, 21, 22)]
    reference = LandingTableState(one_life)
    for batch in (events, late_events):
        capture.dispatch_with_log(
            make_df(spark, BUSINESS_EVENTS, events[:3] + batch), source, LOAD_TIME
        )
        reference.dispatch(batch)
    sink.replay_log(
        capture.read_captured_log(source), replica, LOAD_TIME, capture.CAPTURED_TABLES
    )

    reference.assert_matches(source)
    reference.assert_matches(replica)
    assert replica.read(sink.DEAD_LETTERS).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (single_kind.accumulate_usage, "usage_records"),
        (single_kind.append_invoices, "billing_records"),
        (single_kind.append_readings, "network_quality"),
        (single_kind.upsert_invoices, single_kind.MONTHLY_INVOICES),
    ],
)
def test_overlapping_batches_apply_each_event_once(
    spark, awkward_dir, tmp_path, job, table
):
    single_batch, incremental = (
        Store(spark, str(tmp_path / name), awkward_dir)
        for name in ("at_once", "in_steps")
    )
    events_df = single_batch.read(BUSINESS_EVENTS)
    job(events_df, single_batch, LOAD_TIME)
    job(events_df.filter("event_id < 100000"), incremental, LOAD_TIME)
    job(events_df, incremental, LOAD_TIME)
    assert_same_rows(
        collect_rows(incremental.read(table)), collect_rows(single_batch.read(table))
    )


@pytest.fixture
def busy_feed(spark, tmp_path):
    """Write 600 network events, each delivered twice. Half belong to one customer, and customer `c1` has churned."""
    customer_by_event = {n: f"c{n % 100 if n % 2 else 0}" for n in range(600)}
    return write_tables(
        tmp_path / "source",
        customers=[
            {"customer_id": f"c{n}", "is_churned": int(n == 1)} for n in range(100)
        ],
        business_events=[
            make_event(n, "network", key, event_date=TODAY)
            for n, key in customer_by_event.items()
        ]
        * 2,
    )


def test_event_classification_bounds_rows_per_task(spark, busy_feed, monkeypatch):
    monkeypatch.setattr(feed, "EVENTS_PER_TASK", 200)
    store = Store(with_fixed_partitions(spark, 1, broadcasts=False), busy_feed)
    classified_df = dispatch.classify_new_events(store, store.read(BUSINESS_EVENTS))
    assert Counter(row["outcome"] for row in collect_rows(classified_df)) == {
        "applied": 594,
        "skipped": 6,
    }
    assert max_rows_per_task(classified_df) <= 200


def test_rescore_bounds_events_per_task(spark, busy_feed, tmp_path, monkeypatch):
    max_task_rows = []
    original_row_versions = dispatch.row_versions

    def spy_row_versions(store, classified_df, loaded_at):
        max_task_rows.append(max_rows_per_task(classified_df))
        return original_row_versions(store, classified_df, loaded_at)

    monkeypatch.setattr(feed, "EVENTS_PER_TASK", 200)
    monkeypatch.setattr(dispatch, "row_versions", spy_row_versions)
    target = Store(
        with_fixed_partitions(spark, 1, broadcasts=True),
        str(tmp_path / "target"),
        busy_feed,
    )
    assert (
        impact.rescore(target.read(BUSINESS_EVENTS), target, TODAY, LOAD_TIME).count()
        == 100
    )
    assert target.read("network_quality").count() == 594
    assert max(max_task_rows) <= 200


def test_rescore_bounds_customer_rows_per_task(spark, busy_feed, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 100)
    session = with_fixed_partitions(spark, 1, broadcasts=False)
    target = Store(session, str(tmp_path / "target"), busy_feed)
    churn_df = make_df(
        session, BUSINESS_EVENTS, [make_event(600, "churn", "c2", churn_date=TODAY)]
    )
    scores_df = impact.rescore(
        target.read(BUSINESS_EVENTS).unionByName(churn_df), target, TODAY, LOAD_TIME
    )

    churn_flags = {
        key: row["is_churned"]
        for key, row in collect_by_key(scores_df, "customer_id").items()
    }
    assert churn_flags == {f"c{n}": n in (1, 2) for n in range(100)}
    for output_df in (
        target.read("dim_customers"),
        target.read("customers"),
        scores_df,
    ):
        assert max_rows_per_task(output_df) <= 30
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_large_feed_does_not_broadcast_table_that_is_only_small_on_disk(spark):
    session = spark.newSession()
    events_df = session.range(10**7)
    customers_df = materialize(session.range(10**6))

    def uses_broadcast_join():
        return (
            "BroadcastHashJoin"
            in events_df.join(customers_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with feed.size_tasks_for_events(events_df):
        assert not uses_broadcast_join()
    assert uses_broadcast_join()


def test_large_captured_log_is_written_once(spark, busy_feed, tmp_path, monkeypatch):
    monkeypatch.setattr("keepline.sources.store.PARTITION_BYTES", 10_000)
    target = Store(spark, str(tmp_path / "target"), busy_feed)
    capture.dispatch_with_log(target.read(BUSINESS_EVENTS), target, LOAD_TIME)
    assert capture.read_captured_log(target).count() == 594
    assert len(list((tmp_path / "target").glob("*.network_quality/part-*"))) == 1
