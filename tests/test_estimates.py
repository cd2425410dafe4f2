"""Tests that sketches and samples meet their error bounds and linked accounts match a reference graph search."""

import math
import re
from collections import Counter, defaultdict

import pytest

from keepline.cdc.expected_sql import RECORDS
from keepline.events.impact import find_heavy_hitters
from keepline.operators.sampling import sample_rows
from keepline.plans.expected_sql import MODELS
from keepline.reports.expected_sql import ACTIVE_CUSTOMER_PLANS, OPEN_TICKETS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import read_rows


def index_by_columns(rows, *columns):
    return {tuple(row[column] for column in columns): row for row in rows}


def assert_near_rank(estimate, values, quantile, relative_error):
    tolerance = relative_error * len(values) + 1
    assert estimate in [
        value
        for rank, value in enumerate(values, 1)
        if abs(rank - quantile * len(values)) <= tolerance
    ]


@pytest.mark.parametrize("query", ["approx_active_customers"])
def test_distinct_customer_counts_within_error_bound(results, query, data_dir):
    sql = f"""{MODELS} SELECT date_trunc('month', billing_month)::DATE AS billing_month, state,
        list(customer_id) AS ids FROM invoiced WHERE billing_month IS NOT NULL GROUP BY ALL"""
    exact = index_by_columns(run_sql(sql, data_dir), "billing_month", "state")
    estimates = index_by_columns(results(query, data_dir), "billing_month", "state")
    assert estimates.keys() == exact.keys()
    for (month, state), row in estimates.items():
        assert row["invoices"] == len(exact[month, state]["ids"])
        for name, lookback in (("customers_1m", 0), ("customers_3m", 62)):
            groups = [
                group["ids"]
                for (m, s), group in exact.items()
                if s == state and 0 <= (month - m).days <= lookback
            ]
            true_count = len(set().union(*groups))
            assert abs(row[name] - true_count) <= 2 + 0.05 * true_count


@pytest.mark.parametrize("query", ["approx_network_percentiles"])
def test_network_percentiles_within_error_bound(results, query, data_dir):
    sql = f"""{MODELS} SELECT state, measure, list(value::DOUBLE ORDER BY value) AS values FROM (
        SELECT state, unnest(['signal_strength', 'data_speed_mbps', 'outage_minutes']) AS measure,
            unnest([signal_strength, data_speed_mbps, outage_minutes]) AS value
        FROM measurements JOIN people USING (customer_id)) WHERE value IS NOT NULL GROUP BY ALL"""
    exact = index_by_columns(run_sql(sql, data_dir), "state", "measure")
    estimates = index_by_columns(results(query, data_dir), "state", "measure")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["readings"] == len(exact[key]["values"])
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_rank(row[name], exact[key]["values"], quantile, 0.01)


@pytest.mark.parametrize("query", ["approx_replication_lag"])
def test_replication_lag_percentiles_within_error_bound(results, query, data_dir):
    sql = f"""{RECORDS} SELECT table_name, (logged_at AT TIME ZONE 'UTC')::DATE AS log_date,
        list_sort(list(epoch_ms(logged_at) - ts_ms)) AS lags FROM changes WHERE ts_ms IS NOT NULL GROUP BY ALL"""
    exact = index_by_columns(run_sql(sql, data_dir), "table_name", "log_date")
    estimates = index_by_columns(results(query, data_dir), "table_name", "log_date")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        lags = exact[key]["lags"]
        assert (row["changes"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert_near_rank(row[name], lags, quantile, 0.005)


def assert_heavy_hitters(actual_rows, counts):
    total = sum(counts.values())
    estimates = {row["customer_id"]: row["deliveries"] for row in actual_rows}
    assert {row["total_deliveries"] for row in actual_rows} == {total}
    assert all(
        key in estimates for key, count in counts.items() if count >= total / 1000
    )
    assert all(
        counts[key] >= total / 2000 >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )


@pytest.mark.parametrize("query", ["approx_heavy_customers"])
def test_heavy_hitters_within_error_bound(results, query, data_dir):
    customer_ids = (
        row["customer_id"] for row in read_rows(data_dir, "business_events")
    )
    assert_heavy_hitters(
        results(query, data_dir),
        Counter(key for key in customer_ids if key is not None),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(unassisted):
    key_expr = "CAST(CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS string) AS customer_id"
    events_df = unassisted.range(400_000, numPartitions=4).selectExpr(key_expr)
    counts = Counter(events_df.toArrow()["customer_id"].to_pylist())
    assert_heavy_hitters(
        [row.asDict() for row in find_heavy_hitters(events_df).collect()], counts
    )


@pytest.mark.parametrize(
    ("query", "population", "size"),
    [
        ("sample_active_customers", ACTIVE_CUSTOMER_PLANS, 2000),
        ("sample_open_tickets", OPEN_TICKETS, 200),
    ],
    ids=["subscriptions", "tickets"],
)
def test_samples_contain_distinct_eligible_rows(
    results, query, population, size, data_dir
):
    sample = results(query, data_dir)
    eligible = index_by_columns(run_sql(population, data_dir), *sample[0])
    assert (
        len(sample)
        == len(index_by_columns(sample, *sample[0]).keys() & eligible.keys())
        == min(size, len(eligible))
    )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    def sample_ids(df, seed):
        return {row.id for row in sample_rows(df, "id", 2000, seed).collect()}

    df = spark.range(40_000)
    sample = sample_ids(df, 42)
    assert sample == sample_ids(df.repartition(7), 42) != sample_ids(df, 43)
    bucket_counts = Counter(key // 10_000 for key in sample)
    assert all(abs(bucket_counts[n] - 500) <= 5 * math.sqrt(500) for n in range(4))


@pytest.mark.parametrize("query", ["linked_accounts"])
def test_linked_accounts_match_reference(results, query, data_dir):
    customers = {
        row["customer_id"]: row
        for row in read_rows(data_dir, "customers")
        if row["_cdc_op"] != "d"
    }
    ids_by_contact = defaultdict(set)
    for key, row in customers.items():
        ids_by_contact["email", (row["email"] or "").strip(" ").lower()].add(key)
        ids_by_contact["phone", re.sub("[^0-9]", "", row["phone_number"] or "")].add(
            key
        )
    groups = {key: {key} for key in customers}
    for (_, contact), keys in ids_by_contact.items():
        if contact:
            merged_group = set().union(*(groups[key] for key in keys))
            groups |= dict.fromkeys(merged_group, merged_group)

    def has_signup_after_churn(key):
        churn_date = (
            customers[key]["churn_date"] if customers[key]["is_churned"] == 1 else None
        )
        signup_dates = [
            customers[other]["signup_date"] for other in groups[key] - {key}
        ]
        return churn_date is not None and any(
            day is not None and day >= churn_date for day in signup_dates
        )

    expected = [
        {
            "customer_id": key,
            "group_id": min(group),
            "group_size": len(group),
            "came_back": has_signup_after_churn(key),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(results(query, data_dir), expected)
