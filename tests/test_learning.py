"""Tests that the fitted models are accurate on held-out data and free of leakage from future data."""

from decimal import Decimal

import numpy as np
import pytest

from keepline.defaults import FORECAST_MONTH, PREDICTION_CUTOFF
from keepline.plans.expected_sql import MODELS
from keepline.plans.staging import ACTIVITY_DATES
from keepline.schemas import LANDING_TABLES
from tests.support.compare import run_sql
from tests.support.tables import days, read_rows, write_tables


@pytest.fixture(scope="module")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def column_array(rows, column):
    return np.array([row[column] for row in rows], dtype=float)


def values_by_customer(rows, column):
    return {row["customer_id"]: row[column] for row in rows}


def test_churn_probabilities_meet_auc_and_calibration_thresholds(results, large_dir):
    rows = results("churn_prediction", large_dir)
    probability = column_array(rows, "churn_probability")
    churned = column_array(rows, "churned") == 1
    margins = probability[churned, None] - probability[~churned]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.72
    assert 1 / 1.5 <= probability.mean() / churned.mean() <= 1.5


@pytest.mark.parametrize("query", ["churn_prediction"])
def test_churn_probabilities_ignore_data_after_cutoff(
    results, query, data_dir, tmp_path
):
    def is_after_cutoff(day):
        return day is not None and day > days(PREDICTION_CUTOFF)

    tables = {table.name: read_rows(data_dir, table.name) for table in LANDING_TABLES}
    for table, date_column in ACTIVITY_DATES.items():
        tables[table.name] = [
            row for row in tables[table.name] if not is_after_cutoff(row[date_column])
        ]
    rollback_rules = {
        "customers": (
            "churn_date",
            {"is_churned": 0, "churn_reason": None, "updated_at": None},
        ),
        "customer_subscriptions": ("end_date", {"is_active": 1}),
        "billing_records": ("payment_date", {"payment_status": "Pending"}),
    }
    for name, (date_column, earlier_state) in rollback_rules.items():
        for row in tables[name]:
            if is_after_cutoff(row[date_column]):
                row.update(earlier_state | {date_column: None})

    full_data_scores = values_by_customer(results(query, data_dir), "churn_probability")
    cutoff_scores = values_by_customer(
        results(query, write_tables(tmp_path, **tables)), "churn_probability"
    )
    assert all(0 <= probability <= 1 for probability in full_data_scores.values())
    assert cutoff_scores == pytest.approx(full_data_scores, abs=1e-9)


@pytest.mark.parametrize("query", ["risk_signal_weights"])
def test_signal_weights_minimize_regularized_loss(results, query, data_dir):
    features_sql = f"""{MODELS} SELECT s.is_churned, list_append(points[:4], if(a.plan_type = 'Prepaid', 5, 0)) AS points
        FROM signals s JOIN accounts a USING (customer_id) WHERE s.is_churned IS NOT NULL"""
    customers = run_sql(features_sql, data_dir)
    features = np.column_stack(
        [column_array(customers, "points"), np.ones(len(customers))]
    )
    penalty = np.diag([0.001] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T
            @ (probs - column_array(customers, "is_churned"))
            / len(customers)
            + penalty @ weights
        )
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            customers
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    rows = results(query, data_dir)
    expected = dict(
        zip(
            ["tickets", "network", "satisfaction", "tenure", "prepaid", "intercept"],
            np.exp(weights),
        )
    )
    assert {row["term"]: row["odds_ratio"] for row in rows} == pytest.approx(
        expected, rel=1e-9
    )
    assert {row["customers"] for row in rows} == {len(customers)}


@pytest.mark.parametrize("query", ["customer_segments"])
def test_segments_converge_with_low_within_cluster_variance(results, query, data_dir):
    rows = results(query, data_dir)
    sql = f"""{MODELS} SELECT customer_id, avg(greatest(sms_sent, 0)) AS avg_sms
        FROM usage_rows JOIN people USING (customer_id) GROUP BY ALL"""
    assert values_by_customer(rows, "avg_sms") == pytest.approx(
        values_by_customer(run_sql(sql, data_dir), "avg_sms")
    )

    points = np.log1p(
        [
            column_array(rows, name)
            for name in ("avg_data_gb", "avg_call_minutes", "avg_sms")
        ]
    ).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = column_array(rows, "segment").astype(int)
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.45 * (points**2).sum()
    )


def test_forecast_beats_previous_month_baseline_without_leakage(
    results, data_dirs, tmp_path
):
    rows = results("usage_forecast", data_dirs["sample"])
    labeled = [row for row in rows if row["actual_gb"] is not None]
    actual = np.log1p(column_array(labeled, "actual_gb"))
    errors = {
        name: abs(np.log1p(column_array(labeled, name)) - actual).mean()
        for name in ("forecast_gb", "previous_gb")
    }
    assert errors["forecast_gb"] < errors["previous_gb"]

    usage = [
        (
            row | {"data_used_gb": Decimal(500)}
            if (row["billing_month"] or 0) >= days(FORECAST_MONTH)
            else row
        )
        for row in read_rows(data_dirs["sample"], "usage_records")
    ]
    modified_dir = write_tables(
        tmp_path,
        usage_records=usage,
        customers=read_rows(data_dirs["sample"], "customers"),
    )
    forecasts = values_by_customer(
        results("usage_forecast", modified_dir), "forecast_gb"
    )
    assert forecasts == pytest.approx(values_by_customer(rows, "forecast_gb"), rel=1e-9)


@pytest.mark.parametrize("query", ["usage_forecast"])
def test_forecast_is_finite_for_all_customers_with_previous_month_usage(
    results, query, data_dir
):
    sql = f"""{MODELS} SELECT customer_id, data_used_gb FROM used JOIN people USING (customer_id)
        WHERE billing_month = DATE '2023-11-01' AND data_used_gb >= 0"""
    rows = results(query, data_dir)
    assert values_by_customer(rows, "previous_gb") == values_by_customer(
        run_sql(sql, data_dir), "data_used_gb"
    )
    assert all(0 <= row["forecast_gb"] < np.inf for row in rows)
