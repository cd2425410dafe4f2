"""Tests the models against hand-calculated results for five customers, and their publication to the catalog."""

from datetime import date
from decimal import Decimal

import pytest

from keepline.plans import refresh, revenue
from keepline.plans.customers import PlanScope
from keepline.plans.models import Models
from keepline.schemas import CUSTOMERS
from keepline.sources.store import Store
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.tables import days, write_tables

AS_OF = date(2024, 1, 31)


def table(columns, *rows):
    def to_landing_value(name, value):
        if name.endswith(("_date", "_month")):
            return days(value)
        return Decimal(str(value)) if isinstance(value, float) else value

    return [
        {
            name: to_landing_value(name, value)
            for name, value in zip(columns.split(), row)
        }
        for row in rows
    ]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    source_dir = write_tables(
        tmp_path_factory.mktemp("five_customers"),
        customers=table(
            "customer_id age state signup_date churn_date is_churned churn_reason _cdc_op",
            ("C1", 24, "CA", "2023-12-01", None, 0, None, None),
            (
                "C2",
                65,
                "TX",
                "2023-06-01",
                "2023-11-28",
                1,
                "Poor network quality",
                "u",
            ),
            ("C3", None, "CA", "2023-11-02", None, 0, None, "c"),
            (
                "C4",
                35,
                "TX",
                "2023-10-01",
                "2023-12-29",
                1,
                "No longer needs service",
                "u",
            ),
            ("C5", 40, "NY", "2023-05-01", None, 0, None, "d"),
        ),
        subscription_plans=table(
            "plan_id plan_type",
            (1, "Prepaid"),
            (2, "Prepaid"),
            (5, "Postpaid"),
            (6, "Postpaid"),
        ),
        customer_subscriptions=table(
            "subscription_id customer_id plan_id start_date is_active",
            (1, "C1", 1, "2023-12-01", 1),
            (2, "C2", 5, "2023-06-01", 0),
            (3, "C3", 2, "2023-11-02", 1),
            (4, "C3", 6, "2023-11-02", 1),
            (5, "C4", 2, "2023-10-01", 0),
        ),
        support_tickets=table(
            "ticket_id customer_id ticket_date satisfaction_score",
            (1, "C1", "2024-01-10", 2),
            (2, "C1", "2024-01-20", None),
            (3, "C2", "2023-11-02", 1),
            (4, "C2", "2023-11-01", 2),
            (5, "C2", "2023-07-01", None),
        ),
        network_quality=table(
            "nq_id customer_id signal_strength dropped_calls data_speed_mbps outage_minutes",
            (1, "C1", -60, 0, 80, 0),
            (2, "C1", -85, 3, 10, 20),
            (3, "C1", -95, 5, 3, 40),
            (4, "C2", -90, 6, 5, 60),
            (5, "C2", -70, 3, 12, 30),
        ),
        billing_records=table(
            "bill_id customer_id billing_month overage_charge total_amount payment_status",
            (1, "C1", "2023-12-01", 5, 14.99, "Paid"),
            (2, "C1", "2024-01-01", 0, 8.99, "Pending"),
            (3, "C2", "2023-10-01", 0, 49.99, "Paid"),
            (4, "C2", "2023-11-01", 0, 49.99, "Overdue"),
            (5, "C2", "2023-11-01", 2.51, 52.50, "Overdue"),
            (6, "C3", "2024-01-01", 0, 69.99, "Paid"),
        ),
        usage_records=table(
            "usage_id customer_id billing_month data_used_gb call_minutes_used",
            (3, "C2", "2023-10-01", 10, 300),
            (4, "C2", "2023-11-01", 4, 120),
        ),
    )
    return Models.at(spark, source_dir, AS_OF)


def test_risk_scores_at_boundary_values(models):
    columns = (
        "age_band",
        "tenure_days",
        "plan_id",
        "tickets_last_90d",
        "poor_network_pct",
        "churn_risk_score",
    )
    dimension = collect_by_key(models.dimension, "customer_id")
    assert {
        key: tuple(row[name] for name in columns) for key, row in dimension.items()
    } == {
        "C1": ("18-24", 61, 1, 2, Decimal("33.33"), 57),
        "C2": ("65+", 180, None, 1, 100, 45),
        "C3": ("65+", 90, 6, 0, 0, 8),
        "C4": ("35-44", 89, None, 0, 0, 15),
    }
    assert (
        dimension["C3"]["avg_signal_strength"],
        dimension["C3"]["avg_data_speed_mbps"],
    ) == (-70, 50)


def test_latest_scope_keeps_plan_of_churned_customer(models):
    dimension = collect_by_key(
        Models(models.store, AS_OF, PlanScope.LATEST).dimension, "customer_id"
    )
    assert (dimension["C4"]["plan_type"], dimension["C4"]["churn_risk_score"]) == (
        "Prepaid",
        20,
    )


def test_kpi_summary_values_and_sort_order(models):
    summary = revenue.sort_kpi_summary(
        revenue.build_kpi_summary(models.billed_months)
    ).collect()
    assert [
        (str(row.billing_month), str(row.arpu), row.churn_rate_pct) for row in summary
    ] == [
        ("2024-01-01", "69.99", 0),
        ("2024-01-01", "8.99", 0),
        ("2023-12-01", "14.99", 0),
        ("2023-11-01", "51.25", 200),
        ("2023-10-01", "49.99", 0),
    ]


def test_second_refresh_replaces_marts_in_catalog(spark, models, tmp_path):
    session = spark.newSession()
    source = Store(session, models.store.root)
    target = Store(session, str(tmp_path))
    first_result = refresh.refresh(
        Models(source, date(2024, 1, 1)), target, "five_"
    ).collect()
    assert sorted(
        refresh.refresh(Models(source, AS_OF), target, "five_").collect()
    ) == sorted(first_result)

    assert session.sql(
        "SELECT tenure_days FROM five_marts.dim_customers WHERE customer_id = 'C1'"
    ).first() == (61,)
    churn_df = session.sql(
        "SELECT estimated_annual_revenue_lost, churn_category FROM five_marts.fct_churn_events"
    )
    assert sorted(churn_df.collect()) == [
        (0, "Customer Service"),
        (Decimal("609.92"), "Network Quality"),
    ]
    stats_df = session.sql("DESCRIBE EXTENDED five_marts.fct_monthly_revenue").filter(
        "col_name = 'Statistics'"
    )
    assert stats_df.first().data_type.endswith(" 6 rows")


def test_published_views_match_models_in_another_session(spark, awkward_dir, tmp_path):
    models = Models.at(spark, awkward_dir)
    other_session = spark.newSession()
    refresh.refresh(models, Store(spark, str(tmp_path)), "shared_")
    expected = {
        "shared_staging.stg_customers": models.staged(CUSTOMERS),
        "shared_intermediate.int_customers_enriched": models.enriched,
        "shared_intermediate.int_customer_support_summary": models.support_summary,
        "shared_intermediate.int_customer_network_summary": models.network_summary,
    }
    for name, expected_df in expected.items():
        assert other_session.table(name).dtypes == expected_df.dtypes
        assert_same_rows(
            collect_rows(other_session.table(name)), collect_rows(expected_df)
        )
