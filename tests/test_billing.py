"""Tests for the pricing rules, using hand-calculated cases, and for the billing job."""

from datetime import date
from decimal import Decimal

from keepline.billing import offers
from keepline.billing.expected_sql import BEST_FIT_PLAN
from keepline.billing.queries import best_fit_plan
from keepline.billing.rating import run_billing
from keepline.plans.models import Models
from keepline.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import days, write_tables

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def test_rerun_with_different_rate_overwrites_invoices(spark, tmp_path):
    signups = {
        "metered": "2023-12-31",
        "unmetered": "2024-01-01",
        "no plan": "2024-01-31",
        "not yet": "2024-02-01",
    }
    source_dir = write_tables(
        tmp_path / "source",
        customers=[
            {"customer_id": key, "signup_date": days(day)}
            for key, day in signups.items()
        ],
        subscription_plans=[
            {"plan_id": 1, "monthly_fee": Decimal("9.99"), "data_limit_gb": 2},
            {"plan_id": 2, "monthly_fee": Decimal("69.99"), "data_limit_gb": 0},
        ],
        customer_subscriptions=[
            {"subscription_id": 1, "customer_id": "metered", "plan_id": 1},
            {"subscription_id": 2, "customer_id": "unmetered", "plan_id": 2},
        ],
        usage_records=[
            {
                "usage_id": 1,
                "customer_id": "metered",
                "billing_month": days(JANUARY),
                "data_used_gb": Decimal("2.5"),
            },
            {
                "usage_id": 2,
                "customer_id": "unmetered",
                "billing_month": days(JANUARY),
                "data_used_gb": 1000,
            },
        ],
    )
    models = Models.at(spark, source_dir, JANUARY)
    target = Store(spark, str(tmp_path / "invoices"))
    inputs_df = models.store.read("billing_inputs")
    run_billing(models, inputs_df, target)
    invoices_df = run_billing(models, inputs_df, target, overage_rate=Decimal("4.01"))

    assert sorted(
        invoices_df.selectExpr(
            "customer_id", "billing_month", "string(total_amount)"
        ).collect()
    ) == [
        ("metered", DECEMBER, "9.99"),
        ("metered", JANUARY, "12.00"),
        ("no plan", JANUARY, "29.99"),
        ("unmetered", JANUARY, "74.00"),
    ]
    partition_dirs = {path.split("/")[-2] for path in invoices_df.inputFiles()}
    assert partition_dirs == {"billing_month=2023-12-01", "billing_month=2024-01-01"}


def test_best_fit_plan_matches_reference_sql_with_multiple_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(offers, "PLANS_PER_PASS", 2)
    assert_same_rows(
        collect_rows(best_fit_plan(spark, awkward_dir)),
        run_sql(BEST_FIT_PLAN, awkward_dir),
    )
