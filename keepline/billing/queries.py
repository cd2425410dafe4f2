"""Predefined billing queries."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keepline.billing import audit, offers, rating
from keepline.defaults import REPORT_DATE
from keepline.plans.models import Models
from keepline.schemas import BILLING_INPUTS, CUSTOMERS, INVOICES, PLANS, USAGE
from keepline.sources.store import Store


def billable_months(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's service months with the monthly fee, data limit and data usage."""
    return rating.build_billable_months(Models.at(spark, data_dir, as_of))


def monthly_billing_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    overage_rate: Decimal = rating.OVERAGE_RATE,
) -> DataFrame:
    """Generate one invoice per customer and service month from plan, usage, discount and payment data."""
    models = Models.at(spark, data_dir, as_of)
    return rating.run_billing(
        models, models.store.read(BILLING_INPUTS), Store.scratch(spark), overage_rate
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find months that were unbilled, double-billed, billed incorrectly or billed outside the service period."""
    models = Models.at(spark, data_dir, as_of)
    return audit.reconcile_invoices(
        rating.build_billable_months(models), models.staged(INVOICES)
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's unpaid invoice totals by aging bucket, with their churn status."""
    models = Models.at(spark, data_dir, as_of)
    return audit.age_receivables(
        models.staged(INVOICES), models.staged(CUSTOMERS), as_of
    )


def best_fit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest plan for each retained customer's usage history, and the resulting savings."""
    models = Models.at(spark, data_dir)
    retained = models.staged(CUSTOMERS, decode_flags=False).filter("is_churned = 0")
    customers = models.enriched.join(retained, "customer_id", "left_semi")
    return offers.find_cheapest_plans(
        customers, models.staged(USAGE), models.staged(PLANS)
    )
