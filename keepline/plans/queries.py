"""Query entry points for the models. Marts are written to a scratch store and read back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import REPORT_DATE
from keepline.plans import customers, refresh, revenue, staging
from keepline.plans.models import Models
from keepline.schemas import CUSTOMERS, SUBSCRIPTIONS
from keepline.sources.store import Store


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted customers with full name, normalized email, and decoded dates, timestamps and churn flag."""
    return Models.at(spark, data_dir).staged(CUSTOMERS)


def stg_customer_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted subscriptions with decoded dates, timestamps and flags."""
    return Models.at(spark, data_dir).staged(SUBSCRIPTIONS)


def stg_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union usage, invoices, tickets and network readings into one typed customer activity table."""
    models = Models.at(spark, data_dir)
    return staging.union_activity(
        {table: models.staged(table) for table in staging.ACTIVITY_DATES}
    )


def latest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active subscription for each customer ID that has one."""
    active_df = (
        Models.at(spark, data_dir)
        .staged(SUBSCRIPTIONS)
        .filter("is_active AND customer_id IS NOT NULL")
    )
    return customers.get_latest_subscriptions(
        active_df, "plan_id", "contract_length", "auto_renew"
    )


def int_customers_enriched(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return customers with their tenure and the plan of their latest active subscription."""
    return Models.at(spark, data_dir, as_of).enriched


def int_customer_support_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return nine churn-related support ticket metrics per customer."""
    return Models.at(spark, data_dir, as_of).support_summary


def int_customer_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six churn-related network quality metrics per customer."""
    return Models.at(spark, data_dir).network_summary


def lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue, overdue invoice count and average usage per invoiced customer, churned or not."""
    models = Models.at(spark, data_dir)
    customer_ids_df = models.staged(CUSTOMERS).select("customer_id")
    return models.lifetime_totals.drop("annual_loss").join(
        customer_ids_df, "customer_id"
    )


def dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the customer dimension: profile, plan, support and network metrics, and churn risk score."""
    return Store.scratch(spark).replace(
        refresh.DIMENSION, Models.at(spark, data_dir, as_of).dimension
    )


def fct_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue fact table: invoices with usage, plan type, state, and overdue and churn flags."""
    return Store.scratch(spark).replace(
        refresh.REVENUE_FACT, Models.at(spark, data_dir).revenue_fact
    )


def fct_churn_events(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the churn fact table: profile, revenue, annual loss, metrics and reason category per churned customer."""
    models = Models.at(spark, data_dir, as_of)
    churn_df = revenue.build_churn_fact(models.dimension, models.lifetime_totals)
    return Store.scratch(spark).replace(refresh.CHURN_FACT, churn_df)


def mart_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary of churn and revenue KPIs by month, plan type and state."""
    summary_df = revenue.build_kpi_summary(Models.at(spark, data_dir).billed_months)
    return revenue.sort_kpi_summary(
        Store.scratch(spark).replace(refresh.KPI_SUMMARY, summary_df)
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rebuild all fourteen models, replace them in the catalog, and report their row counts."""
    return refresh.refresh(Models.at(spark, data_dir, as_of), Store.scratch(spark))
