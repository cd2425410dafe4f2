"""Report entry points that read from a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import REPORT_DATE
from keepline.operators.sampling import sample_rows
from keepline.plans.models import Models
from keepline.reports import (
    churn,
    identity,
    revenue,
    risk,
    service,
    subscriptions,
    usage,
)
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    PLANS,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Table,
)


def _load_staged_tables(
    spark: SparkSession, data_dir: str, *tables: Table, decode_flags: bool = True
) -> list[DataFrame]:
    models = Models.at(spark, data_dir)
    return [models.staged(table, decode_flags) for table in tables]


def customer_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscription, active or not, with its plan and its customer's churn status."""
    return subscriptions.customer_plans(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, SUBSCRIPTIONS, PLANS)
    )


def active_customer_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active subscriptions of retained customers with their plan terms."""
    tables = _load_staged_tables(
        spark, data_dir, CUSTOMERS, SUBSCRIPTIONS, PLANS, decode_flags=False
    )
    return subscriptions.active_plans(*tables)


def sample_active_customers(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of active subscriptions with their plan terms."""
    return sample_rows(
        active_customer_plans(spark, data_dir), "subscription_id", size, seed
    )


def plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's terms with its total and active subscription counts."""
    return subscriptions.plan_uptake(
        *_load_staged_tables(spark, data_dir, SUBSCRIPTIONS, PLANS)
    )


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations between plans, with the fee change and churn among migrated customers."""
    return subscriptions.count_plan_migrations(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, SUBSCRIPTIONS, PLANS)
    )


def subscriber_base_projection(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast the plan mix and churn of current customers for twelve months from observed transition rates."""
    return subscriptions.forecast_customer_base(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, SUBSCRIPTIONS), as_of
    )


def churn_rate_by_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates for prepaid and postpaid subscriptions."""
    return churn.churn_rate_per_plan_type(customer_plans(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by age band, gender, state, plan, contract length and auto-renew setting."""
    models = Models.at(spark, data_dir)
    staged_subscriptions = models.staged(SUBSCRIPTIONS, decode_flags=False)
    return churn.churn_rate_per_segment(
        models.staged(CUSTOMERS), staged_subscriptions, models.plans
    )


def churn_loss_by_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate churned customers and lost revenue by month and churn reason category."""
    return churn.loss_by_category(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, INVOICES), as_of
    )


def churn_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPI subtotals for dashboards, with distinct customer counts at every grouping level."""
    return churn.kpi_rollup(Models.at(spark, data_dir).billed_months)


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up month cohort."""
    return churn.cohort_retention(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, INVOICES), as_of
    )


def tenure_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the survival probability at each observed tenure, per plan type."""
    return churn.survival_curve(Models.at(spark, data_dir).accounts, as_of)


def churn_risk_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split each customer's risk score into its five components so agents know which issues to address."""
    return risk.score_breakdown(Models.at(spark, data_dir, as_of).signals)


def risk_score_gains(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure how well each risk score threshold separates churned customers from the rest."""
    return risk.cumulative_gains(Models.at(spark, data_dir, as_of).dimension)


def risk_score_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each customer's point-in-time risk score at the last twelve month ends."""
    return risk.score_history(Models.at(spark, data_dir, as_of))


def retention_call_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top 100 retained customers by churn risk in each state."""
    return risk.build_call_list(Models.at(spark, data_dir, as_of).dimension)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue and invoice count per month."""
    return revenue.monthly_trend(*_load_staged_tables(spark, data_dir, INVOICES))


def revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's revenue change into new, returning, expansion, contraction and lost revenue."""
    return revenue.revenue_movement_by_month(
        *_load_staged_tables(spark, data_dir, INVOICES)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed customers per state for each month and its trailing three-month window."""
    return revenue.active_customer_estimates(
        *_load_staged_tables(spark, data_dir, INVOICES, CUSTOMERS)
    )


def months_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churned customer's usage for every month of tenure, with the number of months until churn."""
    return usage.usage_by_months_to_churn(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, USAGE)
    )


def pre_churn_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean usage by the number of months until churn."""
    return usage.mean_usage_before_churn(months_to_churn(spark, data_dir))


def usage_decline_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a customer's data usage dropped sharply and flag whether churn followed."""
    return usage.find_usage_declines(
        *_load_staged_tables(spark, data_dir, USAGE, CUSTOMERS)
    )


def tickets_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support tickets per customer, including customers with no tickets."""
    return service.count_tickets_per_customer(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, TICKETS)
    )


def avg_tickets_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean support ticket count for churned and for retained customers."""
    return service.mean_tickets_by_churn(tickets_per_customer(spark, data_dir))


def open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all support tickets that are open or in progress."""
    return service.filter_unresolved_tickets(
        *_load_staged_tables(spark, data_dir, TICKETS)
    )


def sample_open_tickets(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of open tickets for review."""
    unresolved_tickets = open_tickets(spark, data_dir).selectExpr(
        "ticket_id", "customer_id", "status"
    )
    return sample_rows(unresolved_tickets, "ticket_id", size, seed)


def support_backlog_daily(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count opened, resolved and outstanding tickets per day and priority."""
    return service.daily_backlog(*_load_staged_tables(spark, data_dir, TICKETS), as_of)


def tickets_after_poor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each support ticket with the customer's network quality over the preceding 30 days."""
    return service.network_before_tickets(
        *_load_staged_tables(spark, data_dir, TICKETS, READINGS)
    )


def network_by_churn_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network quality metrics by churn reason."""
    return service.network_by_churn_reason(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, READINGS)
    )


def approx_network_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of signal strength, data speed and outage duration per state."""
    return service.network_percentiles(
        *_load_staged_tables(spark, data_dir, CUSTOMERS, READINGS)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared email or phone number to distinguish true churn from repeat sign-ups."""
    return identity.account_groups(*_load_staged_tables(spark, data_dir, CUSTOMERS))
