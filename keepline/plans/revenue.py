"""The revenue and churn fact tables and the KPI summary. All inputs are staged tables.

Only the revenue fact needs invoice-level rows. The other models pre-aggregate by customer and month, which
reduces even the largest account to one row per month and replaces distinct customer counts with row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first

from keepline.functions import rules
from keepline.functions.numbers import amount, ratio, rounded, rounded_ratio
from keepline.functions.sql import exprs
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import last_per_key
from keepline.schemas import CUSTOMER_MONTH


def monthly_usage(usage_df: DataFrame, *measures: str) -> DataFrame:
    """Return `measures` per customer and billing month, deduplicated by keeping the highest `usage_id`."""
    valid_df = usage_df.filter("customer_id IS NOT NULL AND billing_month IS NOT NULL")
    latest_df = last_per_key(
        valid_df.selectExpr(*CUSTOMER_MONTH, "usage_id", *measures),
        CUSTOMER_MONTH,
        ["usage_id"],
    )
    return latest_df.drop("usage_id")


def monthly_totals(
    invoices_df: DataFrame, *extra_group_cols: str, is_overdue: str = rules.IS_OVERDUE
) -> DataFrame:
    """Aggregate invoices by customer and billing month. `priced` counts invoices with a non-null amount."""
    agg_exprs = exprs(
        "count(*) AS invoices",
        "count(total_amount) AS priced",
        f"count_if({is_overdue}) AS overdue",
        "sum(total_amount) AS revenue",
        "sum(overage_charge) AS overage",
    )
    return invoices_df.groupBy(*CUSTOMER_MONTH, *extra_group_cols).agg(*agg_exprs)


def monthly_totals_from_fact(fact_df: DataFrame) -> DataFrame:
    """Compute `monthly_totals` from the revenue fact, keeping columns that are constant per customer and month."""
    extra_group_cols = (
        "plan_type",
        "state",
        "is_churn_month",
        "data_used_gb",
        "call_minutes_used",
    )
    return monthly_totals(fact_df, *extra_group_cols, is_overdue="is_overdue")


def annual_loss(revenue: str, priced_invoice_count: str) -> str:
    """Return SQL for annual revenue lost to churn: 12 times the average invoice amount, or 0 if there is none."""
    return f"coalesce({rounded_ratio(f'12 * {revenue}', priced_invoice_count)}, 0)"


def revenue_fact(
    invoices_df: DataFrame, usage_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Enrich invoices with monthly usage and the customer's plan type and state.

    `accounts_df` contains customers with their latest plan type. Invoices with no matching customer are dropped.
    """
    fact_df = invoices_df.selectExpr(
        "bill_id",
        *CUSTOMER_MONTH,
        "total_amount",
        "overage_charge",
        f"{rules.IS_OVERDUE} AS is_overdue",
    )
    customers_df = accounts_df.selectExpr(
        "customer_id", "plan_type", "state", "is_churned", "churn_date"
    )
    monthly_usage_df = monthly_usage(usage_df, "data_used_gb", "call_minutes_used")
    with_usage_df = lookup_join(fact_df, monthly_usage_df, CUSTOMER_MONTH, "bill_id")
    return lookup_join(
        with_usage_df,
        customers_df,
        ["customer_id"],
        "bill_id",
        "inner",
        keys_like=fact_df,
    ).selectExpr(
        "bill_id",
        *CUSTOMER_MONTH,
        "total_amount",
        "overage_charge",
        "data_used_gb",
        "call_minutes_used",
        "plan_type",
        "state",
        "is_overdue",
        f"{rules.IS_CHURN_MONTH} AS is_churn_month",
    )


def lifetime_totals(invoices_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Compute revenue, overdue count, annual loss and average usage per invoice for each invoiced customer ID."""
    monthly_usage_df = monthly_usage(usage_df, "data_used_gb", "call_minutes_used")
    return totals_per_customer(
        monthly_totals(invoices_df).join(monthly_usage_df, CUSTOMER_MONTH, "left")
    )


def totals_per_customer(monthly_df: DataFrame) -> DataFrame:
    """Compute `lifetime_totals` from `monthly_totals` rows that already include monthly usage."""

    def mean_per_invoice(measure: str) -> str:
        return ratio(
            f"sum({amount(measure)} * invoices)",
            f"sum(IF({measure} IS NULL, 0, invoices))",
        )

    agg_exprs = exprs(
        f"{amount('sum(revenue)')} AS total_revenue",
        f"{ratio('sum(revenue)', 'sum(priced)')} AS avg_monthly_revenue",
        "count(billing_month) AS active_months",
        "sum(overdue) AS overdue_months",
        f"{mean_per_invoice('data_used_gb')} AS avg_monthly_data_gb",
        f"{mean_per_invoice('call_minutes_used')} AS avg_monthly_minutes",
        f"{annual_loss('sum(revenue)', 'sum(priced)')} AS annual_loss",
    )
    return monthly_df.groupBy("customer_id").agg(*agg_exprs)


def build_churn_fact(dimension_df: DataFrame, lifetime_df: DataFrame) -> DataFrame:
    """Build one row per churned customer with their profile, lifetime revenue, annual loss and churn reason."""
    profile_cols = ("full_name", "gender", "age", "age_band", "state")
    plan_cols = ("plan_name", "plan_type", "monthly_fee")
    contract_cols = (
        "tenure_days",
        "tenure_months",
        "contract_length",
        "auto_renew",
        "is_international",
    )
    billing_cols = ("avg_monthly_revenue", "active_months", "overdue_months")
    usage_cols = ("avg_monthly_data_gb", "avg_monthly_minutes")
    ticket_cols = (
        "total_tickets",
        "critical_tickets",
        "avg_satisfaction",
        "tickets_last_90d",
    )
    network_cols = (
        "avg_signal_strength",
        "avg_data_speed_mbps",
        "poor_network_pct",
        "total_outage_minutes",
    )
    churned_df = dimension_df.filter("is_churned").join(
        lifetime_df, "customer_id", "left"
    )
    return churned_df.selectExpr(
        "customer_id",
        "churn_date",
        "churn_reason",
        *profile_cols,
        *plan_cols,
        *contract_cols,
        "coalesce(total_revenue, 0) AS lifetime_revenue",
        *(f"coalesce({c}, 0) AS {c}" for c in billing_cols + usage_cols),
        "coalesce(annual_loss, 0) AS estimated_annual_revenue_lost",
        *ticket_cols,
        "support_priority_score",
        *network_cols,
        "churn_risk_score",
        f"{rules.churn_category('churn_reason')} AS churn_category",
        "_loaded_at",
    )


def billed_months(invoices_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Inner join `monthly_totals` to customers, adding plan type, state and `is_churn_month`."""
    customers_df = accounts_df.selectExpr(
        "customer_id", "plan_type", "state", "is_churned", "churn_date"
    )
    return (
        monthly_totals(invoices_df)
        .join(customers_df, "customer_id")
        .selectExpr(
            "* EXCEPT (is_churned, churn_date)",
            f"{rules.IS_CHURN_MONTH} AS is_churn_month",
        )
    )


def build_kpi_summary(monthly_df: DataFrame) -> DataFrame:
    """Aggregate `billed_months` into churn and revenue KPIs by month, plan type and state.

    The churn and overdue rates divide invoice counts by customer counts, so they can exceed 100% when customers
    have multiple invoices in a month.
    """
    churn_count_expr = "sum(IF(is_churn_month, invoices, 0))"
    kpi_exprs = exprs(
        "count(*) AS active_customers",
        f"{churn_count_expr} AS churned_customers",
        f"{rounded('sum(revenue)')} AS total_revenue",
        f"{rounded_ratio('sum(revenue)', 'sum(priced)')} AS arpu",
        f"{rounded('sum(overage)')} AS overage_revenue",
        "sum(overdue) AS overdue_count",
        f"{rounded('sum(IF(is_churn_month, revenue, 0))')} AS lost_revenue",
        f"{rounded_ratio(f'100 * {churn_count_expr}', 'count(*)')} AS churn_rate_pct",
        f"{rounded_ratio('100 * sum(overdue)', 'count(*)')} AS overdue_rate_pct",
    )
    return monthly_df.groupBy("billing_month", "plan_type", "state").agg(*kpi_exprs)


def sort_kpi_summary(summary_df: DataFrame) -> DataFrame:
    """Sort the KPI summary for display by billing month, then total revenue, both descending with nulls first."""
    return summary_df.orderBy(
        desc_nulls_first("billing_month"), desc_nulls_first("total_revenue")
    )
