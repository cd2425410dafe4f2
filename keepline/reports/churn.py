"""Churn and retention reports. All inputs are staged tables or models.

Window functions run over aggregates with at most one row per calendar day or month, never customer-level rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import product

from keepline.functions import rules
from keepline.functions.dates import month_number, month_start
from keepline.functions.numbers import (
    amount,
    mean,
    ratio,
    rounded,
    rounded_ratio,
    sum_or_zero,
)
from keepline.functions.sql import exprs, literal
from keepline.plans.customers import get_latest_subscriptions
from keepline.plans.revenue import annual_loss, monthly_totals

SEGMENT_DIMENSIONS = {
    "age_band": rules.age_band("age"),
    "gender": "gender",
    "state": "state",
    "plan_name": "plan_name",
    "contract_length": "CAST(contract_length AS string)",
    "auto_renew": "CAST(auto_renew AS string)",
}


def churn_rate_per_plan_type(customer_plans: DataFrame) -> DataFrame:
    """Compute the percentage of each plan type's subscriptions, active or not, whose customer has churned."""
    agg_exprs = exprs(
        "count(*) AS total",
        "count_if(is_churned) AS churned",
        f"{rounded_ratio('100 * count_if(is_churned)', 'count(*)', 1)} AS churn_pct",
    )
    return customer_plans.groupBy("plan_type").agg(*agg_exprs)


def churn_rate_per_segment(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute churn rate and lift over the overall rate for each segment of six dimensions in a single pass.

    `subscriptions` must have undecoded flags, because the raw values label the `auto_renew` segments.
    """
    latest_subscriptions = get_latest_subscriptions(
        subscriptions, "plan_id", "contract_length", "auto_renew"
    )
    plan_terms = latest_subscriptions.join(
        plans.selectExpr("plan_id", "plan_name"), "plan_id", "left"
    )
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in SEGMENT_DIMENSIONS.items()
    )
    segment_counts = (
        customers.join(plan_terms, "customer_id", "left")
        .selectExpr(
            f"stack({len(SEGMENT_DIMENSIONS)}, {stack_args}) AS (dimension, segment)",
            "is_churned",
        )
        .groupBy("dimension", "segment")
        .agg(*exprs("count(*) AS customers", "count_if(is_churned) AS churned"))
    )
    rate = ratio("churned", "customers")
    overall_rate = ratio(
        *(
            f"sum({name}) OVER (PARTITION BY dimension)"
            for name in ("churned", "customers")
        )
    )
    return segment_counts.selectExpr(
        "*", f"{rate} AS churn_rate", f"try_divide({rate}, {overall_rate}) AS lift"
    )


def loss_by_category(
    customers: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate churned customers, lifetime revenue and annual revenue loss by churn month and reason category."""
    customer_revenue = invoices.groupBy("customer_id").agg(
        *exprs("sum(total_amount) AS revenue", "count(total_amount) AS priced")
    )
    group_exprs = exprs(
        f"{month_start('churn_date')} AS churn_month",
        f"{rules.churn_category('churn_reason')} AS churn_category",
    )
    total_loss = f"sum({annual_loss('revenue', 'priced')})"
    agg_exprs = exprs(
        "count(*) AS churned_customers",
        f"{sum_or_zero('revenue')} AS lifetime_revenue",
        f"{rounded(total_loss)} AS annual_revenue_lost",
        f"{mean(rules.tenure_days(literal(as_of)))} AS avg_tenure_days",
    )
    share_expr = "churned_customers / sum(churned_customers) OVER (PARTITION BY churn_month) AS share_of_month"
    churned_customers = customers.filter("is_churned").join(
        customer_revenue, "customer_id", "left"
    )
    return (
        churned_customers.groupBy(*group_exprs)
        .agg(*agg_exprs)
        .selectExpr("*", share_expr)
    )


def kpi_rollup(billed_months: DataFrame) -> DataFrame:
    """Build a KPI cube over month, plan type and state, with distinct customer counts at every grouping level.

    A customer has one plan type and one state, so only rolling up months can double-count them. Pre-aggregating
    per customer with and without the month makes all counts additive and keeps the cube's input small.
    """
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("invoices", "overdue", "revenue")
    ]
    customer_cols = ["customer_id", "plan_type", "state"]
    per_customer = billed_months.groupingSets(
        [[*customer_cols, "billing_month"], customer_cols],
        *customer_cols,
        "billing_month",
    ).agg(
        *exprs(
            "grouping(billing_month) AS all_months",
            "bool_or(is_churn_month) AS churned",
            *sum_exprs,
        )
    )
    month_cols = ["all_months", "billing_month"]
    per_segment = per_customer.groupBy(*month_cols, "plan_type", "state").agg(
        *exprs("count(*) AS customers", "count_if(churned) AS churned", *sum_exprs)
    )
    grouping_sets = [
        [*month_cols, *dims]
        for dims in (["plan_type", "state"], ["plan_type"], ["state"], [])
    ]
    level_expr = "CAST(4 * all_months + 2 * grouping(plan_type) + grouping(state) AS int) AS grouping_level"
    totals = per_segment.groupingSets(
        grouping_sets, *month_cols, "plan_type", "state"
    ).agg(
        *exprs(
            level_expr,
            "sum(customers) AS active_customers",
            "sum(churned) AS churned_customers",
            *sum_exprs,
        )
    )
    return totals.selectExpr(
        "grouping_level",
        "billing_month",
        "plan_type",
        "state",
        "active_customers",
        "churned_customers",
        "invoices",
        "overdue AS overdue_count",
        f"{amount('revenue')} AS total_revenue",
        f"{ratio('churned_customers', 'active_customers')} AS churn_rate",
    )


def cohort_retention(
    customers: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up month cohort up to `as_of`."""

    def month_offset(date_expr: str) -> str:
        return f"{month_number(date_expr)} - {month_number('cohort_month')}"

    cohort_members = customers.selectExpr(
        "*", f"{month_start('signup_date')} AS cohort_month"
    ).filter(f"cohort_month <= {literal(as_of)}")
    churn_offset = f"IF(is_churned AND churn_date IS NOT NULL, greatest({month_offset('churn_date')}, 0), NULL)"
    churn_counts = cohort_members.groupBy(
        "cohort_month", F.expr(f"{churn_offset} AS month_no")
    ).agg(F.expr("count(*) AS left"))
    revenue = (
        monthly_totals(invoices)
        .join(cohort_members, "customer_id")
        .groupBy("cohort_month", F.expr(f"{month_offset('billing_month')} AS month_no"))
        .agg(F.expr("sum(revenue) AS revenue"))
    )
    month_spine = (
        churn_counts.groupBy("cohort_month")
        .agg(F.expr("sum(left) AS cohort_size"))
        .selectExpr(
            "*", f"explode(sequence(0, {month_offset(literal(as_of))})) AS month_no"
        )
    )
    join_keys = ["cohort_month", "month_no"]
    retained_expr = "cohort_size - coalesce(sum(left) OVER (PARTITION BY cohort_month ORDER BY month_no), 0)"
    cohort_months = month_spine.join(churn_counts, join_keys, "left").join(
        revenue, join_keys, "left"
    )
    return cohort_months.selectExpr(
        *join_keys,
        "cohort_size",
        f"{retained_expr} AS retained",
        f"{ratio(retained_expr, 'cohort_size')} AS retention_rate",
        f"{amount('coalesce(revenue, 0)')} AS revenue",
    )


def survival_curve(accounts: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each observed tenure, per plan type."""
    event_counts = (
        accounts.selectExpr(
            "plan_type",
            f"{rules.tenure_days(literal(as_of))} AS tenure_days",
            "is_churned",
        )
        .filter("tenure_days >= 0")
        .groupBy("plan_type", "tenure_days")
        .agg(
            *exprs(
                "count_if(is_churned) AS churned",
                "count_if(is_churned IS NOT TRUE) AS censored",
            )
        )
    )
    at_risk_expr = "sum(churned + censored) OVER (PARTITION BY plan_type ORDER BY tenure_days DESC) AS at_risk"
    cumulative_window = Window.partitionBy("plan_type").orderBy("tenure_days")
    return event_counts.selectExpr(
        "plan_type", "tenure_days", at_risk_expr, "churned", "censored"
    ).withColumn(
        "survival", product(F.expr("1 - churned / at_risk")).over(cumulative_window)
    )
