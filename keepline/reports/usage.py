"""Reports on usage decline before churn. All inputs are staged tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from keepline.functions.dates import month_number, months_spanned
from keepline.functions.numbers import mean, ratio
from keepline.functions.sql import exprs, literal
from keepline.plans.revenue import monthly_usage
from keepline.schemas import CUSTOMER_MONTH

BASELINE_MONTHS = 3
DECLINE_SHARE = Decimal("0.7")

_AVG_COLUMN_NAMES = {
    "data_used_gb": "avg_data_gb",
    "call_minutes_used": "avg_call_minutes",
    "sms_sent": "avg_sms",
}


def usage_by_months_to_churn(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Return monthly usage per churned customer, with `months_to_churn` equal to 0 in the churn month."""
    customer_months = customers.filter("is_churned").selectExpr(
        "customer_id",
        "churn_date",
        f"explode({months_spanned('signup_date', 'churn_date')}) AS billing_month",
    )
    return customer_months.join(
        monthly_usage(usage, *_AVG_COLUMN_NAMES), CUSTOMER_MONTH, "left"
    ).selectExpr(
        *CUSTOMER_MONTH,
        f"{month_number('churn_date')} - {month_number('billing_month')} AS months_to_churn",
        *(f"coalesce({measure}, 0Y) AS {measure}" for measure in _AVG_COLUMN_NAMES),
    )


def mean_usage_before_churn(pre_churn_usage: DataFrame) -> DataFrame:
    """Average the output of `usage_by_months_to_churn` by the number of months until churn."""
    mean_aggs = (
        f"{mean(measure)} AS {alias}" for measure, alias in _AVG_COLUMN_NAMES.items()
    )
    return pre_churn_usage.groupBy("months_to_churn").agg(
        *exprs("count(*) AS customers", *mean_aggs)
    )


def find_usage_declines(
    usage: DataFrame, customers: DataFrame, threshold: Decimal = DECLINE_SHARE
) -> DataFrame:
    """Find customer months with data usage at or below `threshold` times the mean of the previous three months."""
    baseline_window = (
        f"OVER (PARTITION BY customer_id ORDER BY {month_number('billing_month')}"
        f" RANGE BETWEEN {BASELINE_MONTHS} PRECEDING AND 1 PRECEDING)"
    )
    declines = (
        monthly_usage(usage.filter("day(billing_month) = 1"), "data_used_gb")
        .selectExpr(
            "*",
            f"sum(data_used_gb) {baseline_window} AS earlier_gb",
            f"count(data_used_gb) {baseline_window} AS known",
        )
        .filter(f"known = {BASELINE_MONTHS} AND earlier_gb > 0")
        .filter(
            f"data_used_gb * {BASELINE_MONTHS} <= earlier_gb * {literal(threshold)}"
        )
    )
    months_to_churn = f"{month_number('churn_date')} - {month_number('billing_month')}"
    return declines.join(customers, "customer_id").selectExpr(
        *CUSTOMER_MONTH,
        "data_used_gb",
        f"{ratio('earlier_gb', 'known')} AS baseline_gb",
        f"coalesce(is_churned AND {months_to_churn} BETWEEN 0 AND 2, false) AS churned_soon",
    )
