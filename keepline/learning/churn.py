"""Predict which customers will churn within the next two months.

The model is trained on all earlier cutoffs whose labels are known by the prediction cutoff. To avoid leakage,
features are point-in-time correct: they exclude later records, payments and ticket ratings, and never use
subscription end dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from keepline.functions import rules
from keepline.functions.dates import month_number
from keepline.functions.numbers import mean, ratio
from keepline.functions.sql import exprs, literal, literals
from keepline.learning import logistic
from keepline.learning.features import feature_array
from keepline.plans.models import Models
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
)
from keepline.sources.scratch import materialize

HORIZON_MONTHS = 2
RIDGE_PENALTY = 0.00002

_SNAPSHOT_KEYS = ["customer_id", "cutoff"]
_MEASURES = ("data_used_gb", "call_minutes_used", "sms_sent")

_USAGE_TREND = " + ".join(
    f"coalesce(ln(latest_{name} + 0.1) - ln(usual_{name} + 0.1), 0)"
    for name in _MEASURES
)
_FEATURES = (
    "ln(1 + datediff(cutoff, signup_date))",
    "datediff(cutoff, signup_date) < 90",
    "plan_type = 'Prepaid'",
    "contract_length > 1",
    "auto_renew",
    f"least(greatest(({_USAGE_TREND}) / 3, -1), 0)",
    "usual_data_used_gb IS NULL",
    "unpaid_share",
    "ln(1 + least(recent_tickets, 10))",
    "least(greatest(3 - satisfaction, 0), 2)",
    "poor_share",
    "poor_share >= 0.5",
)


def build_feature_snapshots(models: Models, cutoffs: list[date]) -> DataFrame:
    """Build one row per cutoff and customer active on it, with `features` and the horizon's `churned` label."""

    def explode_cutoffs(df: DataFrame, date_column: str) -> DataFrame:
        exploded = df.selectExpr("*", f"explode(array({literals(cutoffs)})) AS cutoff")
        return exploded.filter(f"{date_column} <= cutoff")

    def aggregate_by_snapshot(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy(*_SNAPSHOT_KEYS).agg(*exprs(*aggregates))

    months_ago = f"({month_number('cutoff')} - {month_number('billing_month')})"
    period_conditions = {"latest": f"{months_ago} = 0", "usual": f"{months_ago} > 0"}
    score_at_cutoff = "IF(greatest(resolution_days, 0) <= datediff(cutoff, ticket_date), satisfaction_score, NULL)"
    subscriptions = models.staged(SUBSCRIPTIONS).join(
        models.plans.select("plan_id", "plan_type"), "plan_id", "left"
    )
    feature_groups = [
        aggregate_by_snapshot(
            explode_cutoffs(subscriptions, "start_date"),
            "max_by(struct(plan_type, contract_length, auto_renew), struct(start_date, subscription_id)) AS terms",
        ).selectExpr(*_SNAPSHOT_KEYS, "terms.*"),
        aggregate_by_snapshot(
            explode_cutoffs(models.staged(USAGE), "billing_month").filter(
                f"{months_ago} <= 6"
            ),
            *(
                f"{mean(f'IF({condition} AND {name} >= 0, {name}, NULL)')} AS {period}_{name}"
                for period, condition in period_conditions.items()
                for name in _MEASURES
            ),
        ),
        aggregate_by_snapshot(
            explode_cutoffs(models.staged(INVOICES), "billing_month").filter(
                f"{months_ago} BETWEEN 1 AND 6"
            ),
            f"{ratio('count_if((payment_date <= cutoff) IS NOT TRUE)', 'count(*) + 1')} AS unpaid_share",
        ),
        aggregate_by_snapshot(
            explode_cutoffs(models.staged(TICKETS), "ticket_date"),
            f"count_if({rules.is_recent_ticket('cutoff')}) AS recent_tickets",
            f"{mean(score_at_cutoff)} AS satisfaction",
        ),
        aggregate_by_snapshot(
            explode_cutoffs(models.staged(READINGS), "event_date"),
            f"{ratio(f'count_if({rules.NETWORK_THRESHOLDS.is_poor})', 'count(*) + 1')} AS poor_share",
        ),
    ]
    customers = explode_cutoffs(models.staged(CUSTOMERS), "signup_date").filter(
        rules.is_customer_on("cutoff")
    )
    for feature_group in feature_groups:
        customers = customers.join(feature_group, _SNAPSHOT_KEYS, "left")
    horizon_end = f"last_day(add_months(cutoff, {HORIZON_MONTHS}))"
    return customers.selectExpr(
        *_SNAPSHOT_KEYS,
        f"coalesce(is_churned AND churn_date <= {horizon_end}, false) AS churned",
        f"{feature_array(_FEATURES)} AS features",
    )


def _get_training_cutoffs(models: Models, cutoff: date) -> list[date]:
    """Return the month ends that have usage data and whose labels are known by the cutoff."""
    month_ends = (
        models.staged(USAGE).selectExpr("last_day(billing_month) AS day").distinct()
    )
    labeled_cutoffs = month_ends.filter(
        f"last_day(add_months(day, {HORIZON_MONTHS})) <= {literal(cutoff)}"
    )
    return sorted(day for (day,) in labeled_cutoffs.collect())


def predict_churn(models: Models, cutoff: date) -> DataFrame:
    """Return the two-month churn probability and actual outcome for each customer active at the cutoff.

    Falls back to the smoothed historical churn rate unless the training data contains both classes.
    """
    snapshots = materialize(
        build_feature_snapshots(
            models, [*_get_training_cutoffs(models, cutoff), cutoff]
        )
    )
    training_df = snapshots.filter(f"cutoff < {literal(cutoff)}").selectExpr(
        "features", "churned AS label", "1 AS count"
    )

    num_examples, num_churned = training_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    if 0 < num_churned < num_examples:
        probability = logistic.probability(
            logistic.fit(
                training_df, len(_FEATURES), RIDGE_PENALTY, num_churned / num_examples
            )
        )
    else:
        probability = literal((num_churned + 1) / (num_examples + 2))
    scoring_df = snapshots.filter(f"cutoff = {literal(cutoff)}")
    return scoring_df.selectExpr(
        "customer_id", "churned", f"{probability} AS churn_probability"
    )
