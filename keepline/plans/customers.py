"""The customer dimension and its upstream models. All inputs are staged tables.

Tickets, readings and subscriptions are reduced to one row per customer before being joined to customers, so
every join is one-to-one and reuses the partitioning of the preceding aggregation.
"""

from __future__ import annotations

from datetime import date
from enum import Enum

from pyspark.sql import DataFrame

from keepline.functions import rules
from keepline.functions.numbers import rounded_mean, rounded_ratio
from keepline.functions.sql import case, exprs, literal
from keepline.operators.keyed import last_per_key

# Dimension defaults for customers with no measured signal strength (dBm) or data speed (Mbit/s).
DEFAULT_SIGNAL_STRENGTH = -70
DEFAULT_DATA_SPEED = 50

# Orders subscriptions from oldest to newest. Null start dates sort last, and the highest ID wins ties.
SUBSCRIPTION_ORDER = ("start_date IS NULL", "start_date", "subscription_id")

PLAN_TERMS = (
    "plan_id",
    "plan_name",
    "plan_type",
    "monthly_fee",
    "data_limit_gb",
    "is_international",
)
_PERSONAL_COLUMNS = ("customer_id", "full_name", "email", "gender", "age")
_ACCOUNT_COLUMNS = (
    "state",
    "city",
    "signup_date",
    "churn_date",
    "is_churned",
    "churn_reason",
)


class PlanScope(Enum):
    """Which subscriptions are considered when determining a customer's plan.

    Churn ends all subscriptions, so churned customers have no plan under ACTIVE. LATEST keeps their last plan.
    """

    ACTIVE = "active"
    LATEST = "latest"

    @property
    def condition(self) -> str:
        """SQL predicate that filters staged subscriptions to this scope."""
        return "is_active" if self is PlanScope.ACTIVE else "true"


def get_latest_subscriptions(subscriptions_df: DataFrame, *columns: str) -> DataFrame:
    """Return the ID, start date and `columns` of each customer's most recently started subscription."""
    selected_df = subscriptions_df.selectExpr(
        "customer_id", "subscription_id", "start_date", *columns
    )
    return last_per_key(selected_df, ["customer_id"], SUBSCRIPTION_ORDER)


def with_latest_plan_type(
    customers_df: DataFrame, subscriptions_df: DataFrame, plans_df: DataFrame
) -> DataFrame:
    """Add the plan type of each customer's latest subscription, active or not."""
    plan_types_df = get_latest_subscriptions(subscriptions_df, "plan_id").join(
        plans_df, "plan_id"
    )
    return customers_df.join(
        plan_types_df.selectExpr("customer_id", "plan_type"), "customer_id", "left"
    )


def enrich(
    customers_df: DataFrame,
    subscriptions_df: DataFrame,
    plans_df: DataFrame,
    as_of: date,
    scope: PlanScope = PlanScope.ACTIVE,
) -> DataFrame:
    """Enrich customers with tenure and the plan and contract details of their latest subscription in `scope`."""
    in_scope_df = subscriptions_df.filter(scope.condition)
    latest_df = get_latest_subscriptions(
        in_scope_df, "plan_id AS subscribed_plan", "contract_length", "auto_renew"
    )
    plan_terms_df = plans_df.selectExpr("plan_id AS subscribed_plan", *PLAN_TERMS)
    joined_df = customers_df.join(
        latest_df.join(plan_terms_df, "subscribed_plan", "left"), "customer_id", "left"
    )
    return joined_df.selectExpr(*enriched_columns(as_of))


def enriched_columns(as_of: date) -> list[str]:
    """Return the select expressions `enrich` applies to customers joined to their latest subscription and plan."""
    return [
        *_PERSONAL_COLUMNS,
        *_ACCOUNT_COLUMNS,
        f"{rules.tenure_days(literal(as_of))} AS tenure_days",
        *PLAN_TERMS,
        "contract_length",
        "auto_renew",
        "start_date AS sub_start_date",
        "updated_at",
        "cdc_op",
        "cdc_event_at",
        "_loaded_at",
    ]


def _aggregate_per_customer(df: DataFrame, agg_exprs: list[str]) -> DataFrame:
    return (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*exprs(*agg_exprs))
    )


def support_summary(tickets_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate support tickets into nine metrics per customer."""
    return _aggregate_per_customer(tickets_df, support_signals(as_of))


def support_signals(as_of: date) -> list[str]:
    """Return the aggregate expressions for `support_summary`."""
    points_expr = case(
        (
            (f"priority = {literal(name)}", str(n))
            for name, n in rules.PRIORITY_POINTS.items()
        ),
        "0",
    )
    return [
        "count(*) AS total_tickets",
        f"count_if({rules.IS_OPEN}) AS open_tickets",
        "count_if(priority = 'Critical') AS critical_tickets",
        "count_if(priority = 'High') AS high_tickets",
        f"{rounded_mean('resolution_days')} AS avg_resolution_days",
        f"{rounded_mean('satisfaction_score')} AS avg_satisfaction",
        f"count_if({rules.is_recent_ticket(literal(as_of))}) AS tickets_last_90d",
        f"sum({points_expr}) AS priority_score",
        "max(ticket_date) AS last_ticket_date",
    ]


def network_summary(
    df: DataFrame, thresholds: rules.NetworkThresholds = rules.NETWORK_THRESHOLDS
) -> DataFrame:
    """Aggregate network readings into six metrics per customer."""
    return _aggregate_per_customer(df, network_signals(thresholds))


def network_signals(
    thresholds: rules.NetworkThresholds = rules.NETWORK_THRESHOLDS,
) -> list[str]:
    """Return the aggregate expressions for `network_summary`."""
    poor_count_expr = f"count_if({thresholds.is_poor})"
    return [
        f"{rounded_mean('signal_strength')} AS avg_signal_strength",
        f"{rounded_mean('data_speed_mbps')} AS avg_data_speed_mbps",
        "sum(outage_minutes) AS total_outage_minutes",
        "sum(dropped_calls) AS total_dropped_calls",
        f"{poor_count_expr} AS poor_quality_readings",
        f"{rounded_ratio(f'100 * {poor_count_expr}', 'count(*)')} AS poor_quality_pct",
    ]


def with_signals(
    enriched_df: DataFrame, support_df: DataFrame, network_df: DataFrame
) -> DataFrame:
    """Left join the support and network summaries to customers. Missing metrics remain null."""
    return enriched_df.join(support_df, "customer_id", "left").join(
        network_df, "customer_id", "left"
    )


def dimension(signals_df: DataFrame) -> DataFrame:
    """Build the customer dimension from `with_signals`: profile, plan, metrics and churn risk score.

    The score is computed before nulls are filled, so missing satisfaction is reported as 0 but adds no risk.
    """

    def coalesce_to_zero(*columns: str) -> list[str]:
        return [f"coalesce({c}, 0) AS {c}" for c in columns]

    return signals_df.selectExpr(
        *_PERSONAL_COLUMNS,
        f"{rules.age_band('age')} AS age_band",
        *_ACCOUNT_COLUMNS,
        "tenure_days",
        f"{rounded_ratio('tenure_days', '30', 1)} AS tenure_months",
        *PLAN_TERMS,
        "contract_length",
        "auto_renew",
        *coalesce_to_zero(
            "total_tickets", "open_tickets", "critical_tickets", "high_tickets"
        ),
        *coalesce_to_zero(
            "avg_resolution_days", "avg_satisfaction", "tickets_last_90d"
        ),
        "coalesce(priority_score, 0) AS support_priority_score",
        "last_ticket_date",
        f"coalesce(avg_signal_strength, {DEFAULT_SIGNAL_STRENGTH}) AS avg_signal_strength",
        f"coalesce(avg_data_speed_mbps, {DEFAULT_DATA_SPEED}) AS avg_data_speed_mbps",
        *coalesce_to_zero("total_outage_minutes", "total_dropped_calls"),
        "coalesce(poor_quality_pct, 0) AS poor_network_pct",
        "coalesce(poor_quality_readings, 0) AS poor_network_months",
        f"{rules.RISK_SCORE} AS churn_risk_score",
        "updated_at",
        "_loaded_at",
    )
