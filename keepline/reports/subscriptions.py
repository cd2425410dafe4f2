"""Subscription reports: plan assignments, uptake, migrations and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.functions.dates import month_ends
from keepline.functions.numbers import amount, ratio
from keepline.functions.rules import data_limit_or_default
from keepline.functions.sql import case, exprs, literal
from keepline.operators.joins import lookup_join
from keepline.operators.ordered import scan_groups
from keepline.operators.sizing import broadcast_if_tiny
from keepline.sources.scratch import materialize

# The monthly allowance, in GB, that usage planning assumes for an unmetered plan.
PLANNING_LIMIT_GB = 30


def customer_plans(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return all subscriptions, active or not, that have a matching customer and plan."""
    all_subscriptions = subscriptions.selectExpr(
        "subscription_id", "customer_id", "plan_id", "is_active"
    )
    return (
        lookup_join(
            all_subscriptions,
            customers.selectExpr("customer_id", "is_churned"),
            ["customer_id"],
            "subscription_id",
            "inner",
        )
        .join(broadcast_if_tiny(plans), "plan_id")
        .selectExpr(*all_subscriptions.columns, "is_churned", "plan_name", "plan_type")
    )


def active_plans(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return plan terms for the active subscriptions of retained customers. Inputs must have raw 0/1 flags."""
    active = subscriptions.filter("is_active = 1").selectExpr(
        "subscription_id", "customer_id", "plan_id"
    )
    retained_customers = customers.filter("is_churned = 0").select("customer_id")
    retained_subscriptions = lookup_join(
        active, retained_customers, ["customer_id"], "subscription_id", "left_semi"
    )
    return retained_subscriptions.join(broadcast_if_tiny(plans), "plan_id").selectExpr(
        *active.columns,
        "monthly_fee",
        f"{data_limit_or_default('data_limit_gb', PLANNING_LIMIT_GB)} AS data_limit_gb",
        "coalesce(international != 0, false) AS international",
    )


def plan_uptake(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the plan catalog with all-time and active subscription counts."""
    counts = subscriptions.groupBy("plan_id").agg(
        *exprs("count(*) AS ever", "count_if(is_active) AS active")
    )
    return plans.join(counts, "plan_id", "left").selectExpr(
        "plan_id",
        "plan_name",
        "plan_type",
        "monthly_fee",
        "data_limit_gb",
        "call_minutes",
        "sms_limit",
        "is_international",
        "coalesce(ever, 0) AS subscriptions",
        "coalesce(active, 0) AS active_subscriptions",
    )


def count_plan_migrations(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count migrations between each pair of plans, with the fee change and churn among migrated customers."""
    valid_subscriptions = subscriptions.filter(
        "customer_id IS NOT NULL AND start_date IS NOT NULL AND plan_id IS NOT NULL"
    )
    transitions = scan_groups(
        valid_subscriptions.selectExpr(
            "customer_id", "start_date", "subscription_id", "plan_id AS from_plan_id"
        ),
        ["customer_id"],
        ["start_date", "subscription_id"],
        following={"to_plan_id": "from_plan_id", "moved_on": "start_date"},
    )
    migration_keys = ["from_plan_id", "to_plan_id"]
    per_customer = (
        transitions.filter("from_plan_id != to_plan_id")
        .groupBy("customer_id", *migration_keys)
        .agg(*exprs("count(*) AS moves", "sum(datediff(moved_on, start_date)) AS days"))
    )
    migration_aggs = exprs(
        "sum(moves) AS moves",
        "count(*) AS customers",
        "count_if(is_churned) AS churned_customers",
        f"{ratio('sum(days)', 'sum(moves)')} AS avg_days_before_move",
    )
    migrations = (
        per_customer.join(customers, "customer_id")
        .groupBy(*migration_keys)
        .agg(*migration_aggs)
    )
    from_fees, to_fees = (
        plans.selectExpr(f"plan_id AS {prefix}_plan_id", f"monthly_fee AS {prefix}_fee")
        for prefix in ("from", "to")
    )
    with_fees = migrations.join(from_fees, "from_plan_id", "left").join(
        to_fees, "to_plan_id", "left"
    )
    return with_fees.selectExpr(
        *migrations.columns, f"{amount('to_fee - from_fee')} AS fee_change"
    )


def plans_as_of(subscriptions: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Return a `plan_ids` array per customer, holding the plan in effect on each snapshot date, or null.

    A subscription is in effect from `start_date` (inclusive) to `end_date` (exclusive), regardless of
    `is_active`. Overlaps are resolved by latest start date, then by highest subscription ID.
    """

    def effective_plan_expr(date_expr: str) -> str:
        is_effective = f"start_date <= {date_expr} AND (end_date IS NULL OR end_date > {date_expr})"
        return f"max_by(plan_id, IF({is_effective}, struct(start_date, subscription_id), NULL))"

    plan_exprs = ", ".join(effective_plan_expr(literal(day)) for day in snapshot_dates)
    return subscriptions.groupBy("customer_id").agg(
        expr(f"array({plan_exprs}) AS plan_ids")
    )


def _count_transitions(
    customers: DataFrame, subscriptions: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Count customer state transitions between consecutive dates. `successor` is null for the last date."""

    def state_expr(position: int, date_expr: str) -> str:
        plan_state = f"coalesce(CAST(plan_ids[{position}] AS string), 'none')"
        return case(
            [
                (
                    f"signup_date <= {date_expr}",
                    f"IF(churn_date <= {date_expr}, 'churned', {plan_state})",
                )
            ]
        )

    state_exprs = ", ".join(
        state_expr(position, literal(day))
        for position, day in enumerate(snapshot_dates)
    )
    return (
        customers.join(
            plans_as_of(subscriptions, snapshot_dates), "customer_id", "left"
        )
        .selectExpr(f"array({state_exprs}) AS path")
        .selectExpr("path", "posexplode(path) AS (position, standing)")
        .filter("standing IS NOT NULL")
        .groupBy("standing", expr("get(path, position + 1) AS successor"))
        .agg(expr("count(*) AS customers"))
    )


def forecast_customer_base(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Forecast customer counts by plan and churn state with a Markov chain fitted to the past year's transitions.

    Each state accumulates an array of expected counts. Each month adds one join with the transition probabilities.
    """
    transitions = materialize(
        _count_transitions(customers, subscriptions, month_ends(as_of, 13))
    )
    states = transitions.groupBy("standing").agg(
        *exprs(
            "sum(IF(successor IS NULL, customers, 0)) AS today",
            "count(successor) = 0 AS stays_put",
        )
    )
    observed_probs = transitions.filter("successor IS NOT NULL").selectExpr(
        "standing",
        "successor",
        "customers / sum(customers) OVER (PARTITION BY standing) AS chance",
    )
    self_loops = states.selectExpr(
        "standing", "standing AS successor", "IF(stays_put, 1D, 0D) AS chance"
    )
    transition_probs = materialize(observed_probs.unionByName(self_loops))

    forecast = states.selectExpr("standing", "array(CAST(today AS double)) AS expected")
    state_history = "max(IF(standing = successor, expected, NULL))"
    next_month_agg = expr(
        f"array_append({state_history}, sum(chance * element_at(expected, -1))) AS expected"
    )
    for _ in range(months):
        forecast = (
            forecast.join(transition_probs, "standing")
            .groupBy("successor")
            .agg(next_month_agg)
            .toDF("standing", "expected")
        )
    monthly_forecast = forecast.selectExpr(
        "standing", "posexplode(expected) AS (months_ahead, expected_customers)"
    )
    return monthly_forecast.select("months_ahead", "standing", "expected_customers")
