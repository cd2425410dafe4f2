"""Retention offers: price each customer's usage history under alternative plans."""

from __future__ import annotations

from decimal import Decimal
from itertools import islice

from pyspark.sql import DataFrame, Row

from keepline.billing.rating import OVERAGE_RATE, UNMETERED_LIMIT_GB
from keepline.functions.numbers import amount
from keepline.functions.rules import data_limit_or_default
from keepline.functions.sql import case, exprs, literal
from keepline.operators.keyed import empty, first_per_key, union_by_name
from keepline.plans.revenue import monthly_usage

# Plans are inlined into the query in batches of this size. Any realistic price list fits in one batch.
PLANS_PER_PASS = 64

_LIMIT = data_limit_or_default("data_limit_gb", UNMETERED_LIMIT_GB)
_SCHEMA = (
    "customer_id string, months bigint, current_plan_id bigint, current_cost decimal(20,4), "
    "best_plan_id bigint, best_cost decimal(20,4), saving decimal(20,4)"
)


def find_cheapest_plans(
    customers: DataFrame,
    usage: DataFrame,
    plans: DataFrame,
    overage_rate: Decimal = OVERAGE_RATE,
) -> DataFrame:
    """Find the cheapest plan and the resulting savings for each enriched customer with usage.

    A plan's cost is its monthly fees plus overage charges, so one overage sum per distinct data limit is enough
    to price every plan. Usage is aggregated once per batch and never cross joined with the plans.
    """
    usage_by_month = monthly_usage(usage, "coalesce(data_used_gb, 0BD) AS data_used_gb")
    candidates = _get_candidate_plans(plans).toLocalIterator()
    batch_results = []
    while batch := list(islice(candidates, PLANS_PER_PASS)):
        batch_results.append(
            _price_candidate_plans(customers, usage_by_month, batch, overage_rate)
        )
    if not batch_results:
        return empty(customers.sparkSession, _SCHEMA)

    # Only the batch containing the current plan's data limit produces a non-null current_cost.
    agg_exprs = exprs("max(current_cost) AS current_cost", "min(best) AS best")
    costs = (
        union_by_name(batch_results)
        .groupBy("customer_id", "months", "current_plan_id")
        .agg(*agg_exprs)
    )
    return costs.selectExpr(
        "* EXCEPT (best)",
        "best.plan_id AS best_plan_id",
        "best.cost AS best_cost",
        f"{amount('current_cost - best.cost')} AS saving",
    )


def _get_candidate_plans(plans: DataFrame) -> DataFrame:
    """Return the lowest-fee plan per data limit, breaking ties by lowest id. No other plan can be cheaper."""
    priced_plans = plans.filter("monthly_fee IS NOT NULL").selectExpr(
        f"{_LIMIT} AS limit_gb", "monthly_fee", "plan_id"
    )
    return first_per_key(priced_plans, ["limit_gb"], ["monthly_fee", "plan_id"])


def _price_candidate_plans(
    customers: DataFrame,
    usage_by_month: DataFrame,
    candidates: list[Row],
    overage_rate: Decimal,
) -> DataFrame:
    """Return each customer's cheapest candidate (`best`), and their current plan's cost if a candidate has its limit."""
    overage_cols = {
        literal(plan.limit_gb): f"excess_{index}"
        for index, plan in enumerate(candidates)
    }

    def build_cost_expr(fee: str, limit: str) -> str:
        return amount(
            f"months * {fee} + {literal(overage_rate)} * {overage_cols[limit]}"
        )

    overage_sums = (
        f"sum(greatest(data_used_gb - {limit}, 0BD)) AS {name}"
        for limit, name in overage_cols.items()
    )
    current_cost = case(
        (f"{_LIMIT} = {limit}", build_cost_expr("monthly_fee", limit))
        for limit in overage_cols
    )
    offers = (
        f"struct({build_cost_expr(literal(plan.monthly_fee), limit)} AS cost, {plan.plan_id}L AS plan_id)"
        for plan, limit in zip(candidates, overage_cols)
    )
    usage_totals = usage_by_month.groupBy("customer_id").agg(
        *exprs("count(*) AS months", *overage_sums)
    )
    return usage_totals.join(customers, "customer_id").selectExpr(
        "customer_id",
        "months",
        "plan_id AS current_plan_id",
        f"{current_cost} AS current_cost",
        f"array_min(array({', '.join(offers)})) AS best",
    )
