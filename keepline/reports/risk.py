"""Reports that apply and evaluate the rule-based churn risk score."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.functions import rules
from keepline.functions.dates import month_ends
from keepline.functions.numbers import ratio, rounded, rounded_mean, rounded_ratio
from keepline.functions.sql import case, exprs, literal, literals
from keepline.plans.models import Models
from keepline.reports.subscriptions import plans_as_of
from keepline.schemas import CUSTOMERS, READINGS, SUBSCRIPTIONS, TICKETS


def score_breakdown(signals: DataFrame) -> DataFrame:
    """Return each customer's risk score, its five components and the largest contributor (the first on ties)."""
    points_cols = {name: f"{name}_points" for name in rules.RISK_TERMS}
    max_points = f"greatest({', '.join(points_cols.values())})"
    main_signal = case(
        (f"{column} > 0 AND {column} = {max_points}", literal(name))
        for name, column in points_cols.items()
    )
    return signals.selectExpr(
        "customer_id",
        *(
            f"{rounded(term, 3)} AS {points_cols[name]}"
            for name, term in rules.RISK_TERMS.items()
        ),
        f"{rules.RISK_SCORE} AS churn_risk_score",
    ).selectExpr("*", f"{main_signal} AS main_signal")


def cumulative_gains(customer_dim: DataFrame) -> DataFrame:
    """Compute flagged and churned counts, hit rate, capture rate and lift at each score threshold.

    Scores range from 0 to 100, so cumulative counts come from exploding the per-score counts over all thresholds.
    """
    per_score = customer_dim.groupBy(expr("churn_risk_score AS score")).agg(
        *exprs("count(*) AS n", "count_if(is_churned) AS n_churned")
    )
    aliases_by_operator = {
        "=": ("customers", "churned"),
        ">=": ("flagged", "flagged_churned"),
    }
    count_exprs = [
        f"sum(IF(score {operator} churn_risk_score, {count_col}, 0)) AS {alias}"
        for operator, aliases in aliases_by_operator.items()
        for count_col, alias in zip(("n", "n_churned"), aliases)
    ]
    per_threshold = (
        per_score.selectExpr("*", "explode(sequence(0, 100)) AS churn_risk_score")
        .groupBy("churn_risk_score")
        .agg(
            *exprs(*count_exprs, "sum(n) AS everyone", "sum(n_churned) AS all_churned")
        )
        .filter("customers > 0")
    )
    hit_rate = ratio("flagged_churned", "flagged")
    return per_threshold.selectExpr(
        "* EXCEPT (everyone, all_churned)",
        f"{hit_rate} AS hit_rate",
        f"{ratio('flagged_churned', 'all_churned')} AS capture_rate",
        f"try_divide({hit_rate}, {ratio('all_churned', 'everyone')}) AS lift",
    )


def build_call_list(customer_dim: DataFrame, limit_per_state: int = 100) -> DataFrame:
    """Return the highest-risk retained customers in each state, breaking ties by highest monthly fee.

    Spark applies the rank limit before the shuffle, so each task shuffles only its top rows even for a large state.
    """
    sort_order = "churn_risk_score DESC, monthly_fee DESC NULLS LAST, customer_id"
    ranked = customer_dim.filter("NOT is_churned").selectExpr(
        "customer_id",
        "state",
        f"row_number() OVER (PARTITION BY state ORDER BY {sort_order}) AS call_rank",
        "full_name",
        "churn_risk_score",
        "monthly_fee",
        "open_tickets",
        "poor_network_pct",
    )
    return ranked.filter(f"call_rank <= {limit_per_state}")


def score_history(models: Models, months: int = 12) -> DataFrame:
    """Compute each customer's point-in-time risk score at the last `months` month ends.

    Each table is read and shuffled once: it is aggregated to one row per customer with an array element per
    month end, and the rows are exploded by month only after the joins.
    """
    as_of_dates = month_ends(models.as_of, months)
    per_customer = (
        models.staged(CUSTOMERS)
        .join(
            _aggregate_as_of_days(
                models.staged(TICKETS), as_of_dates, _ticket_signals, "tickets"
            ),
            "customer_id",
            "left",
        )
        .join(
            _aggregate_as_of_days(
                models.staged(READINGS), as_of_dates, _poor_network_pct, "poor_pcts"
            ),
            "customer_id",
            "left",
        )
        .join(
            plans_as_of(models.staged(SUBSCRIPTIONS), as_of_dates),
            "customer_id",
            "left",
        )
    )
    signals = (
        per_customer.selectExpr(
            "*", f"posexplode(array({literals(as_of_dates)})) AS (position, as_of)"
        )
        .filter(rules.is_customer_on("as_of"))
        .selectExpr(
            "customer_id",
            "as_of",
            "datediff(as_of, signup_date) AS tenure_days",
            "tickets[position].recent AS tickets_last_90d",
            "tickets[position].satisfaction AS avg_satisfaction",
            "poor_pcts[position] AS poor_quality_pct",
            "plan_ids[position] AS plan_id",
        )
    )
    return signals.join(models.plans, "plan_id", "left").selectExpr(
        "customer_id",
        "as_of",
        "tenure_days",
        "coalesce(tickets_last_90d, 0) AS tickets_last_90d",
        "coalesce(avg_satisfaction, 0) AS avg_satisfaction",
        "coalesce(poor_quality_pct, 0) AS poor_network_pct",
        "plan_type",
        f"{rules.RISK_SCORE} AS churn_risk_score",
    )


def _aggregate_as_of_days(
    df: DataFrame,
    as_of_dates: list[date],
    build_agg_expr: Callable[[str], str],
    alias: str,
) -> DataFrame:
    array_elements = ", ".join(build_agg_expr(literal(day)) for day in as_of_dates)
    return df.groupBy("customer_id").agg(expr(f"array({array_elements}) AS {alias}"))


def _ticket_signals(day: str) -> str:
    satisfaction = rounded_mean(f"IF(ticket_date <= {day}, satisfaction_score, NULL)")
    return f"struct(count_if({rules.is_recent_ticket(day)}) AS recent, {satisfaction} AS satisfaction)"


def _poor_network_pct(day: str) -> str:
    as_of_filter = f"event_date <= {day}"
    return rounded_ratio(
        f"100 * count_if({as_of_filter} AND {rules.NETWORK_THRESHOLDS.is_poor})",
        f"count_if({as_of_filter})",
    )
