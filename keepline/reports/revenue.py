"""Revenue trend reports. All inputs are staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions.dates import month_number, month_start, months_spanned
from keepline.functions.numbers import amount
from keepline.functions.sql import exprs
from keepline.operators.joins import lookup_join
from keepline.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def monthly_trend(invoices: DataFrame) -> DataFrame:
    """Return billed revenue and invoice count per billing month, oldest first, including unpaid invoices."""
    agg_exprs = exprs(
        f"{amount('sum(total_amount)')} AS revenue", "count(*) AS invoices"
    )
    return invoices.groupBy("billing_month").agg(*agg_exprs).orderBy("billing_month")


def revenue_movement_by_month(invoices: DataFrame) -> DataFrame:
    """Split each month's revenue change into new, returning, expansion, contraction and lost revenue.

    Each customer's billed months are compared using lag and lead, which avoids generating their unbilled months.
    """
    customer_revenue = (
        invoices.filter(
            "customer_id IS NOT NULL AND billing_month IS NOT NULL AND total_amount IS NOT NULL"
        )
        .groupBy(
            "customer_id", F.expr(f"{month_start('billing_month')} AS billing_month")
        )
        .agg(F.expr("sum(total_amount) AS billed"))
    )
    window_clause = "OVER (PARTITION BY customer_id ORDER BY billing_month)"
    revenue_changes = customer_revenue.selectExpr(
        "billing_month",
        "billed",
        f"lag(billing_month) {window_clause} = add_months(billing_month, -1) AS continues",
        f"billed - lag(billed) {window_clause} AS growth",
        f"lead(billing_month) {window_clause} <=> add_months(billing_month, 1) AS stays",
    )
    movement_exprs = {
        "new_revenue": "IF(continues IS NULL, billed, 0)",
        "returning_revenue": "IF(NOT continues, billed, 0)",
        "expansion": "IF(continues, greatest(growth, 0), 0)",
        "contraction": "IF(continues, greatest(-growth, 0), 0)",
    }
    measure_exprs = {
        **movement_exprs,
        "closing": "billed",
        "leaving": "IF(stays, 0, billed)",
    }
    monthly_totals = revenue_changes.groupBy("billing_month").agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in measure_exprs.items()))
    )
    monthly_totals = materialize(monthly_totals)
    prior_month_totals = monthly_totals.selectExpr(
        "add_months(billing_month, 1) AS billing_month",
        "closing AS opening",
        "leaving AS lost_revenue",
    )
    month_range = monthly_totals.selectExpr(
        "min(billing_month) AS first_month", "max(billing_month) AS last_month"
    )
    month_spine = month_range.selectExpr(
        f"explode({months_spanned('first_month', 'last_month')}) AS billing_month"
    )
    amount_cols = ("opening", *movement_exprs, "lost_revenue", "closing")
    return (
        month_spine.join(monthly_totals, "billing_month", "left")
        .join(prior_month_totals, "billing_month", "left")
        .selectExpr(
            "billing_month",
            *(f"{amount(f'coalesce({name}, 0)')} AS {name}" for name in amount_cols),
        )
    )


def active_customer_estimates(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct billed customers per state for each month and its trailing three-month window.

    One HyperLogLog sketch is built per state and month; the three-month estimate unions these sketches.
    """
    dated_invoices = invoices.filter("billing_month IS NOT NULL").selectExpr(
        "bill_id", "customer_id", f"{month_start('billing_month')} AS billing_month"
    )
    sketches = (
        lookup_join(
            dated_invoices,
            customers.selectExpr("customer_id", "state"),
            ["customer_id"],
            "bill_id",
            "inner",
        )
        .groupBy("billing_month", "state")
        .agg(
            *exprs(
                "count(*) AS invoices",
                f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_BITS}) AS sketch",
            )
        )
    )
    trailing_window = (
        f"PARTITION BY state ORDER BY {month_number('billing_month')} RANGE 2 PRECEDING"
    )
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS customers_1m",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({trailing_window})) AS customers_3m",
    )
