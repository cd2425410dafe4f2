"""Measure the event feed's impact on customers and find the customers with the highest event volume."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from keepline.events.dispatch import stage_events
from keepline.events.feed import size_tasks_for_tables
from keepline.functions.numbers import amount
from keepline.functions.rules import IS_OPEN
from keepline.functions.sql import exprs
from keepline.operators.keyed import union_by_name
from keepline.operators.sketches import frequent_items
from keepline.plans.models import Models
from keepline.plans.refresh import DIMENSION
from keepline.plans.staging import exclude_deleted, decode_epoch_columns
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
)
from keepline.sources.scratch import materialize
from keepline.sources.store import Store

# Minimum share of all event deliveries for an account to count as a heavy hitter.
HEAVY_HITTER_SHARE = 0.001


def rescore(
    events: DataFrame, target: Store, as_of: date, loaded_at: datetime
) -> DataFrame:
    """Apply events, publish the tables with a rebuilt dimension, and return the dimension with `previous_score`."""
    baseline_scores = Models(target, as_of).dimension.selectExpr(
        "customer_id", "churn_risk_score AS previous_score"
    )
    stage_events(target, events, loaded_at)
    with size_tasks_for_tables(
        *(
            target.read(table.name)
            for table in (CUSTOMERS, SUBSCRIPTIONS, TICKETS, READINGS)
        )
    ):
        # Materialize here, or the caller's action would run both in the same tasks, capped at the session's partition count.
        previous_scores = materialize(baseline_scores)
        dimension = target.replace(DIMENSION, Models(target, as_of).dimension)
        return materialize(dimension.join(previous_scores, "customer_id", "left"))


def compute_account_totals(tables: Store) -> DataFrame:
    """Return each customer's churn status and account totals.

    Totals cover active subscriptions, invoices, readings, open tickets, data usage and billed amount.
    """
    metrics_by_table = {
        SUBSCRIPTIONS: ["IF(is_active = 1, 1, 0) AS active_subscriptions"],
        INVOICES: ["1 AS invoices", "total_amount AS billed_amount"],
        READINGS: ["1 AS readings"],
        TICKETS: [f"IF({IS_OPEN}, 1, 0) AS open_tickets"],
        USAGE: ["data_used_gb"],
    }
    count_columns = ("active_subscriptions", "invoices", "readings", "open_tickets")
    amount_columns = ("data_used_gb", "billed_amount")
    rows = union_by_name(
        exclude_deleted(tables.read(table.name)).selectExpr("customer_id", *metrics)
        for table, metrics in metrics_by_table.items()
    )
    totals = rows.groupBy("customer_id").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in count_columns + amount_columns))
    )
    customers = exclude_deleted(tables.read(CUSTOMERS.name)).selectExpr(
        *decode_epoch_columns("customer_id", "is_churned", "churn_date")
    )
    return customers.join(totals, "customer_id", "left").selectExpr(
        *customers.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        *(f"{amount(f'coalesce({name}, 0)')} AS {name}" for name in amount_columns),
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every account with at least `min_share` of all deliveries, and none with less than half of that.

    Uses a single-pass frequent-items sketch to avoid shuffling by customer. The sketch is sized to keep the
    error below a quarter of `min_share`, and the threshold is midway between the two bounds.
    """
    customer_events = events.filter("customer_id IS NOT NULL")
    approx_counts = frequent_items(
        customer_events,
        "customer_id",
        listed=round(2 / min_share),
        tracked=round(16 / min_share),
    )
    return approx_counts.filter(f"count >= total * {0.75 * min_share}D").toDF(
        "customer_id", "deliveries", "total_deliveries"
    )
