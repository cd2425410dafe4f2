"""Consistency checks for contradictory rows that pass the source constraints but silently distort churn metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.functions.rules import IS_OPEN
from keepline.functions.sql import literal
from keepline.operators.keyed import union_by_name
from keepline.plans.staging import stage
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    USAGE_MEASURES,
    Table,
)
from keepline.sources.store import Store

_CHARGES = "base_charge + coalesce(overage_charge, 0) - coalesce(discount_amount, 0)"

# Finding names and their predicates, by table. `subscriptions` is the customer's active subscription count.
CHECKS = {
    CUSTOMERS: {
        "churned_without_date": "is_churned = 1 AND churn_date IS NULL",
        "retained_with_churn_date": "is_churned = 0 AND churn_date IS NOT NULL",
        "churn_before_signup": "churn_date < signup_date",
        "churned_but_subscribed": "is_churned = 1 AND subscriptions > 0",
        "retained_without_subscription": "is_churned = 0 AND subscriptions IS NULL",
        "several_active_subscriptions": "subscriptions > 1",
    },
    SUBSCRIPTIONS: {
        "ends_before_start": "end_date < start_date",
        "active_with_end_date": "is_active = 1 AND end_date IS NOT NULL",
        "inactive_without_end_date": "is_active = 0 AND end_date IS NULL",
    },
    USAGE: {
        "mid_month_date": "day(billing_month) != 1",
        "negative_usage": f"least({', '.join(USAGE_MEASURES)}) < 0",
        "more_roaming_than_days": "roaming_days > day(last_day(billing_month))",
    },
    INVOICES: {
        "mid_month_date": "day(billing_month) != 1",
        # Each amount is rounded separately, so allow a one-cent tolerance.
        "total_does_not_add_up": f"abs({_CHARGES} - total_amount) > 0.01",
        "paid_without_date": "payment_status = 'Paid' AND payment_date IS NULL",
        "unpaid_with_date": "payment_status IN ('Pending', 'Overdue') AND payment_date IS NOT NULL",
    },
    TICKETS: {
        "score_out_of_range": "satisfaction_score NOT BETWEEN 1 AND 5",
        "resolved_before_opened": "resolution_days < 0",
        "open_but_resolved": f"{IS_OPEN} AND resolution_days IS NOT NULL",
    },
}


def find(tables: Store) -> DataFrame:
    """Return `table_name`, `row_key` and `finding` for each failed check on each non-deleted row."""
    dfs = {
        table: stage(tables.read(table.name), table, decode_flags=False)
        for table in CHECKS
    }
    active_counts = (
        dfs[SUBSCRIPTIONS]
        .filter("is_active = 1")
        .groupBy("customer_id")
        .agg(expr("count(*) AS subscriptions"))
    )
    dfs[CUSTOMERS] = dfs[CUSTOMERS].join(active_counts, "customer_id", "left")

    def find_failed_checks(table: Table) -> DataFrame:
        finding_exprs = ", ".join(
            f"IF({predicate}, {literal(name)}, NULL)"
            for name, predicate in CHECKS[table].items()
        )
        return (
            dfs[table]
            .filter(" OR ".join(CHECKS[table].values()))
            .selectExpr(
                f"{literal(table.name)} AS table_name",
                f"CAST({table.key} AS string) AS row_key",
                f"explode(array_compact(array({finding_exprs}))) AS finding",
            )
        )

    return union_by_name(map(find_failed_checks, CHECKS))
