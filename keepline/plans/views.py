"""SQL definitions of the staging and intermediate models, since a catalog can only persist views as SQL text.

The views reuse the expressions of the DataFrame models to keep both in sync.
"""

from __future__ import annotations

from datetime import date

from keepline.plans import customers
from keepline.plans.customers import PlanScope
from keepline.plans.staging import IS_NOT_DELETED, staged_columns
from keepline.schemas import (
    CUSTOMERS,
    LANDING_TABLES,
    PLANS,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    Table,
)


def staging_views(landing: str) -> dict[str, str]:
    """Map each staging view name to its query over the tables in the `landing` namespace."""
    return {
        f"stg_{table.name}": f"SELECT {', '.join(staged_columns(table))} FROM {landing}.{table.name} WHERE {IS_NOT_DELETED}"
        for table in LANDING_TABLES
    }


def intermediate_views(staging: str, as_of: date, scope: PlanScope) -> dict[str, str]:
    """Map each intermediate view name to its query over the views in the `staging` namespace."""

    def build_summary_query(table: Table, agg_exprs: list[str]) -> str:
        return (
            f"SELECT customer_id, {', '.join(agg_exprs)} FROM {staging}.stg_{table.name}"
            " WHERE customer_id IS NOT NULL GROUP BY customer_id"
        )

    subscription_struct = (
        "struct(plan_id AS subscribed_plan, start_date, contract_length, auto_renew)"
    )
    enriched_query = f"""
        WITH newest AS (
            SELECT customer_id, max_by({subscription_struct}, struct({', '.join(customers.SUBSCRIPTION_ORDER)})) AS held
            FROM {staging}.stg_{SUBSCRIPTIONS.name} WHERE {scope.condition} GROUP BY customer_id),
        terms AS (SELECT {', '.join(customers.PLAN_TERMS)} FROM {staging}.stg_{PLANS.name})
        SELECT {', '.join(customers.enriched_columns(as_of))}
        FROM {staging}.stg_{CUSTOMERS.name}
        LEFT JOIN (SELECT customer_id, held.* FROM newest) USING (customer_id)
        LEFT JOIN terms ON plan_id = subscribed_plan"""
    return {
        "int_customers_enriched": enriched_query,
        "int_customer_support_summary": build_summary_query(
            TICKETS, customers.support_signals(as_of)
        ),
        "int_customer_network_summary": build_summary_query(
            READINGS, customers.network_signals()
        ),
    }
