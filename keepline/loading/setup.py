"""Initialize a new installation with empty landing tables and a starter plan catalog."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from keepline.functions.sql import literal, literals
from keepline.loading.rows import to_landing_rows
from keepline.schemas import LANDING_TABLES, PLANS
from keepline.sources.store import Replace, Store

# Plan seed data: name, type, monthly fee, data in GB, minutes, SMS, international. None means unlimited.
STARTER_PLANS = (
    ("Basic Prepaid", "Prepaid", Decimal("9.99"), 2, 100, 100, 0),
    ("Standard Prepaid", "Prepaid", Decimal("19.99"), 5, 300, 300, 0),
    ("Premium Prepaid", "Prepaid", Decimal("29.99"), 15, None, 500, 0),
    ("Basic Postpaid", "Postpaid", Decimal("34.99"), 10, 500, 500, 0),
    ("Standard Postpaid", "Postpaid", Decimal("49.99"), 25, 1000, 1000, 0),
    ("Premium Postpaid", "Postpaid", Decimal("69.99"), None, None, None, 1),
    ("Business Plan", "Postpaid", Decimal("99.99"), None, None, None, 1),
    ("Student Plan", "Prepaid", Decimal("14.99"), 8, 500, 500, 0),
)


def initialize(target: Store, loaded_at: datetime) -> None:
    """Create any missing landing tables. Existing tables, including the plan catalog, are left unchanged."""
    new_tables = {
        table.name: target.read_or_empty(table.name)
        for table in LANDING_TABLES
        if not target.has(table.name)
    }
    if PLANS.name in new_tables:
        values_sql = ", ".join(
            f"({plan_id}, {literals(plan)})"
            for plan_id, plan in enumerate(STARTER_PLANS, start=1)
        )
        plans = target.spark.sql(
            f"VALUES {values_sql} AS plans({', '.join(PLANS.business_columns)})"
        )
        new_tables[PLANS.name] = to_landing_rows(
            plans, PLANS, literal(loaded_at), loaded_at
        )
    target.publish({name: Replace(df) for name, df in new_tables.items()})
