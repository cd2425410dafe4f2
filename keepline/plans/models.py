"""The model graph, built from the landing tables in a store."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import REPORT_DATE
from keepline.operators.sizing import broadcast_if_tiny
from keepline.plans import customers, revenue
from keepline.plans.customers import PlanScope
from keepline.plans.staging import stage
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    PLANS,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Table,
)
from keepline.sources.store import Store


class Models:
    """Lazily built model DataFrames over a single version of the landing tables."""

    def __init__(
        self,
        store: Store,
        as_of: date = REPORT_DATE,
        scope: PlanScope = PlanScope.ACTIVE,
    ):
        self.store = store
        self.as_of = as_of
        self.scope = scope

    @classmethod
    def at(cls, spark: SparkSession, path: str, as_of: date = REPORT_DATE) -> Models:
        """Create the models from the landing tables at `path`."""
        return cls(Store(spark, path), as_of)

    def staged(self, table: Table, decode_flags: bool = True) -> DataFrame:
        """Return the staging model for a landing table."""
        return stage(self.store.read(table.name), table, decode_flags)

    @cached_property
    def plans(self) -> DataFrame:
        """Staged plans, with a broadcast hint if the table is small enough."""
        return broadcast_if_tiny(self.staged(PLANS))

    @cached_property
    def enriched(self) -> DataFrame:
        """Customers enriched with tenure and plan details."""
        return customers.enrich(
            self.staged(CUSTOMERS),
            self.staged(SUBSCRIPTIONS),
            self.plans,
            self.as_of,
            self.scope,
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Staged customers with the plan type of their latest subscription, active or not."""
        return customers.with_latest_plan_type(
            self.staged(CUSTOMERS), self.staged(SUBSCRIPTIONS), self.plans
        )

    @cached_property
    def support_summary(self) -> DataFrame:
        """Support ticket metrics per customer."""
        return customers.support_summary(self.staged(TICKETS), self.as_of)

    @cached_property
    def network_summary(self) -> DataFrame:
        """Network quality metrics per customer."""
        return customers.network_summary(self.staged(READINGS))

    @cached_property
    def signals(self) -> DataFrame:
        """Enriched customers joined to the support and network summaries, before nulls are filled."""
        return customers.with_signals(
            self.enriched, self.support_summary, self.network_summary
        )

    @cached_property
    def dimension(self) -> DataFrame:
        """The customer dimension."""
        return customers.dimension(self.signals)

    @cached_property
    def revenue_fact(self) -> DataFrame:
        """The revenue fact table, with one row per invoice that has a matching customer."""
        return revenue.revenue_fact(
            self.staged(INVOICES), self.staged(USAGE), self.accounts
        )

    @cached_property
    def lifetime_totals(self) -> DataFrame:
        """Lifetime revenue and average usage per invoiced customer ID."""
        return revenue.lifetime_totals(self.staged(INVOICES), self.staged(USAGE))

    @cached_property
    def billed_months(self) -> DataFrame:
        """Invoice totals per customer and month, excluding invoices with no matching customer."""
        return revenue.billed_months(self.staged(INVOICES), self.accounts)
