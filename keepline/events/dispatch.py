"""Event dispatcher that applies a batch of mixed event types to the six customer tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from keepline.events import outcomes, usage, writes
from keepline.events.feed import (
    size_tasks_for_events,
    size_tasks_for_tables,
    filter_by_event_type,
)
from keepline.functions.sql import case, literal
from keepline.operators.keyed import last_per_key, union_by_name
from keepline.schemas import (
    CHILD_TABLES,
    CUSTOMERS,
    INVOICES,
    PLANS,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Table,
)
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Replace, Store, Upsert, Write

OUTCOMES = "event_outcomes"
FAILED_EVENTS = "failed_events"
EVENT_COUNTS = "event_counts"

EVENT_TABLES = (CUSTOMERS, *CHILD_TABLES)

# Previously applied usage, billing and network events need no write if they still apply, and must be reverted otherwise.
_WAS_ADDED = (
    "earlier_outcome = 'applied' AND event_type IN ('usage', 'billing', 'network')"
)
_LANE = case(
    [
        (_WAS_ADDED, "IF(outcome = 'applied', 'standing', 'withdrawn')"),
        ("outcome = 'applied'", "event_type"),
    ],
    "outcome",
)


def decide_events(tables: Store, events: DataFrame) -> DataFrame:
    """Classify events and cluster them by `lane`: the event type if a write is needed, otherwise the event's status.

    Events being reclassified carry their previous outcome in `earlier_outcome`.
    """
    if "earlier_outcome" not in events.columns:
        events = events.selectExpr("*", "CAST(NULL AS string) AS earlier_outcome")
    tickets = tables.read_near(TICKETS.name, events.select("ticket_id").dropna())
    with size_tasks_for_events(events):
        decided = outcomes.classify_events(
            events, tables.read_or_empty(CUSTOMERS.name), tickets
        )
        return materialize(decided.selectExpr("*", f"{_LANE} AS lane"), "lane")


def classify_new_events(tables: Store, events: DataFrame) -> DataFrame:
    """Run `decide_events` on the events that have no recorded outcome in the store."""
    return decide_events(tables, tables.unseen(OUTCOMES, events, ["event_id"]))


def row_versions(
    tables: Store,
    decided: DataFrame,
    loaded_at: datetime,
    usage_versions: Callable[
        [DataFrame, DataFrame, datetime], DataFrame
    ] = usage.accumulated,
) -> dict[Table, DataFrame]:
    """Build each table's row versions from the classified events. An inserted, then updated row appears twice."""
    stored = {
        table: tables.read_or_empty(table.name) for table in (*EVENT_TABLES, PLANS)
    }

    def get_applied_events(event_type: str) -> DataFrame:
        return filter_by_event_type(
            decided.filter(f"lane = {literal(event_type)}"), event_type
        )

    def build_customer_versions() -> DataFrame:
        inserted = writes.create_customers(
            get_applied_events("new_customer"), loaded_at
        )
        return union_by_name(
            [
                inserted,
                writes.mark_customers_churned(
                    get_applied_events("churn"), stored[CUSTOMERS], inserted
                ),
            ]
        )

    def build_subscription_versions() -> DataFrame:
        signups = filter_by_event_type(
            decided.filter("lane IN ('new_customer', 'skipped') AND has_customer"),
            "new_customer",
        )
        inserted = writes.create_subscriptions(
            signups, stored[SUBSCRIPTIONS], stored[PLANS], loaded_at
        )
        return union_by_name(
            [
                inserted,
                writes.end_subscriptions(
                    get_applied_events("churn"), stored[SUBSCRIPTIONS], inserted
                ),
            ]
        )

    builders = {
        CUSTOMERS: build_customer_versions,
        SUBSCRIPTIONS: build_subscription_versions,
        USAGE: lambda: usage_versions(
            stored[USAGE], get_applied_events("usage"), loaded_at
        ),
        INVOICES: lambda: writes.create_rows_with_next_ids(
            get_applied_events("billing"), INVOICES, stored[INVOICES], loaded_at
        ),
        TICKETS: lambda: writes.build_ticket_versions(
            stored[TICKETS],
            get_applied_events("support_open"),
            get_applied_events("support_close"),
            loaded_at,
        ),
        READINGS: lambda: writes.create_rows_with_next_ids(
            get_applied_events("network"), READINGS, stored[READINGS], loaded_at
        ),
    }
    return run_concurrently(tables.spark, builders)


def build_table_write(table: Table, versions: DataFrame) -> Write:
    """Build the append or upsert that writes the latest version of each row."""
    rows = versions.drop("_before")
    if table in (INVOICES, READINGS):
        return Append(rows, table.key)
    return Upsert(
        rows if table is USAGE else last_per_key(rows, [table.key], ["_event_id"]),
        [table.key],
    )


def build_batch_writes(
    target: Store, decided: DataFrame, versions: dict[Table, DataFrame]
) -> dict[str, Write]:
    """Build the writes for a classified batch: the six tables, outcomes, failed events and cumulative counts."""
    counts = outcomes.count_outcomes(decided)
    if target.has(EVENT_COUNTS):
        retracted_counts = outcomes.count_outcomes(decided, "earlier_outcome", sign=-1)
        counts = outcomes.merge_outcome_counts(
            target.read(EVENT_COUNTS), counts, retracted_counts
        )
    failed_events = decided.filter("lane = 'error'").drop(
        "lane", "outcome", "earlier_outcome", "has_customer"
    )
    return {
        **{
            table.name: build_table_write(table, rows)
            for table, rows in versions.items()
        },
        OUTCOMES: Upsert(
            decided.selectExpr("event_id", "event_type", "outcome", "reason"),
            ["event_id"],
        ),
        FAILED_EVENTS: Append(failed_events, "event_id"),
        EVENT_COUNTS: Replace(counts),
    }


def stage_events(target: Store, events: DataFrame, loaded_at: datetime) -> None:
    """Stage the writes for events that have no outcome in the target yet."""
    decided = classify_new_events(target, events)
    with size_tasks_for_tables(
        decided, *(target.read_or_empty(table.name) for table in EVENT_TABLES)
    ):
        target.stage(
            build_batch_writes(
                target, decided, row_versions(target, decided, loaded_at)
            )
        )


def dispatch(events: DataFrame, target: Store, loaded_at: datetime) -> DataFrame:
    """Apply unprocessed events, publish all tables in one commit, and return counts per event type.

    Failed and skipped events have no effect and don't block other events. Events are ordered by id within
    a batch, and batches apply in arrival order; only the streaming dispatcher reorders late events across batches.
    """
    stage_events(target, events, loaded_at)
    target.commit()
    return outcomes.with_applied_share(target.read(EVENT_COUNTS))
