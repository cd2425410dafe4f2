"""Jobs for feeds that contain a single event type and were validated upstream.

Unlike the dispatcher, these jobs don't check that a customer exists and hasn't churned. Each job commits its
tables together with the processed event ids, so replaying a batch is idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from keepline.events import usage, writes
from keepline.events.dispatch import build_table_write
from keepline.events.feed import get_complete_events, filter_by_event_type
from keepline.events.outcomes import effective_ticket_events
from keepline.loading import customers
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import first_per_key
from keepline.plans.staging import exclude_deleted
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
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Store

SEEN_EVENTS = "seen_events"
MONTHLY_INVOICES = "monthly_invoices"


def _get_unseen_events(
    events: DataFrame, target: Store, *event_types: str
) -> DataFrame:
    return materialize(
        target.unseen(
            SEEN_EVENTS, get_complete_events(events, *event_types), ["event_id"]
        ).distinct()
    )


def _publish(
    target: Store, new_events: DataFrame, versions: dict[Table, DataFrame]
) -> None:
    table_writes = {
        table.name: build_table_write(table, rows) for table, rows in versions.items()
    }
    target.publish(
        {**table_writes, SEEN_EVENTS: Append(new_events.select("event_id"), "event_id")}
    )


def accumulate_usage(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Add usage increments to each customer's monthly row, creating rows for new months."""
    new_events = _get_unseen_events(events, target, "usage")
    _publish(
        target,
        new_events,
        {USAGE: usage.accumulated(target.read(USAGE.name), new_events, loaded_at)},
    )


def append_invoices(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Append an invoice per billing event, even if the customer already has one for the month."""
    new_events = _get_unseen_events(events, target, "billing")
    _publish(
        target,
        new_events,
        {
            INVOICES: writes.create_rows_with_next_ids(
                new_events, INVOICES, target.read(INVOICES.name), loaded_at
            )
        },
    )


def upsert_invoices(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Upsert billing events into `monthly_invoices`, which holds one invoice per customer and month."""
    stored = target.read(
        MONTHLY_INVOICES if target.has(MONTHLY_INVOICES) else INVOICES.name
    )
    target.replace(
        MONTHLY_INVOICES,
        writes.upsert_monthly_invoices(
            stored, get_complete_events(events, "billing"), loaded_at
        ),
    )


def append_readings(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Append a reading per network event."""
    new_events = _get_unseen_events(events, target, "network")
    _publish(
        target,
        new_events,
        {
            READINGS: writes.create_rows_with_next_ids(
                new_events, READINGS, target.read(READINGS.name), loaded_at
            )
        },
    )


def apply_ticket_events(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Open and close tickets. Only the first open of an unused id and the first subsequent close are applied."""
    event_types = ("support_open", "support_close")
    new_events = _get_unseen_events(events, target, *event_types)
    stored = target.read(TICKETS.name)
    effective_events = new_events.join(
        effective_ticket_events(
            stored,
            *(
                filter_by_event_type(new_events, event_type)
                for event_type in event_types
            ),
        ),
        "event_id",
    )
    effective_events = materialize(effective_events)
    open_events, close_events = (
        filter_by_event_type(effective_events, event_type) for event_type in event_types
    )
    _publish(
        target,
        new_events,
        {
            TICKETS: writes.build_ticket_versions(
                stored, open_events, close_events, loaded_at
            )
        },
    )


def apply_signups(events: DataFrame, target: Store, loaded_at: datetime) -> None:
    """Insert customers with no id or email conflict, then add a subscription per sign-up whose customer exists."""
    new_events = _get_unseen_events(events, target, "new_customer")
    customer_lookup = customers.build_customer_lookup(
        target.read(CUSTOMERS.name), new_events, "event_id"
    )
    signups = lookup_join(
        new_events, customer_lookup, ["customer_id"], "event_id", "inner"
    ).filter(customers.customer_exists_at("event_id"))
    signups = materialize(signups)
    stored = target.read(SUBSCRIPTIONS.name)
    plans = target.read(PLANS.name)
    versions = {
        CUSTOMERS: writes.create_customers(
            signups.filter("since = event_id"), loaded_at
        ),
        SUBSCRIPTIONS: writes.create_subscriptions(signups, stored, plans, loaded_at),
    }
    _publish(target, new_events, versions)


def apply_churn(events: DataFrame, target: Store) -> None:
    """Mark retained customers as churned on their first churn event, and end their active subscriptions."""
    new_events = _get_unseen_events(events, target, "churn")
    retained_customers = exclude_deleted(target.read(CUSTOMERS.name)).filter(
        "is_churned IS DISTINCT FROM 1"
    )
    first_churns = first_per_key(new_events, ["customer_id"], ["event_id"]).join(
        retained_customers, "customer_id", "left_semi"
    )
    versions = {
        CUSTOMERS: writes.mark_customers_churned(first_churns, retained_customers),
        SUBSCRIPTIONS: writes.end_subscriptions(
            first_churns, target.read(SUBSCRIPTIONS.name)
        ),
    }
    _publish(target, new_events, versions)
