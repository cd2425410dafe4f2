"""Landing table inserts and updates for every event type except usage.

The functions take deduplicated events that are known to apply, and return the landing rows they insert or
update. `_event_id` identifies the event that wrote a row, and `_before` holds an updated row's previous values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keepline.functions.sql import exprs
from keepline.loading.rows import to_landing_rows, assign_primary_keys
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import union_by_name
from keepline.operators.sizing import broadcast_if_tiny
from keepline.plans.staging import exclude_deleted
from keepline.schemas import (
    CUSTOMER_MONTH,
    CUSTOMERS,
    FIELDS_BY_NAME,
    INVOICES,
    SUBSCRIPTIONS,
    TICKETS,
    Table,
)

# Sign-up phone numbers are truncated to the column length.
STORED_PHONE_NUMBER = f"left(phone_number, {FIELDS_BY_NAME['phone_number'].length})"


def create_rows(
    events: DataFrame, table: Table, loaded_at: datetime, *extra_exprs: str
) -> DataFrame:
    """Create one landing row per event from the event's fields and the source defaults."""
    return to_landing_rows(
        events, table, "event_ts", loaded_at, "event_id AS _event_id", *extra_exprs
    )


def update_rows(df: DataFrame, table: Table, **assignments: str) -> DataFrame:
    """Apply the assignments and set the audit columns. Each row must have its event in the `event` struct."""
    updates = {
        "_before": f"struct({', '.join(table.columns)})",
        "_cdc_op": "'u'",
        "_cdc_ts": "unix_millis(event.event_ts)",
        "_event_id": "event.event_id",
        **assignments,
    }
    return df.withColumns({name: F.expr(expr) for name, expr in updates.items()}).drop(
        "event"
    )


def _join_applicable_events(
    existing: DataFrame,
    inserts: Sequence[DataFrame],
    table: Table,
    events: DataFrame,
    join_key: str,
) -> DataFrame:
    """Join existing rows and same-batch inserts to their key's single event, unless it precedes the insert."""
    candidates = union_by_name(
        [
            exclude_deleted(existing).withColumn("_event_id", lit(None).cast("bigint")),
            *inserts,
        ]
    )
    matched = lookup_join(
        candidates,
        events.selectExpr(join_key, "struct(*) AS event"),
        [join_key],
        table.key,
        "inner",
    )
    return matched.filter("_event_id IS NULL OR _event_id < event.event_id")


def create_rows_with_next_ids(
    events: DataFrame, table: Table, existing: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Create one invoice, reading or subscription per event, assigning the table's next IDs in event order."""
    return create_rows(
        assign_primary_keys(events, "event_id", table, existing), table, loaded_at
    )


def create_customers(signups: DataFrame, loaded_at: datetime) -> DataFrame:
    """Create a non-churned customer for each sign-up."""
    return create_rows(
        signups.withColumn("phone_number", F.expr(STORED_PHONE_NUMBER)),
        CUSTOMERS,
        loaded_at,
    )


def create_subscriptions(
    signups: DataFrame, existing: DataFrame, plans: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Create an active, auto-renewing subscription from the sign-up date for each sign-up whose plan exists."""
    valid_signups = signups.join(
        broadcast_if_tiny(exclude_deleted(plans)), "plan_id", "left_semi"
    )
    return create_rows_with_next_ids(
        valid_signups.withColumnRenamed("signup_date", "start_date"),
        SUBSCRIPTIONS,
        existing,
        loaded_at,
    )


def mark_customers_churned(
    churn_events: DataFrame, existing: DataFrame, *inserts: DataFrame
) -> DataFrame:
    """Mark matching existing or newly inserted customers as churned. Expects at most one event per customer."""
    return update_rows(
        _join_applicable_events(
            existing, inserts, CUSTOMERS, churn_events, "customer_id"
        ),
        CUSTOMERS,
        is_churned="1S",
        churn_date="CAST(unix_date(event.churn_date) AS bigint)",
        churn_reason="event.churn_reason",
        updated_at="unix_millis(event.event_ts)",
    )


def end_subscriptions(
    churn_events: DataFrame, existing: DataFrame, *inserts: DataFrame
) -> DataFrame:
    """End the active subscriptions, existing or newly inserted, of churned customers on their churn date."""
    return update_rows(
        _join_applicable_events(
            existing.filter("is_active = 1"),
            inserts,
            SUBSCRIPTIONS,
            churn_events,
            "customer_id",
        ),
        SUBSCRIPTIONS,
        is_active="0S",
        end_date="CAST(unix_date(event.churn_date) AS bigint)",
    )


def build_ticket_versions(
    existing: DataFrame,
    open_events: DataFrame,
    close_events: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build the ticket rows for open and close events. A ticket with both events appears twice."""
    opened = create_rows(open_events, TICKETS, loaded_at)
    closed = update_rows(
        _join_applicable_events(existing, [opened], TICKETS, close_events, "ticket_id"),
        TICKETS,
        status="'Closed'",
        resolution_days="event.resolution_days",
        satisfaction_score="event.satisfaction_score",
    )
    return union_by_name([opened, closed])


def upsert_monthly_invoices(
    existing: DataFrame, events: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Merge existing invoices and billing events into one invoice per customer and month.

    Existing invoices are ordered first, by ID, followed by the events. The base charge comes from the first
    record; the other amounts and the payment come from the last. `bill_id` is null for a month with no
    existing invoice. A previous result may be passed as `existing`.
    """
    valid_invoices = exclude_deleted(existing).filter(
        "customer_id IS NOT NULL AND billing_month IS NOT NULL"
    )
    records = union_by_name(
        [
            valid_invoices.selectExpr("*", "0 AS source"),
            create_rows(events, INVOICES, loaded_at, "1 AS source"),
        ]
    )
    update_columns = (
        "overage_charge, discount_amount, total_amount, payment_status, payment_date"
    )
    merged = records.groupBy(*CUSTOMER_MONTH).agg(
        *exprs(
            "min_by(struct(bill_id, base_charge, created_at, _loaded_at), struct(source, _event_id, bill_id)) AS first",
            f"max_by(struct({update_columns}, _cdc_op, _cdc_ts, _event_id), struct(_event_id, bill_id)) AS last",
        )
    )
    return merged.selectExpr(*CUSTOMER_MONTH, "first.*", "last.*").selectExpr(
        *INVOICES.landing_columns, "_event_id"
    )
