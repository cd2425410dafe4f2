"""Apply late-arriving events as if they had arrived in order, reprocessing only the keys they can affect.

Sign-ups, churns, and ticket opens and closes are order-dependent. Any that a late event may affect are rolled back
at row level and replayed with it. Usage, invoices and readings are order-independent, so they are only corrected
if their outcome changes. Rows retain their original generated ids and load times.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from keepline.events import usage
from keepline.events.feed import flatten, filter_by_event_type
from keepline.functions.sql import literal
from keepline.functions.text import email_dedup_key
from keepline.operators.components import connected_components
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import first_per_key, union_by_name
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Table,
)
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Store, Upsert

# Undo log: for each event, the previous values of every row that it inserted or updated.
OVERWRITTEN_VALUES = "overwritten_values"

_CHANGED_COLUMNS = {
    CUSTOMERS: ("is_churned", "churn_date", "churn_reason", "updated_at"),
    SUBSCRIPTIONS: ("is_active", "end_date"),
    TICKETS: ("status", "resolution_days", "satisfaction_score"),
}
_IS_SIGNUP = "event_type = 'new_customer'"
_IS_LIFECYCLE_EVENT = "event_type IN ('new_customer', 'churn')"
_SIGNUP_KEYS = ("customer_id", "email")


def _extract_event_keys(events: DataFrame) -> DataFrame:
    """Return the customer, ticket and email keys of each valid event."""
    valid_events = flatten(events).filter("problem IS NULL")
    return valid_events.selectExpr(
        "event_id",
        "event_type",
        "IF(event_type != 'support_close', customer_id, NULL) AS customer_id",
        "IF(event_type IN ('support_open', 'support_close'), ticket_id, NULL) AS ticket_id",
        f"IF({_IS_SIGNUP}, {email_dedup_key('email')}, NULL) AS email",
    )


def _find_dependent_events(events: DataFrame, causes: DataFrame, key: str) -> DataFrame:
    """Return the events that follow the earliest event in `causes` with the same key, adding its id as `cause`."""
    earliest_causes = causes.groupBy(key).agg(F.min("event_id").alias("cause"))
    return lookup_join(
        events.drop("cause"), earliest_causes, [key], "event_id", "inner"
    ).filter("event_id > cause")


def _find_conflicting_signups(existing: DataFrame, late: DataFrame) -> DataFrame:
    """Return the sign-ups that follow a late sign-up and are transitively linked to it by customer id or email."""
    signups = materialize(
        union_by_name(
            [
                existing.selectExpr("*", "false AS is_late"),
                late.selectExpr("*", "true AS is_late"),
            ]
        )
    )
    existing, late = signups.filter("NOT is_late"), signups.filter("is_late")
    direct_conflicts = union_by_name(
        _find_dependent_events(existing, late, key) for key in _SIGNUP_KEYS
    )
    if direct_conflicts.isEmpty():
        return existing.filter("false")
    edges = union_by_name(
        _find_dependent_events(signups, signups, key) for key in _SIGNUP_KEYS
    ).selectExpr("event_id AS a", "cause AS b")
    components = connected_components(edges).withColumnRenamed("node", "event_id")
    return _find_dependent_events(
        existing.join(components, "event_id"),
        late.join(components, "event_id"),
        "component",
    )


def find_affected_events(journal: DataFrame, late_events: DataFrame) -> DataFrame:
    """Return the journal events that must be reprocessed together with the late events."""
    existing = materialize(_extract_event_keys(journal))
    late = materialize(_extract_event_keys(late_events))
    conflicting_signups = _find_conflicting_signups(
        existing.filter(_IS_SIGNUP), late.filter(_IS_SIGNUP)
    )
    lifecycle_events = materialize(
        union_by_name([conflicting_signups, late.filter(_IS_LIFECYCLE_EVENT)]).select(
            "event_id", "customer_id"
        )
    )
    customer_events = materialize(
        _find_dependent_events(existing, lifecycle_events, "customer_id").select(
            "event_id", "ticket_id"
        )
    )
    ticket_events = _find_dependent_events(
        existing, union_by_name([late, customer_events]), "ticket_id"
    )
    # Each event must see the customer's point-in-time state, even if it does not modify the customer.
    later_lifecycle_events = _find_dependent_events(
        existing.filter(_IS_LIFECYCLE_EVENT),
        union_by_name([late, ticket_events]),
        "customer_id",
    )
    affected_ids = union_by_name(
        events.select("event_id")
        for events in (
            lifecycle_events,
            customer_events,
            ticket_events,
            later_lifecycle_events,
        )
    )
    # Materialize the ids so that Spark knows they are small enough to broadcast, avoiding a shuffle of the journal.
    return journal.join(materialize(affected_ids.distinct()), "event_id", "left_semi")


def build_undo_records(versions: dict[Table, DataFrame]) -> DataFrame:
    """Build the undo records that `roll_back_events` needs to revert the given row versions."""
    return union_by_name(
        versions[table].selectExpr(
            "_event_id AS event_id",
            f"{literal(table.name)} AS table_name",
            table.key,
            "_before IS NULL AS is_creation",
            *(f"_before.{name}" for name in changed_columns),
        )
        for table, changed_columns in _CHANGED_COLUMNS.items()
    )


def roll_back_events(store: Store, events: DataFrame) -> dict[Table, DataFrame]:
    """Stage a rollback of the events' changes to customers, subscriptions and tickets, and return the reverted rows."""
    undo_records = store.matching(OVERWRITTEN_VALUES, events, ["event_id"])

    def roll_back_table(table: Table) -> DataFrame:
        changed_columns = _CHANGED_COLUMNS[table]
        table_records = undo_records.filter(f"table_name = {literal(table.name)}")
        table_records = table_records.select(
            table.key, "event_id", "is_creation", *changed_columns
        )
        earliest_records = first_per_key(
            table_records, [table.key], ["event_id"]
        ).selectExpr(table.key, "struct(*) AS was")
        rollback_exprs = {
            name: f"IF(was.is_creation, {name}, was.{name})" for name in changed_columns
        }
        rollback_exprs |= {
            "_cdc_op": "IF(was.is_creation, 'd', 'u')",
            "_event_id": "IF(was.is_creation, was.event_id, NULL)",
        }
        affected_rows = store.read_near(table.name, table_records).join(
            earliest_records, table.key
        )
        return materialize(
            affected_rows.withColumns(
                {name: F.expr(expr) for name, expr in rollback_exprs.items()}
            ).drop("was")
        )

    rolled_back = run_concurrently(
        store.spark,
        {table: partial(roll_back_table, table) for table in _CHANGED_COLUMNS},
    )
    store.stage(
        {table.name: Upsert(df, [table.key]) for table, df in rolled_back.items()}
    )
    return rolled_back


def restore_ids_and_load_times(
    table: Table, versions: DataFrame, rolled_back: DataFrame
) -> DataFrame:
    """Restore the original id and load time of rows that are recreated after a rollback."""
    join_key = "_event_id" if table is SUBSCRIPTIONS else table.key
    deleted = rolled_back.filter("_cdc_op = 'd'").selectExpr(
        join_key, f"struct({table.key}, _loaded_at) AS first"
    )
    recreated = (
        versions.filter("_cdc_op = 'c'")
        .join(deleted, join_key)
        .select(table.key, "first")
    )
    restored_columns = {
        name: coalesce(f"first.{name}", name) for name in (table.key, "_loaded_at")
    }
    return (
        versions.join(recreated, table.key, "left")
        .withColumns(restored_columns)
        .drop("first")
    )


def retract_events(store: Store, events: DataFrame) -> None:
    """Stage upserts that retract the usage, invoices and readings of flattened events that no longer apply."""
    min_event_id, event_types = events.selectExpr(
        "min(event_id)", "collect_set(event_type)"
    ).first()
    if min_event_id is None:
        return

    def build_soft_deletes(table: Table) -> DataFrame:
        candidates = store.read(table.name).filter(f"_event_id >= {min_event_id}")
        matched = candidates.join(
            events.selectExpr("event_id AS _event_id"), "_event_id", "left_semi"
        )
        return matched.withColumn("_cdc_op", lit("d"))

    retractions = {
        table: build_soft_deletes(table)
        for event_type, table in (("billing", INVOICES), ("network", READINGS))
        if event_type in event_types
    }
    if "usage" in event_types:
        retractions[USAGE] = usage.subtract_usage_events(
            store.read(USAGE.name), filter_by_event_type(events, "usage")
        )
    # Materialize the retractions so that Spark knows they are small and can upsert without shuffling the tables.
    materialized = run_concurrently(
        store.spark,
        {table: partial(materialize, df) for table, df in retractions.items()},
    )
    store.stage(
        {table.name: Upsert(df, [table.key]) for table, df in materialized.items()}
    )
