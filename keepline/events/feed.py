"""Helpers for reading the event feed. Events are ordered by `event_id`, and records sharing an id are duplicates."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from keepline.functions.sql import case, first_missing, literal, literals
from keepline.operators.keyed import union_by_name
from keepline.operators.sizing import in_small_tasks
from keepline.schemas import EVENT_KINDS

# An in-memory event reserves space for the fields of every event type, so it is about 20 times its on-disk size.
EVENTS_PER_TASK = 2**17

# A table row, or an event projected to the fields of its type, is about a quarter of that size.
ROWS_PER_TASK = 2**19

_PROBLEM = case(
    (
        (f"event_type = {literal(name)}", first_missing(spec.required))
        for name, spec in EVENT_KINDS.items()
    ),
    "'unknown_type'",
)


def size_tasks_for_events(events: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps task size bounded when sorting or grouping full-width events."""
    return in_small_tasks(
        events.sparkSession, 1 + events.count() // EVENTS_PER_TASK, tiny_broadcasts=True
    )


def size_tasks_for_tables(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps task size bounded when joining or rewriting these tables."""
    rows = union_by_name(table.selectExpr("true AS present") for table in tables)
    return in_small_tasks(
        rows.sparkSession, 1 + rows.count() // ROWS_PER_TASK, tiny_broadcasts=True
    )


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the payload struct and add `problem`, the validation error, which is null for complete events."""
    return events.selectExpr("* EXCEPT (payload)", "payload.*").selectExpr(
        "*", f"{_PROBLEM} AS problem"
    )


def filter_by_event_type(flat_events: DataFrame, *event_types: str) -> DataFrame:
    """Filter flattened events to the given types and select only the fields those types use."""
    fields = dict.fromkeys(
        name for event_type in event_types for name in EVENT_KINDS[event_type].fields
    )
    return flat_events.filter(f"event_type IN ({literals(event_types)})").selectExpr(
        "event_id", "event_ts", "event_type", *fields
    )


def get_complete_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return complete events of the given types, including duplicates. Unused payload fields are not read."""
    return filter_by_event_type(flatten(events).filter("problem IS NULL"), *event_types)
