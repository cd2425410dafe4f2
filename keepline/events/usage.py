"""Apply usage events as increments to one row per customer and month.

Sums aren't capped, so the returned rows use the wider types of `SUMMED_USAGE`.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keepline.events.writes import update_rows, create_rows
from keepline.functions.dates import from_epoch_days
from keepline.functions.sql import exprs
from keepline.loading.rows import assign_primary_keys
from keepline.operators.joins import lookup_join, prefilter_by_keys
from keepline.operators.keyed import last_per_key, union_by_name
from keepline.operators.ordered import scan_groups
from keepline.operators.sizing import is_broadcastable
from keepline.plans.staging import exclude_deleted
from keepline.schemas import (
    CUSTOMER_MONTH,
    USAGE,
    USAGE_MEASURES,
    Field,
    FieldKind,
    Table,
)
from keepline.sources.scratch import materialize

# The source stores gigabytes to two decimal places, so each increment is rounded before it is added.
DATA_INCREMENT = "round(coalesce(data_used_gb, 0BD), 2)"

_INCREMENTS = {name: f"coalesce({name}, 0)" for name in USAGE_MEASURES} | {
    "data_used_gb": DATA_INCREMENT
}


def _widen_for_sum(field: Field) -> Field:
    if field.name not in USAGE_MEASURES:
        return field
    return (
        replace(field, landing_digits=(20, 4))
        if field.kind is FieldKind.DECIMAL
        else replace(field, kind=FieldKind.LONG)
    )


SUMMED_USAGE = Table(USAGE.name, tuple(map(_widen_for_sum, USAGE.fields)))
_SUM_TYPES = {field.name: field.landing_type for field in SUMMED_USAGE.fields}


def _extract_increments(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "event_id",
        "event_ts",
        "customer_id",
        "CAST(unix_date(billing_month) AS bigint) AS billing_month",
        *(f"{increment} AS {name}" for name, increment in _INCREMENTS.items()),
    )


def _add_to_measure(name: str, increment: str) -> str:
    return f"CAST(coalesce({name}, 0) + {increment} AS {_SUM_TYPES[name]})"


def _filter_to_affected_months(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Filter a large table to the affected months to enable Parquet predicate pushdown.

    The number of distinct months is small, so they are safe to collect to the driver.
    """
    if is_broadcastable(stored):
        return stored
    months = [
        month for (month,) in increments.select("billing_month").distinct().collect()
    ]
    return stored.filter(col("billing_month").isin(months))


def _get_affected_monthly_usage(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Return the latest stored row for each customer and month with events, or nulls if none exists.

    The `event` struct holds the month's first and last event and the sums of its increments.
    """
    monthly_totals = increments.groupBy(*CUSTOMER_MONTH).agg(
        *exprs(
            "count(*) AS events",
            "min(event_id) AS first_id",
            "min_by(event_ts, event_id) AS first_ts",
            "max(event_id) AS event_id",
            "max_by(event_ts, event_id) AS event_ts",
            *(f"sum({name}) AS {name}" for name in USAGE_MEASURES),
        )
    )
    candidate_rows = _filter_to_affected_months(exclude_deleted(stored), increments)
    latest_rows = last_per_key(
        prefilter_by_keys(candidate_rows, increments, CUSTOMER_MONTH),
        CUSTOMER_MONTH,
        ["usage_id"],
    )
    return materialize(
        monthly_totals.selectExpr(*CUSTOMER_MONTH, "struct(*) AS event").join(
            latest_rows, CUSTOMER_MONTH, "left"
        )
    )


def _get_baseline_rows(
    stored: DataFrame, increments: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return the rows to increment: `_get_affected_monthly_usage`, with zero-initialized rows where none exist."""
    monthly_usage = _get_affected_monthly_usage(stored, increments)
    new_months = monthly_usage.filter("usage_id IS NULL").selectExpr(
        "customer_id",
        f"{from_epoch_days('billing_month')} AS billing_month",
        "event.first_id AS event_id",
        "event.first_ts AS event_ts",
        "event",
    )
    months_with_ids = assign_primary_keys(new_months, "event_id", USAGE, stored)
    new_rows = create_rows(
        months_with_ids,
        USAGE,
        loaded_at,
        "event",
        "true AS _is_new",
        "0L AS _event_count",
    )
    return union_by_name(
        [
            new_rows,
            monthly_usage.filter("usage_id IS NOT NULL").selectExpr(
                "*", "false AS _is_new"
            ),
        ]
    )


def accumulated(stored: DataFrame, events: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the affected usage rows after applying all events. `events` must be deduplicated."""
    measure_updates = {
        name: _add_to_measure(name, f"event.{name}") for name in USAGE_MEASURES
    }
    baseline = _get_baseline_rows(stored, _extract_increments(events), loaded_at)
    cdc_op = "IF(_is_new AND event.first_id = event.event_id, 'c', 'u')"
    return update_rows(
        baseline,
        USAGE,
        _cdc_op=cdc_op,
        _event_count="_event_count + event.events",
        **measure_updates,
    ).drop("_is_new")


def subtract_usage_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Subtract previously applied events from their usage rows. Rows built only from these events are marked deleted.

    A measure that was null before the events is restored as zero.
    """
    measure_updates = {
        name: _add_to_measure(name, f"-event.{name}") for name in USAGE_MEASURES
    }
    rows = _get_affected_monthly_usage(stored, _extract_increments(events)).filter(
        "usage_id IS NOT NULL"
    )
    cdc_op = "IF(_event_count = event.events, 'd', 'u')"
    remaining_count = "_event_count - event.events"
    return update_rows(
        rows, USAGE, _cdc_op=cdc_op, _event_count=remaining_count, **measure_updates
    ).drop("_before")


def step_by_step(
    stored: DataFrame, events: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return the usage row version after each event. `events` must be deduplicated.

    `_is_last` marks a row's final version.
    """
    increments = _extract_increments(events)
    total_columns = {f"total_{name}": name for name in USAGE_MEASURES}
    running_totals = scan_groups(
        increments, CUSTOMER_MONTH, ["event_id"], total_columns
    )
    baseline = _get_baseline_rows(stored, increments, loaded_at).selectExpr(
        "* EXCEPT (event, _event_count)",
        "_event_count + event.events AS _event_count",
        "event.first_id AS _first_id",
        "event.event_id AS _last_id",
    )
    rows = lookup_join(
        running_totals.selectExpr(*CUSTOMER_MONTH, "struct(*) AS event"),
        materialize(baseline),
        CUSTOMER_MONTH,
        "event.event_id",
        keys_like=increments,
    )
    is_first = "event.event_id = _first_id"
    previous_measures = {
        name: f"IF({is_first}, {name}, {_add_to_measure(name, f'event.total_{name} - event.{name}')}) AS {name}"
        for name in USAGE_MEASURES
    }
    before_image = f"struct({', '.join(previous_measures.get(name, name) for name in USAGE.columns)})"
    return update_rows(
        rows,
        USAGE,
        _before=f"IF(_is_new AND {is_first}, NULL, {before_image})",
        _cdc_op=f"IF(_is_new AND {is_first}, 'c', 'u')",
        _is_last="event.event_id = _last_id",
        **{
            name: _add_to_measure(name, f"event.total_{name}")
            for name in USAGE_MEASURES
        },
    ).drop("_is_new", "_first_id", "_last_id")
