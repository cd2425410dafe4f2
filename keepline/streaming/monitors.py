"""Streaming monitors for event counts, network health, data-limit alerts and ticket resolution.

Late events are always processed, so there are no watermarks. Additive aggregates only need deduplication, which
Spark's state store handles. Order-dependent results keep an event journal, and each micro-batch recomputes only
the affected keys. Journals and results are partitioned by key or by day, so a batch reads and rewrites only the
affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from keepline.events.feed import get_complete_events, filter_by_event_type
from keepline.events.usage import DATA_INCREMENT
from keepline.functions.numbers import amount, ratio
from keepline.functions.rules import NETWORK_THRESHOLDS
from keepline.functions.sql import exprs, literal
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import first_per_key, union_by_name, anti_join
from keepline.operators.ordered import scan_groups
from keepline.plans.models import Models
from keepline.plans.revenue import monthly_usage
from keepline.plans.staging import exclude_deleted
from keepline.schemas import (
    CUSTOMER_MONTH,
    CUSTOMERS,
    FIELDS_BY_NAME,
    PLANS,
    SUBSCRIPTIONS,
    USAGE,
)
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Replace, Store, Upsert
from keepline.streaming.runner import StreamTarget

HOURLY_COUNTS = "hourly_event_counts"
NETWORK_HEALTH = "network_health"
LIMIT_ALERTS = "data_limit_alerts"
TICKET_RESOLUTION = "ticket_resolution"

_TYPE_TOTALS = "event_type_totals"
_ALLOWANCES = "data_allowances"
_USAGE_JOURNAL = "usage_journal"
_TICKET_JOURNAL = "ticket_journal"


def _stage_and_read_history(
    store: Store, journal_table: str, batch: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Stage a batch's new events in a journal, and return the full event history for the batch's keys."""
    store.stage(
        {
            journal_table: Append(
                store.unseen(journal_table, batch, ["event_id"]).distinct(), key_cols[0]
            )
        }
    )
    return lookup_join(
        store.read_near(journal_table, batch),
        batch.select(*key_cols).distinct(),
        key_cols,
        "event_id",
        "left_semi",
    )


def start_event_counts(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `hourly_event_counts`: distinct events per UTC hour and type, with a running total per type."""
    counts = (
        events.select("event_id", "event_ts", "event_type")
        .dropDuplicates(["event_id"])
        .groupBy(window("event_ts", "1 hour"), "event_type")
        .count()
        .selectExpr("window.start AS hour_start", "event_type", "count AS event_count")
    )
    return target.start(counts, _update_counts)


def _update_counts(store: Store, updated: DataFrame) -> None:
    """Recompute each event type's running totals from its earliest updated hour onward.

    The sum of the preceding hours is derived from the type's stored total.
    """
    key_cols = ["hour_start", "event_type"]
    hourly_counts, stored_totals = updated, []
    if store.has(HOURLY_COUNTS):
        stored_totals = [store.read(_TYPE_TOTALS)]
        update_ranges = (
            updated.groupBy("event_type")
            .agg(F.expr("min(hour_start) AS since"))
            .join(stored_totals[0], "event_type")
        )
        days_expr = "sequence(since, greatest(since, last_hour), INTERVAL 12 HOURS) || array(last_hour)"
        stored_counts = store.read_near(
            HOURLY_COUNTS,
            update_ranges.selectExpr(f"explode({days_expr}) AS hour_start"),
        )
        affected_counts = (
            stored_counts.join(update_ranges, "event_type")
            .filter("hour_start >= since")
            .select(*key_cols, "event_count")
        )
        total_counts = update_ranges.selectExpr("event_type", "total AS event_count")
        negated_counts = affected_counts.selectExpr(
            "event_type", "-event_count AS event_count"
        )
        hourly_counts = union_by_name(
            [
                updated,
                anti_join(affected_counts, updated, key_cols),
                total_counts,
                negated_counts,
            ]
        )
    running_total = "sum(event_count) OVER (PARTITION BY event_type ORDER BY hour_start NULLS FIRST) AS running_total"
    recomputed = materialize(
        hourly_counts.selectExpr("*", running_total).filter("hour_start IS NOT NULL")
    )
    all_totals = union_by_name(
        [
            recomputed.selectExpr(
                "event_type", "hour_start AS last_hour", "running_total AS total"
            ),
            *stored_totals,
        ]
    )
    latest_totals = all_totals.groupBy("event_type").agg(
        *exprs("max(last_hour) AS last_hour", "max(total) AS total")
    )
    store.stage(
        {
            HOURLY_COUNTS: Upsert(recomputed, key_cols),
            _TYPE_TOTALS: Replace(latest_totals),
        }
    )


def start_network_health(
    events: DataFrame, target: StreamTarget, window_hours: int = 6
) -> StreamingQuery:
    """Maintain `network_health`: readings aggregated by state over windows that slide hourly, to detect outages."""
    readings = get_complete_events(events, "network").dropDuplicates(["event_id"])
    return target.start(readings, partial(_update_health, window_hours=window_hours))


def _update_health(store: Store, readings: DataFrame, window_hours: int) -> None:
    customer_states = exclude_deleted(
        store.read_near(CUSTOMERS.name, readings)
    ).selectExpr("customer_id", "state")
    metric_exprs = {
        "readings": "1",
        "poor_readings": f"CAST({NETWORK_THRESHOLDS.is_poor} AS int)",
        "outage_minutes": "coalesce(outage_minutes, 0)",
        "signals": "CAST(signal_strength IS NOT NULL AS int)",
    }
    metrics = lookup_join(
        readings, customer_states, ["customer_id"], "event_id"
    ).selectExpr(
        f"window(event_ts, '{window_hours} hours', '1 hour').start AS window_start",
        "state",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        "signal_strength AS signal_sum",
    )
    if store.has(NETWORK_HEALTH):
        metrics = union_by_name(
            [metrics, store.matching(NETWORK_HEALTH, metrics, ["window_start"])]
        )
    agg_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in metric_exprs),
        f"{amount('sum(signal_sum)')} AS signal_sum",
        f"{ratio('sum(signal_sum)', 'sum(signals)')} AS avg_signal_strength",
    )
    window_metrics = materialize(
        metrics.groupBy("window_start", "state").agg(*agg_exprs)
    )
    store.stage({NETWORK_HEALTH: Upsert(window_metrics, ["window_start", "state"])})


def start_limit_alerts(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `data_limit_alerts`: the first event per customer and month that takes usage over the data limit."""
    increments = get_complete_events(events, "usage").selectExpr(
        "event_id", "event_ts", *CUSTOMER_MONTH, f"{DATA_INCREMENT} AS added_gb"
    )
    return target.start(increments, _update_alerts)


def _get_allowances(store: Store, batch: DataFrame) -> DataFrame:
    """Return the data limit and stored monthly usage for the batch's customers.

    The lookup table is rebuilt only when the version of a source table changes.
    """
    source_locations = [
        store.location(table.name) for table in (CUSTOMERS, PLANS, SUBSCRIPTIONS, USAGE)
    ]
    if store.notes.get("allowances_from") != source_locations:
        models = Models(store)
        usage_by_month = F.expr(
            "map_from_entries(collect_list(struct(billing_month, data_used_gb))) AS stored_gb"
        )
        stored_usage = (
            monthly_usage(models.staged(USAGE), "data_used_gb")
            .groupBy("customer_id")
            .agg(usage_by_month)
        )
        limits = models.enriched.filter("data_limit_gb > 0").select(
            "customer_id", "data_limit_gb"
        )
        store.stage(
            {
                _ALLOWANCES: Replace(
                    limits.join(stored_usage, "customer_id", "left"), by="customer_id"
                )
            }
        )
        store.notes["allowances_from"] = source_locations
    return store.matching(_ALLOWANCES, batch, ["customer_id"])


def _update_alerts(store: Store, batch: DataFrame) -> None:
    history = _stage_and_read_history(store, _USAGE_JOURNAL, batch, CUSTOMER_MONTH)
    monthly_increases = history.groupBy(*CUSTOMER_MONTH).agg(
        F.expr("sum(greatest(added_gb, 0BD)) AS rise_gb")
    )
    # Only customer-months whose positive increments could exceed the limit need to be sorted.
    at_risk = materialize(
        monthly_increases.join(_get_allowances(store, batch), "customer_id")
        .selectExpr(
            *CUSTOMER_MONTH,
            "coalesce(stored_gb[billing_month], 0BD) AS start_gb",
            "rise_gb",
            "data_limit_gb",
        )
        .filter("start_gb + rise_gb > data_limit_gb")
    )
    at_risk_events = lookup_join(history, at_risk, CUSTOMER_MONTH, "event_id", "inner")
    breaches = (
        scan_groups(
            at_risk_events,
            CUSTOMER_MONTH,
            ["event_id"],
            totals={"so_far_gb": "added_gb"},
        )
        .selectExpr("*", f"{amount('start_gb + so_far_gb')} AS total_gb")
        .filter("total_gb > data_limit_gb AND total_gb - added_gb <= data_limit_gb")
        .selectExpr(
            *CUSTOMER_MONTH, "event_id", "event_ts", "total_gb", "data_limit_gb"
        )
    )
    # A late correction can retract an alert, so delete the row for any month that no longer has a breach.
    alerts = first_per_key(breaches, CUSTOMER_MONTH, ["event_id"])
    store.stage({LIMIT_ALERTS: Upsert(alerts, CUSTOMER_MONTH, replacing=at_risk)})


def start_ticket_resolution(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `ticket_resolution`: each ticket's first open event, joined to the first subsequent close event."""
    return target.start(
        get_complete_events(events, "support_open", "support_close"), _update_resolution
    )


def _update_resolution(store: Store, batch: DataFrame) -> None:
    history = _stage_and_read_history(store, _TICKET_JOURNAL, batch, ["ticket_id"])
    open_events = first_per_key(
        filter_by_event_type(history, "support_open"), ["ticket_id"], ["event_id"]
    ).selectExpr(
        "ticket_id",
        "customer_id",
        f"coalesce(priority, {literal(FIELDS_BY_NAME['priority'].default)}) AS priority",
        "event_ts AS opened_at",
        "event_id AS opened_by",
    )
    close_events = lookup_join(
        filter_by_event_type(history, "support_close"),
        open_events,
        ["ticket_id"],
        "event_id",
        "inner",
    )
    closes_after_open = close_events.filter("event_id > opened_by").selectExpr(
        "ticket_id", "event_id", "event_ts AS closed_at", "satisfaction_score"
    )
    resolutions = open_events.join(
        first_per_key(closes_after_open, ["ticket_id"], ["event_id"]),
        "ticket_id",
        "left",
    ).selectExpr(
        "* EXCEPT (opened_by, event_id)",
        "(unix_micros(closed_at) - unix_micros(opened_at)) / 1000000 AS seconds_to_close",
    )
    store.stage({TICKET_RESOLUTION: Upsert(resolutions, ["ticket_id"])})
