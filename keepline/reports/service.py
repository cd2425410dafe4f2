"""Support ticket and network quality reports. All inputs are staged tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from keepline.functions import rules
from keepline.functions.dates import from_epoch_days
from keepline.functions.numbers import ratio, rounded_mean
from keepline.functions.sql import exprs, literal
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import union_by_name
from keepline.operators.ordered import scan_groups
from keepline.sources.scratch import materialize

LOOKBACK_DAYS = 30


def count_tickets_per_customer(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count tickets per customer, including customers with no tickets."""
    counts = tickets.groupBy("customer_id").agg(expr("count(*) AS ticket_count"))
    return customers.join(counts, "customer_id", "left").selectExpr(
        "customer_id", "is_churned", "coalesce(ticket_count, 0) AS ticket_count"
    )


def mean_tickets_by_churn(ticket_counts: DataFrame) -> DataFrame:
    """Average the output of `count_tickets_per_customer` by churn status."""
    return ticket_counts.groupBy("is_churned").agg(
        expr(f"{rounded_mean('ticket_count')} AS avg_tickets")
    )


def filter_unresolved_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets that are open or in progress."""
    return tickets.filter(rules.IS_OPEN).selectExpr(
        "ticket_id", "customer_id", "ticket_date", "category", "priority", "status"
    )


def daily_backlog(tickets: DataFrame, as_of: date) -> DataFrame:
    """Count opened, finished and outstanding tickets per priority and day, up to `as_of`.

    Each ticket is exploded into an open event and a finish event, rather than one row per day it stays open.
    """
    last_day = f"unix_date({literal(as_of)})"
    tickets_to_date = tickets.filter(f"ticket_date <= {literal(as_of)}")
    opened_on = "CAST(unix_date(ticket_date) AS bigint)"
    finished_on = (
        f"IF({rules.IS_OPEN}, NULL, {opened_on} + greatest(resolution_days, 0))"
    )
    daily_counts = (
        tickets_to_date.selectExpr(
            "priority", f"posexplode(array({opened_on}, {finished_on})) AS (step, day)"
        )
        .groupBy("priority", "day")
        .agg(*exprs("count_if(step = 0) AS opened", "count_if(step = 1) AS finished"))
        .filter(f"day <= {last_day}")
    )
    daily_counts = materialize(daily_counts)
    first_day = daily_counts.selectExpr("min(day)").scalar()
    date_spine = (
        daily_counts.select("priority")
        .distinct()
        .withColumn("first_day", first_day)
        .selectExpr(
            "priority",
            f"explode(sequence(first_day, {last_day})) AS day",
            "0L opened",
            "0L finished",
        )
    )
    grouped = union_by_name([daily_counts, date_spine]).groupBy("priority", "day")
    return grouped.agg(
        *exprs("sum(opened) AS opened", "sum(finished) AS finished")
    ).selectExpr(
        f"{from_epoch_days('day')} AS report_date",
        "priority",
        "opened",
        "finished",
        "sum(opened - finished) OVER (PARTITION BY priority ORDER BY day) AS backlog",
    )


def network_before_tickets(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each ticket with the customer's 30-day reading counts and latest reading as of the ticket date.

    To avoid a range join, tickets and readings are unioned and aggregated to one row per customer and day.
    Window functions compute the metrics, which are then joined back to the tickets by customer and date.
    """
    ticket_details = tickets.selectExpr(
        "ticket_id", "customer_id", "ticket_date", "category"
    )
    join_keys = ["customer_id", "ticket_date"]
    flagged_readings = readings.selectExpr(
        "customer_id",
        "event_date AS ticket_date",
        "nq_id",
        "signal_strength",
        f"{rules.NETWORK_THRESHOLDS.is_poor} AS is_poor",
    )
    daily_aggs = exprs(
        "count(nq_id) AS readings",
        "count_if(is_poor) AS poor",
        "max_by(signal_strength, nq_id) AS signal_strength",
        "bool_or(nq_id IS NULL) AS has_ticket",
    )
    events = union_by_name(
        [flagged_readings, ticket_details.select(*join_keys)]
    ).filter("customer_id IS NOT NULL AND ticket_date IS NOT NULL")
    window_spec = "PARTITION BY customer_id ORDER BY unix_date(ticket_date)"
    last_reading = "IF(readings > 0, struct(ticket_date AS day, signal_strength), NULL)"
    network_metrics = (
        events.groupBy(*join_keys)
        .agg(*daily_aggs)
        .selectExpr(
            *join_keys,
            "has_ticket",
            f"sum(readings) OVER ({window_spec} RANGE {LOOKBACK_DAYS} PRECEDING) AS readings",
            f"sum(poor) OVER ({window_spec} RANGE {LOOKBACK_DAYS} PRECEDING) AS poor",
            f"last({last_reading}, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS latest",
        )
        .filter("has_ticket")
    )
    return lookup_join(
        ticket_details, network_metrics, join_keys, "ticket_id"
    ).selectExpr(
        *ticket_details.columns,
        "coalesce(readings, 0) AS readings_30d",
        "coalesce(poor, 0) AS poor_readings_30d",
        "latest.day AS last_reading_date",
        "latest.signal_strength AS last_signal_strength",
    )


def network_by_churn_reason(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Average the network measures by churn reason, which is null for retained customers."""
    measures = ("signal_strength", "data_speed_mbps", "dropped_calls", "outage_minutes")
    partial_aggs = (
        f"{func}({name}) AS {func}_{name}"
        for name in measures
        for func in ("sum", "count")
    )
    per_customer = readings.groupBy("customer_id").agg(
        *exprs("count(*) AS readings", *partial_aggs)
    )
    final_aggs = exprs(
        "coalesce(startswith(churn_reason, 'Poor'), false) AS is_poor_reason",
        "count(*) AS customers",
        "sum(readings) AS readings",
        *(
            f"{ratio(f'sum(sum_{name})', f'sum(count_{name})')} AS avg_{name}"
            for name in measures
        ),
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("churn_reason")
        .agg(*final_aggs)
    )


def network_percentiles(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of signal strength, data speed and outage minutes per state.

    Each task pre-aggregates its readings into counts per state and value, so large states cost no more to
    merge. Exact percentiles are then derived from the cumulative counts.
    """
    measures = ["signal_strength", "data_speed_mbps", "outage_minutes"]
    values = readings.selectExpr(
        "nq_id",
        "customer_id",
        *(f"CAST({name} AS double) AS {name}" for name in measures),
    )
    with_state = lookup_join(
        values,
        customers.selectExpr("customer_id", "state"),
        ["customer_id"],
        "nq_id",
        "inner",
    )
    counts = with_state.unpivot("state", measures, "measure", "value").filter(
        "value IS NOT NULL"
    )
    counts = materialize(
        counts.groupBy(struct("state", "measure").alias("series"), "value").count()
    )
    totals = counts.groupBy("series").agg(expr("sum(count) AS readings"))
    ranked = lookup_join(
        scan_groups(counts, ["series"], ["value"], totals={"rank": "count"}),
        totals,
        ["series"],
        "value",
    )
    percentile_aggs = (
        f"min(IF(100 * rank >= {percent} * readings, value, NULL)) AS p{percent:02d}"
        for percent in (5, 50, 95)
    )
    return ranked.groupBy("series.state", "series.measure", "readings").agg(
        *exprs(*percentile_aggs)
    )
