"""DuckDB reference queries over the complete feeds. Tests compare the final streaming output against them."""

from keepline.cdc.expected_sql import MERGED_ROWS_AS_TEXT, RECORDS, merged
from keepline.events.expected_sql import EVENTS
from keepline.plans.expected_sql import (
    IS_POOR,
    MART_CHURN_SUMMARY,
    MODEL_SOURCES,
    MODELS,
    day,
)
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    LANDING_TABLES,
    PLANS,
    SUBSCRIPTIONS,
    USAGE,
)

CDC_SINK_STREAM = f"{RECORDS} SELECT * EXCLUDE (log_offset) FROM {merged(USAGE)}"

# The merged CTEs shadow the stored tables, so the summary query reads them without modification.
REFRESH_MARTS_STREAM = f"""{RECORDS},
{", ".join(f"{table.name} AS {merged(table)}" for table in (CUSTOMERS, PLANS, SUBSCRIPTIONS, INVOICES))}
SELECT * FROM ({MART_CHURN_SUMMARY})"""

_WITHOUT_CUSTOMERS = ("stg_subscription_plans", "mart_churn_summary")
_MODEL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{layer}' AS layer, '{materialization}' AS materialized, count(*) AS row_count,
        {"NULL::BIGINT" if model in _WITHOUT_CUSTOMERS else "count(DISTINCT customer_id)"} AS distinct_customers,
        {"count(*)" if materialization == "table" else "NULL::BIGINT"} AS statistics_rows FROM {relation}"""
    for (layer, materialization), models in MODEL_SOURCES.items()
    for model, relation in models.items()
)

SERVE_LIVE_MODELS = f"""{RECORDS},
{", ".join(f"{table.name} AS {merged(table)}" for table in LANDING_TABLES)}
SELECT * FROM ({MODELS} {_MODEL_COUNTS})"""

RELATIONAL_SINK_STREAM = MERGED_ROWS_AS_TEXT

STREAM_REVENUE_TREND = f"""{RECORDS}
SELECT {day("billing_month")} AS billing_month, sum(total_amount) AS revenue, count(*) AS invoices,
    count(*) FILTER (payment_status = 'Overdue') AS overdue_invoices
FROM {merged(INVOICES)} WHERE _cdc_op IS DISTINCT FROM 'd' GROUP BY ALL"""

RUNNING_EVENT_COUNTS = """
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour_start, event_type,
    count(DISTINCT event_id) AS event_count,
    (sum(event_count) OVER (PARTITION BY event_type ORDER BY hour_start))::BIGINT AS running_total
FROM business_events GROUP BY 1, 2"""

STREAM_NETWORK_HEALTH = f"""{EVENTS},
windowed AS (
    SELECT e.* EXCLUDE (state), c.state,
        date_trunc('hour', event_ts AT TIME ZONE 'UTC') - to_hours(unnest(range(6))) AS window_start
    FROM complete e LEFT JOIN people c USING (customer_id) WHERE event_type = 'network')
SELECT window_start, state, count(*) AS readings, count(*) FILTER {IS_POOR} AS poor_readings,
    coalesce(sum(outage_minutes), 0)::BIGINT AS outage_minutes, avg(signal_strength) AS avg_signal_strength
FROM windowed GROUP BY ALL"""

STREAM_DATA_LIMIT_ALERTS = f"""{EVENTS},
running AS (
    SELECT customer_id, billing_month, event_id, event_ts AT TIME ZONE 'UTC' AS event_ts, data_limit_gb,
        round(coalesce(e.data_used_gb, 0), 2)::DECIMAL(20,4) AS step,
        coalesce(u.data_used_gb, 0) + sum(step) OVER (PARTITION BY customer_id, billing_month ORDER BY event_id)
            AS total_gb
    FROM complete e JOIN enriched USING (customer_id) LEFT JOIN used u USING (customer_id, billing_month)
    WHERE event_type = 'usage' AND data_limit_gb > 0)
SELECT * EXCLUDE (step) FROM running WHERE total_gb > data_limit_gb AND total_gb - step <= data_limit_gb
QUALIFY event_id = min(event_id) OVER (PARTITION BY customer_id, billing_month)"""

STREAM_TICKET_RESOLUTION = f"""{EVENTS}
SELECT o.ticket_id, o.customer_id, coalesce(o.priority, 'Medium') AS priority,
    o.event_ts AT TIME ZONE 'UTC' AS opened_at, c.event_ts AT TIME ZONE 'UTC' AS closed_at, c.satisfaction_score,
    (epoch_us(c.event_ts) - epoch_us(o.event_ts)) / 1e6 AS seconds_to_close
FROM complete o
LEFT JOIN complete c ON c.event_type = 'support_close' AND c.ticket_id = o.ticket_id AND c.event_id > o.event_id
WHERE o.event_type = 'support_open'
QUALIFY row_number() OVER (PARTITION BY o.ticket_id ORDER BY o.event_id, c.event_id) = 1"""
