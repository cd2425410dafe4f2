"""What the event queries must return, as plain DuckDB SQL over the tables. The tests compare both.

Sign-ups can hang on chains of clashes of any length, so the queries that involve them have no SQL.
"""

from keepline.plans.expected_sql import MODELS

EVENTS = f"""{MODELS},
complete AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM business_events
    WHERE CASE event_type
        WHEN 'usage' THEN customer_id || payload.billing_month
        WHEN 'billing' THEN customer_id || payload.billing_month || payload.base_charge || payload.total_amount
        WHEN 'support_open' THEN customer_id || ticket_id || payload.ticket_date || payload.category
        WHEN 'support_close' THEN ticket_id::VARCHAR
        WHEN 'network' THEN customer_id || payload.event_date
        WHEN 'new_customer'
            THEN customer_id || plan_id || payload.first_name || payload.last_name || payload.signup_date
        WHEN 'churn' THEN customer_id || payload.churn_date END IS NOT NULL)"""

ELIGIBLE_EVENTS = f"""{EVENTS}
SELECT event_id, event_ts AT TIME ZONE 'UTC' AS event_ts, event_type, customer_id, ticket_id FROM complete
QUALIFY CASE event_type
    WHEN 'new_customer' THEN true
    WHEN 'support_close' THEN event_id = min(event_id) OVER (PARTITION BY event_type, ticket_id)
    ELSE customer_id NOT IN (SELECT customer_id FROM people WHERE is_churned = 1)
        AND (min(event_id) FILTER (event_type = 'churn') OVER (PARTITION BY customer_id) < event_id) IS NOT TRUE
    END"""

ACCUMULATE_USAGE = f"""{EVENTS},
added AS (
    SELECT customer_id, billing_month, min(event_id) AS first_id,
        sum(round(coalesce(data_used_gb, 0), 2)) AS data_used_gb,
        sum(coalesce(COLUMNS('^(call_minutes_used|sms_sent|intl_calls_min|roaming_days)$'), 0))
    FROM complete WHERE event_type = 'usage' GROUP BY ALL),
placed AS (
    SELECT added.*, coalesce(usage_id, (SELECT coalesce(max(usage_id), 0) FROM usage_records)
        + count(*) FILTER (usage_id IS NULL) OVER (ORDER BY first_id)) AS usage_id
    FROM added LEFT JOIN used USING (customer_id, billing_month))
SELECT usage_id, customer_id, billing_month, sum(data_used_gb)::DECIMAL(20,4) AS data_used_gb,
    sum(COLUMNS('^(call_minutes_used|sms_sent|intl_calls_min|roaming_days)$'))::BIGINT
FROM (
    SELECT * REPLACE (data_used_gb::DECIMAL(20,4) AS data_used_gb) FROM placed
    UNION ALL BY NAME SELECT * FROM usage_rows)
GROUP BY ALL"""

APPEND_INVOICES = f"""{EVENTS}
SELECT (SELECT coalesce(max(bill_id), 0) FROM billing_records) + row_number() OVER (ORDER BY event_id) AS bill_id,
    event_id, customer_id, billing_month, base_charge, coalesce(overage_charge, 0) AS overage_charge,
    coalesce(discount_amount, 0) AS discount_amount, total_amount,
    coalesce(payment_status, 'Pending') AS payment_status, payment_date
FROM complete WHERE event_type = 'billing'"""

UPSERT_INVOICES = f"""{EVENTS},
entries AS (
    SELECT * FROM bills WHERE customer_id IS NOT NULL AND billing_month IS NOT NULL
    UNION ALL BY NAME SELECT * FROM ({APPEND_INVOICES}))
SELECT customer_id, billing_month, first(base_charge ORDER BY bill_id) AS base_charge,
    last(COLUMNS('^(overage_charge|discount_amount|total_amount|payment_.*)$') ORDER BY bill_id)
FROM entries GROUP BY ALL"""

APPEND_NETWORK_READINGS = f"""{EVENTS}
SELECT (SELECT coalesce(max(nq_id), 0) FROM network_quality) + row_number() OVER (ORDER BY event_id) AS nq_id,
    event_id, customer_id, event_date, signal_strength, coalesce(dropped_calls, 0) AS dropped_calls,
    data_speed_mbps, coalesce(outage_minutes, 0) AS outage_minutes
FROM complete WHERE event_type = 'network'"""

APPLY_TICKET_EVENTS = f"""{EVENTS},
known AS (
    SELECT * FROM tickets
    UNION ALL BY NAME
    SELECT ticket_id, customer_id, ticket_date, category, coalesce(priority, 'Medium') AS priority,
        'Open' AS status, event_id
    FROM complete ANTI JOIN tickets USING (ticket_id) WHERE event_type = 'support_open'
    QUALIFY event_id = min(event_id) OVER (PARTITION BY ticket_id))
SELECT t.ticket_id, t.customer_id, t.ticket_date, t.category, t.priority,
    if(e.event_id IS NULL, t.status, 'Closed') AS status,
    if(e.event_id IS NULL, t.resolution_days, e.resolution_days) AS resolution_days,
    if(e.event_id IS NULL, t.satisfaction_score, e.satisfaction_score) AS satisfaction_score
FROM known t LEFT JOIN complete e ON e.event_type = 'support_close' AND e.ticket_id = t.ticket_id
    AND t.status IN ('Open', 'In Progress') AND (t.event_id IS NULL OR t.event_id < e.event_id)
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY e.event_id) = 1"""

APPLY_CHURN = f"""{EVENTS},
leaving AS (
    SELECT e.* FROM complete e JOIN people USING (customer_id)
    WHERE event_type = 'churn' AND is_churned IS DISTINCT FROM 1
    QUALIFY event_id = min(event_id) OVER (PARTITION BY customer_id))
SELECT customer_id, if(event_id IS NULL, c.is_churned, 1)::SMALLINT AS is_churned,
    if(event_id IS NULL, c.churn_date, e.churn_date) AS churn_date,
    if(event_id IS NULL, c.churn_reason, e.churn_reason) AS churn_reason, subscription_id,
    if(event_id IS NOT NULL AND s.is_active = 1, 0, s.is_active)::SMALLINT AS is_active,
    if(event_id IS NOT NULL AND s.is_active = 1, e.churn_date, s.end_date) AS end_date
FROM people c LEFT JOIN leaving e USING (customer_id) LEFT JOIN periods s USING (customer_id)"""
