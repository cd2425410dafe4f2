"""What the models must hold, as plain DuckDB SQL over the landing tables. The tests compare both."""

from __future__ import annotations


def rounded_ratio(total: str, count: str, digits: int = 2) -> str:
    """`total / count` rounded half away from zero, in integers because DuckDB divides decimals as doubles."""
    units = f"CAST(abs({total}) * 10000 AS HUGEINT) * {10**digits}"
    steps = f"(2 * {units} + ({count}) * 10000) // nullif(({count}) * 20000, 0)"
    return f"CAST(CAST(sign({total}) * ({steps}) AS DECIMAL(18,0)) * {10**-digits:.{digits}f} AS DECIMAL(18,{digits}))"


def day(epoch_days: str) -> str:
    """Epoch days as a date."""
    return f"(DATE '1970-01-01' + CAST({epoch_days} AS INTEGER))"


def risk_points(tickets: str, poor_pct: str, satisfaction: str) -> list[str]:
    """The five terms of the risk score, from these signals, `tenure_days` and `plan_type`."""
    return [
        f"CASE WHEN {tickets} >= 5 THEN 25 ELSE 5 * coalesce({tickets}, 0) END",
        f"CASE WHEN {poor_pct} >= 50 THEN 25 ELSE 0.5 * coalesce({poor_pct}, 0) END",
        f"CASE WHEN {satisfaction} < 3 THEN 30 - 10 * {satisfaction} ELSE 0 END",
        "CASE WHEN tenure_days < 90 THEN 15 WHEN tenure_days < 180 THEN 8 ELSE 0 END",
        "CASE plan_type WHEN 'Prepaid' THEN 5 ELSE 0 END",
    ]


IS_POOR = "(signal_strength < -85 OR data_speed_mbps < 10 OR dropped_calls > 3 OR outage_minutes > 20)"

CHURN_CATEGORY = """CASE
    WHEN regexp_matches(lower(churn_reason), 'price|competitor') THEN 'Price / Competitor'
    WHEN regexp_matches(lower(churn_reason), 'network|quality') THEN 'Network Quality'
    WHEN regexp_matches(lower(churn_reason), 'service|support') THEN 'Customer Service'
    WHEN regexp_matches(lower(churn_reason), 'relocation|move') THEN 'Relocation'
    WHEN regexp_matches(lower(churn_reason), 'financial|billing') THEN 'Financial'
    ELSE 'Other' END"""

# Live rows with real dates. Flags stay numbers.
LIVE_TABLES = f"""
WITH people AS (
    SELECT * REPLACE ({day("signup_date")} AS signup_date, {day("churn_date")} AS churn_date)
    FROM customers WHERE _cdc_op IS DISTINCT FROM 'd'),
plans AS (SELECT * FROM subscription_plans WHERE _cdc_op IS DISTINCT FROM 'd'),
periods AS (
    SELECT * REPLACE ({day("start_date")} AS start_date, {day("end_date")} AS end_date)
    FROM customer_subscriptions WHERE _cdc_op IS DISTINCT FROM 'd'),
usage_rows AS (
    SELECT * REPLACE ({day("billing_month")} AS billing_month)
    FROM usage_records WHERE _cdc_op IS DISTINCT FROM 'd'),
bills AS (
    SELECT * REPLACE ({day("billing_month")} AS billing_month, {day("payment_date")} AS payment_date)
    FROM billing_records WHERE _cdc_op IS DISTINCT FROM 'd'),
tickets AS (
    SELECT * REPLACE ({day("ticket_date")} AS ticket_date)
    FROM support_tickets WHERE _cdc_op IS DISTINCT FROM 'd'),
measurements AS (
    SELECT * REPLACE ({day("event_date")} AS event_date)
    FROM network_quality WHERE _cdc_op IS DISTINCT FROM 'd')"""

_IS_NEWEST = """row_number() OVER (
    PARTITION BY customer_id ORDER BY start_date DESC NULLS FIRST, subscription_id DESC) = 1"""

MODELS = f"""{LIVE_TABLES},
newest AS (SELECT * FROM periods WHERE customer_id IS NOT NULL QUALIFY {_IS_NEWEST}),
newest_active AS (SELECT * FROM periods WHERE customer_id IS NOT NULL AND is_active = 1 QUALIFY {_IS_NEWEST}),
used AS (
    SELECT * FROM usage_rows WHERE billing_month IS NOT NULL
    QUALIFY usage_id = max(usage_id) OVER (PARTITION BY customer_id, billing_month)),
accounts AS (
    SELECT c.*, p.plan_type, p.plan_name, p.monthly_fee, p.data_limit_gb, s.contract_length, s.auto_renew
    FROM people c LEFT JOIN newest s USING (customer_id) LEFT JOIN plans p USING (plan_id)),
cleaned AS (
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
        lower(trim(email, ' ')) AS email, phone_number, gender, age, state, city, zip_code, signup_date,
        churn_date, is_churned = 1 AS is_churned, churn_reason, epoch_ms(created_at) AS created_at,
        epoch_ms(updated_at) AS updated_at, _cdc_op AS cdc_op, epoch_ms(_cdc_ts) AS cdc_event_at,
        _loaded_at AT TIME ZONE 'UTC' AS _loaded_at
    FROM people),
enriched AS (
    SELECT c.* EXCLUDE (first_name, last_name, phone_number, zip_code, created_at),
        coalesce(churn_date, DATE '2024-01-31') - signup_date AS tenure_days,
        p.plan_id, plan_name, plan_type, monthly_fee, data_limit_gb, international = 1 AS is_international,
        contract_length, auto_renew = 1 AS auto_renew, start_date AS sub_start_date
    FROM cleaned c LEFT JOIN newest_active s USING (customer_id) LEFT JOIN plans p ON p.plan_id = s.plan_id),
support AS (
    SELECT customer_id, count(*) AS total_tickets,
        count(*) FILTER (status IN ('Open', 'In Progress')) AS open_tickets,
        count(*) FILTER (priority = 'Critical') AS critical_tickets,
        count(*) FILTER (priority = 'High') AS high_tickets,
        {rounded_ratio("sum(resolution_days)", "count(resolution_days)")} AS avg_resolution_days,
        {rounded_ratio("sum(satisfaction_score)", "count(satisfaction_score)")} AS avg_satisfaction,
        count(*) FILTER (ticket_date BETWEEN DATE '2023-11-02' AND DATE '2024-01-31') AS tickets_last_90d,
        sum(coalesce(list_position(['Low', 'Medium', 'High', 'Critical'], priority), 0))::BIGINT
            AS priority_score,
        max(ticket_date) AS last_ticket_date
    FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id),
network AS (
    SELECT customer_id,
        {rounded_ratio("sum(signal_strength)", "count(signal_strength)")} AS avg_signal_strength,
        {rounded_ratio("sum(data_speed_mbps)", "count(data_speed_mbps)")} AS avg_data_speed_mbps,
        sum(outage_minutes)::BIGINT AS total_outage_minutes, sum(dropped_calls)::BIGINT AS total_dropped_calls,
        count(*) FILTER {IS_POOR} AS poor_quality_readings,
        {rounded_ratio("100 * poor_quality_readings", "count(*)")} AS poor_quality_pct
    FROM measurements WHERE customer_id IS NOT NULL GROUP BY customer_id),
signals AS (
    SELECT *, [{", ".join(risk_points("tickets_last_90d", "poor_quality_pct", "avg_satisfaction"))}] AS points
    FROM enriched LEFT JOIN support USING (customer_id) LEFT JOIN network USING (customer_id)),
scored AS (
    SELECT e.* EXCLUDE (sub_start_date, cdc_op, cdc_event_at),
        coalesce(['18-24', '25-34', '35-44', '45-54', '55-64'][
            CASE WHEN e.age < 25 THEN 1 ELSE (e.age - 5) // 10 END], '65+') AS age_band,
        {rounded_ratio("e.tenure_days", "30", 1)} AS tenure_months,
        coalesce(COLUMNS('_tickets$|^total_|^tickets_|^avg_(resolution_days|satisfaction)$'), 0),
        coalesce(priority_score, 0) AS support_priority_score, last_ticket_date,
        coalesce(avg_signal_strength, -70) AS avg_signal_strength,
        coalesce(avg_data_speed_mbps, 50) AS avg_data_speed_mbps,
        coalesce(poor_quality_pct, 0) AS poor_network_pct,
        coalesce(poor_quality_readings, 0) AS poor_network_months,
        round(least(list_sum(points), 100))::INTEGER AS churn_risk_score
    FROM enriched e JOIN signals USING (customer_id)),
invoiced AS (
    SELECT bill_id, customer_id, billing_month, total_amount, overage_charge, data_used_gb, call_minutes_used,
        plan_type, state, payment_status IS NOT DISTINCT FROM 'Overdue' AS is_overdue,
        (is_churned = 1 AND last_day(churn_date) = last_day(billing_month)) IS TRUE AS is_churn_month
    FROM bills JOIN accounts USING (customer_id) LEFT JOIN used USING (customer_id, billing_month)),
lifetime AS (
    SELECT customer_id, sum(total_amount)::DECIMAL(20,4) AS total_revenue,
        avg(total_amount) AS avg_monthly_revenue, count(DISTINCT billing_month) AS active_months,
        count(*) FILTER (is_overdue) AS overdue_months, avg(data_used_gb) AS avg_monthly_data_gb,
        avg(call_minutes_used) AS avg_monthly_minutes,
        {rounded_ratio("12 * sum(total_amount)", "count(total_amount)")} AS annual_loss
    FROM invoiced GROUP BY customer_id)"""

STG_CUSTOMERS = f"{MODELS} SELECT * FROM cleaned"

STG_CUSTOMER_SUBSCRIPTIONS = f"""{MODELS}
SELECT subscription_id, customer_id, plan_id, start_date, end_date, is_active = 1 AS is_active, contract_length,
    auto_renew = 1 AS auto_renew, epoch_ms(created_at) AS created_at, _cdc_op AS cdc_op,
    epoch_ms(_cdc_ts) AS cdc_event_at, _loaded_at AT TIME ZONE 'UTC' AS _loaded_at
FROM periods"""

STG_ACTIVITY = f"""{MODELS}
SELECT * EXCLUDE (created_at, _cdc_op, _cdc_ts, _loaded_at), epoch_ms(created_at) AS created_at,
    _cdc_op AS cdc_op, epoch_ms(_cdc_ts) AS cdc_event_at, _loaded_at AT TIME ZONE 'UTC' AS _loaded_at
FROM (
    SELECT 'usage_records' AS source_table, * RENAME (usage_id AS record_id, billing_month AS activity_date)
    FROM usage_rows
    UNION ALL BY NAME
    SELECT 'billing_records' AS source_table, * RENAME (bill_id AS record_id, billing_month AS activity_date)
    FROM bills
    UNION ALL BY NAME
    SELECT 'support_tickets' AS source_table, * RENAME (ticket_id AS record_id, ticket_date AS activity_date)
    FROM tickets
    UNION ALL BY NAME
    SELECT 'network_quality' AS source_table, * RENAME (nq_id AS record_id, event_date AS activity_date)
    FROM measurements)"""

LATEST_SUBSCRIPTION = f"""{MODELS}
SELECT customer_id, subscription_id, start_date, plan_id, contract_length, auto_renew = 1 AS auto_renew
FROM newest_active"""

INT_CUSTOMERS_ENRICHED = f"{MODELS} SELECT * FROM enriched"
INT_CUSTOMER_SUPPORT_SUMMARY = f"{MODELS} SELECT * FROM support"
INT_CUSTOMER_NETWORK_SUMMARY = f"{MODELS} SELECT * FROM network"
DIM_CUSTOMERS = f"{MODELS} SELECT * FROM scored"
FCT_MONTHLY_REVENUE = f"{MODELS} SELECT * FROM invoiced"
LIFETIME_REVENUE = f"{MODELS} SELECT * EXCLUDE (annual_loss) FROM lifetime"

FCT_CHURN_EVENTS = f"""{MODELS}
SELECT scored.* EXCLUDE (email, city, signup_date, is_churned, plan_id, data_limit_gb, open_tickets,
        high_tickets, avg_resolution_days, last_ticket_date, total_dropped_calls, poor_network_months, updated_at),
    coalesce(total_revenue, 0) AS lifetime_revenue,
    coalesce(COLUMNS('^avg_monthly_|^(active|overdue)_months$'), 0),
    coalesce(annual_loss, 0) AS estimated_annual_revenue_lost, {CHURN_CATEGORY} AS churn_category
FROM scored LEFT JOIN lifetime USING (customer_id) WHERE is_churned"""

MART_CHURN_SUMMARY = f"""{MODELS}
SELECT billing_month, plan_type, state, count(DISTINCT customer_id) AS active_customers,
    count(*) FILTER (is_churn_month) AS churned_customers,
    {rounded_ratio("sum(total_amount)", "1")} AS total_revenue,
    {rounded_ratio("sum(total_amount)", "count(total_amount)")} AS arpu,
    {rounded_ratio("sum(overage_charge)", "1")} AS overage_revenue,
    count(*) FILTER (is_overdue) AS overdue_count,
    {rounded_ratio("sum(if(is_churn_month, total_amount, 0))", "1")} AS lost_revenue,
    {rounded_ratio("100 * churned_customers", "active_customers")} AS churn_rate_pct,
    {rounded_ratio("100 * overdue_count", "active_customers")} AS overdue_rate_pct
FROM invoiced GROUP BY billing_month, plan_type, state"""

MODEL_SOURCES = {
    ("staging", "view"): {
        "stg_customers": "people",
        "stg_subscription_plans": "plans",
        "stg_customer_subscriptions": "periods",
        "stg_usage_records": "usage_rows",
        "stg_billing_records": "bills",
        "stg_support_tickets": "tickets",
        "stg_network_quality": "measurements",
    },
    ("intermediate", "view"): {
        "int_customers_enriched": "enriched",
        "int_customer_support_summary": "support",
        "int_customer_network_summary": "network",
    },
    ("marts", "table"): {
        "dim_customers": "scored",
        "fct_monthly_revenue": "invoiced",
        "fct_churn_events": "scored WHERE is_churned",
        "mart_churn_summary": "(SELECT DISTINCT billing_month, plan_type, state FROM invoiced)",
    },
}

REFRESH_MARTS = MODELS + " UNION ALL ".join(
    f" SELECT '{model}' AS model, '{layer}' AS layer, '{form}' AS materialized, count(*) AS row_count FROM {rows}"
    for (layer, form), models in MODEL_SOURCES.items()
    for model, rows in models.items()
)
