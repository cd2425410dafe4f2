"""Reference DuckDB queries over the landing tables, used by the tests to verify report output."""

from keepline.plans.expected_sql import (
    CHURN_CATEGORY,
    IS_POOR,
    MODELS,
    risk_points,
    rounded_ratio,
)

CUSTOMER_PLANS = f"""{MODELS}
SELECT subscription_id, customer_id, plan_id, is_active = 1 AS is_active, is_churned = 1 AS is_churned,
    plan_name, plan_type
FROM periods JOIN people USING (customer_id) JOIN plans USING (plan_id)"""

CHURN_RATE_BY_PLAN_TYPE = f"""
SELECT plan_type, count(*) AS total, count(*) FILTER (is_churned) AS churned,
    {rounded_ratio("100 * churned", "total", 1)} AS churn_pct
FROM ({CUSTOMER_PLANS}) GROUP BY plan_type"""

ACTIVE_CUSTOMER_PLANS = f"""{MODELS}
SELECT subscription_id, customer_id, plan_id, monthly_fee,
    coalesce(nullif(data_limit_gb, 0), 30) AS data_limit_gb, coalesce(international, 0) != 0 AS international
FROM periods JOIN people USING (customer_id) JOIN plans USING (plan_id) WHERE is_active = 1 AND is_churned = 0"""

PLAN_CATALOG = f"""{MODELS}
SELECT plan_id, plan_name, plan_type, monthly_fee, data_limit_gb, call_minutes, sms_limit,
    international = 1 AS is_international, count(subscription_id) AS subscriptions,
    count(*) FILTER (is_active = 1) AS active_subscriptions
FROM plans LEFT JOIN periods USING (plan_id) GROUP BY ALL"""

PLAN_MIGRATIONS = f"""{MODELS},
steps AS (
    SELECT customer_id, is_churned, lag(plan_id) OVER w AS from_plan_id, plan_id AS to_plan_id,
        start_date - lag(start_date) OVER w AS days
    FROM periods JOIN people USING (customer_id) WHERE start_date IS NOT NULL AND plan_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, subscription_id))
SELECT from_plan_id, to_plan_id, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (is_churned = 1) AS churned_customers, avg(days) AS avg_days_before_move,
    any_value(b.monthly_fee - a.monthly_fee) AS fee_change
FROM steps LEFT JOIN plans a ON a.plan_id = from_plan_id LEFT JOIN plans b ON b.plan_id = to_plan_id
WHERE from_plan_id != to_plan_id GROUP BY ALL"""

_MONTH_ENDS = f"""{MODELS},
month_ends AS (SELECT n, last_day(DATE '2023-01-01' + to_months(n::INTEGER)) AS as_of FROM range(13) t(n)),
in_force AS (
    SELECT customer_id, as_of, plan_id
    FROM periods JOIN month_ends ON start_date <= as_of AND (end_date IS NULL OR end_date > as_of)
    QUALIFY row_number() OVER (PARTITION BY customer_id, as_of ORDER BY start_date DESC, subscription_id DESC) = 1)"""

SUBSCRIBER_BASE_PROJECTION = f"""{_MONTH_ENDS},
standings AS (
    SELECT customer_id, n, if(churn_date <= as_of, 'churned', coalesce(plan_id::VARCHAR, 'none')) AS standing
    FROM people JOIN month_ends ON signup_date <= as_of LEFT JOIN in_force USING (customer_id, as_of)),
seen AS (
    SELECT a.standing, b.standing AS successor, count(*) / sum(count(*)) OVER (PARTITION BY a.standing) AS chance
    FROM standings a JOIN standings b ON a.customer_id = b.customer_id AND a.n + 1 = b.n GROUP BY 1, 2),
chances AS (
    SELECT * FROM seen
    UNION ALL
    SELECT DISTINCT standing, standing, if(standing IN (SELECT standing FROM seen), 0, 1) FROM standings)
SELECT * FROM (
    WITH RECURSIVE projection AS (
        SELECT 0 AS months_ahead, standing, (count(*) FILTER (n = 12))::DOUBLE AS expected_customers
        FROM standings GROUP BY standing
        UNION ALL
        SELECT months_ahead + 1, successor, sum(expected_customers * chance)
        FROM projection JOIN chances USING (standing) WHERE months_ahead < 12 GROUP BY 1, 2)
    SELECT * FROM projection)"""

RISK_SCORE_HISTORY = f"""{_MONTH_ENDS},
complaints AS (
    SELECT customer_id, as_of, count(*) FILTER (as_of - ticket_date <= 90) AS recent,
        {rounded_ratio("sum(satisfaction_score)", "count(satisfaction_score)")} AS satisfaction
    FROM tickets JOIN month_ends ON ticket_date <= as_of GROUP BY 1, 2),
quality AS (
    SELECT customer_id, as_of, {rounded_ratio(f"100 * count(*) FILTER {IS_POOR}", "count(*)")} AS poor_pct
    FROM measurements JOIN month_ends ON event_date <= as_of GROUP BY 1, 2)
SELECT customer_id, as_of, as_of - signup_date AS tenure_days, coalesce(recent, 0) AS tickets_last_90d,
    coalesce(satisfaction, 0) AS avg_satisfaction, coalesce(poor_pct, 0) AS poor_network_pct, plan_type,
    round(least({" + ".join(risk_points("recent", "poor_pct", "satisfaction"))}, 100))::INTEGER AS churn_risk_score
FROM people JOIN month_ends ON n > 0 AND signup_date <= as_of AND (churn_date IS NULL OR churn_date > as_of)
LEFT JOIN complaints USING (customer_id, as_of) LEFT JOIN quality USING (customer_id, as_of)
LEFT JOIN in_force USING (customer_id, as_of) LEFT JOIN plans USING (plan_id)"""

CHURN_RATE_BY_SEGMENT = f"""{MODELS},
members AS (
    SELECT a.is_churned,
        unnest(['age_band', 'gender', 'state', 'plan_name', 'contract_length', 'auto_renew']) AS dimension,
        unnest([age_band, a.gender, a.state, a.plan_name, a.contract_length::VARCHAR, a.auto_renew::VARCHAR])
            AS segment
    FROM accounts a JOIN scored USING (customer_id))
SELECT dimension, segment, count(*) AS customers, count(*) FILTER (is_churned = 1) AS churned,
    churned / count(*) AS churn_rate,
    churn_rate / (SELECT nullif(avg(if(is_churned = 1, 1, 0)), 0) FROM people) AS lift
FROM members GROUP BY dimension, segment"""

CHURN_LOSS_BY_CATEGORY = f"""{MODELS}
SELECT date_trunc('month', churn_date)::DATE AS churn_month, {CHURN_CATEGORY} AS churn_category,
    count(*) AS churned_customers, sum(coalesce(total_revenue, 0)) AS lifetime_revenue,
    sum(coalesce(annual_loss, 0)) AS annual_revenue_lost, avg(tenure_days) AS avg_tenure_days,
    count(*) / sum(count(*)) OVER (PARTITION BY churn_month) AS share_of_month
FROM enriched LEFT JOIN lifetime USING (customer_id) WHERE is_churned GROUP BY 1, 2"""

CHURN_KPI_ROLLUP = f"""{MODELS}
SELECT grouping(billing_month, plan_type, state)::INTEGER AS grouping_level, billing_month, plan_type, state,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (is_churn_month) AS churned_customers, count(*) AS invoices,
    count(*) FILTER (is_overdue) AS overdue_count, sum(total_amount) AS total_revenue,
    churned_customers / active_customers AS churn_rate
FROM invoiced GROUP BY CUBE (billing_month, plan_type, state) HAVING count(*) > 0"""

SIGNUP_COHORT_RETENTION = f"""{MODELS},
followed AS (
    SELECT *, date_trunc('month', signup_date)::DATE AS cohort_month,
        last_day(unnest(generate_series(date_trunc('month', signup_date), DATE '2024-01-01', INTERVAL 1 MONTH)))
            AS month_end
    FROM people),
paid AS (SELECT customer_id, last_day(billing_month) AS month_end, sum(total_amount) AS paid FROM bills GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_end)::INTEGER AS month_no, count(*) AS cohort_size,
    count(*) FILTER ((is_churned = 1 AND churn_date <= month_end) IS NOT TRUE) AS retained,
    retained / cohort_size AS retention_rate, coalesce(sum(paid), 0) AS revenue
FROM followed LEFT JOIN paid USING (customer_id, month_end) GROUP BY 1, 2"""

TENURE_SURVIVAL_CURVE = f"""{MODELS},
exits AS (
    SELECT plan_type, coalesce(churn_date, DATE '2024-01-31') - signup_date AS tenure_days,
        (sum(count(*)) OVER (PARTITION BY plan_type ORDER BY tenure_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_churned = 1) AS churned, count(*) - churned AS censored
    FROM accounts WHERE tenure_days >= 0 GROUP BY 1, 2)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_type ORDER BY tenure_days) AS survival
FROM exits"""

CHURN_RISK_BREAKDOWN = f"""{MODELS}
SELECT customer_id, points[1] AS tickets_points, points[2] AS network_points, points[3] AS satisfaction_points,
    points[4] AS tenure_points, points[5] AS prepaid_points, churn_risk_score,
    CASE WHEN list_max(points) > 0 THEN
        ['tickets', 'network', 'satisfaction', 'tenure', 'prepaid'][list_position(points, list_max(points))]
    END AS main_signal
FROM signals JOIN scored USING (customer_id)"""

RISK_SCORE_GAINS = f"""{MODELS},
scores AS (
    SELECT churn_risk_score, count(*) AS customers, count(*) FILTER (is_churned) AS churned FROM scored GROUP BY 1)
SELECT *, (sum(customers) OVER above)::BIGINT AS flagged, (sum(churned) OVER above)::BIGINT AS flagged_churned,
    flagged_churned / flagged AS hit_rate, flagged_churned / nullif(sum(churned) OVER (), 0) AS capture_rate,
    hit_rate * sum(customers) OVER () / nullif(sum(churned) OVER (), 0) AS lift
FROM scores WINDOW above AS (ORDER BY churn_risk_score DESC)"""

RETENTION_CALL_LIST = f"""{MODELS}
SELECT customer_id, state, (row_number() OVER (
        PARTITION BY state ORDER BY churn_risk_score DESC, monthly_fee DESC NULLS LAST, customer_id
    ))::INTEGER AS call_rank, full_name, churn_risk_score, monthly_fee, open_tickets, poor_network_pct
FROM scored WHERE NOT is_churned QUALIFY call_rank <= 100"""

MONTHLY_REVENUE_TREND = f"""{MODELS}
SELECT billing_month, sum(total_amount) AS revenue, count(*) AS invoices FROM bills GROUP BY ALL"""

REVENUE_MOVEMENT = f"""{MODELS},
amounts AS (
    SELECT customer_id, date_trunc('month', billing_month)::DATE AS billing_month, sum(total_amount) AS now
    FROM bills WHERE customer_id IS NOT NULL AND billing_month IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL),
calendar AS (
    SELECT customer_id,
        unnest((SELECT generate_series(min(billing_month), max(billing_month), INTERVAL 1 MONTH) FROM amounts))::DATE
            AS billing_month
    FROM (SELECT DISTINCT customer_id FROM amounts)),
compared AS (
    SELECT billing_month, now, lag(now) OVER w AS previous, count(now) OVER w AS times_billed
    FROM calendar LEFT JOIN amounts USING (customer_id, billing_month)
    WINDOW w AS (PARTITION BY customer_id ORDER BY billing_month))
SELECT billing_month, coalesce(sum(previous), 0) AS opening,
    coalesce(sum(now) FILTER (times_billed = 1), 0) AS new_revenue,
    coalesce(sum(now) FILTER (times_billed > 1 AND previous IS NULL), 0) AS returning_revenue,
    coalesce(sum(now - previous) FILTER (now > previous), 0) AS expansion,
    coalesce(sum(previous - now) FILTER (now < previous), 0) AS contraction,
    coalesce(sum(previous) FILTER (now IS NULL), 0) AS lost_revenue, coalesce(sum(now), 0) AS closing
FROM compared GROUP BY billing_month"""

MONTHS_TO_CHURN = f"""{MODELS},
stay AS (
    SELECT customer_id, churn_date, unnest(generate_series(
        date_trunc('month', signup_date), date_trunc('month', churn_date), INTERVAL 1 MONTH))::DATE AS billing_month
    FROM people WHERE is_churned = 1)
SELECT customer_id, billing_month, date_diff('month', billing_month, churn_date)::INTEGER AS months_to_churn,
    coalesce(COLUMNS('^(data_used_gb|call_minutes_used|sms_sent)$'), 0)
FROM stay LEFT JOIN used USING (customer_id, billing_month)"""

PRE_CHURN_USAGE = f"""
SELECT months_to_churn, count(*) AS customers, avg(data_used_gb) AS avg_data_gb,
    avg(call_minutes_used) AS avg_call_minutes, avg(sms_sent) AS avg_sms
FROM ({MONTHS_TO_CHURN}) GROUP BY ALL"""

USAGE_DECLINE_WATCHLIST = f"""{MODELS},
regular AS (SELECT * FROM used WHERE day(billing_month) = 1)
SELECT u.customer_id, u.billing_month, u.data_used_gb, avg(past.data_used_gb) AS baseline_gb,
    (is_churned = 1 AND date_diff('month', u.billing_month, churn_date) IN (0, 1, 2)) IS TRUE AS churned_soon
FROM regular u JOIN people USING (customer_id)
JOIN regular past ON past.customer_id = u.customer_id
    AND date_diff('month', past.billing_month, u.billing_month) IN (1, 2, 3)
GROUP BY ALL HAVING count(past.data_used_gb) = 3 AND sum(past.data_used_gb) > 0
    AND 30 * u.data_used_gb <= 7 * sum(past.data_used_gb)"""

TICKETS_PER_CUSTOMER = f"""{MODELS}
SELECT customer_id, is_churned = 1 AS is_churned, count(ticket_id) AS ticket_count
FROM people LEFT JOIN tickets USING (customer_id) GROUP BY ALL"""

AVG_TICKETS_BY_CHURN = f"""
SELECT is_churned, {rounded_ratio("sum(ticket_count)", "count(*)")} AS avg_tickets
FROM ({TICKETS_PER_CUSTOMER}) GROUP BY is_churned"""

OPEN_TICKETS = f"""{MODELS}
SELECT ticket_id, customer_id, ticket_date, category, priority, status
FROM tickets WHERE status IN ('Open', 'In Progress')"""

SUPPORT_BACKLOG_DAILY = f"""{MODELS},
spans AS (
    SELECT priority, DATE '2024-01-31' - ticket_date AS opened_ago,
        if(status IN ('Open', 'In Progress'), -1, opened_ago - greatest(resolution_days, 0)) AS finished_ago
    FROM tickets WHERE opened_ago >= 0),
days AS (SELECT unnest(generate_series(0, max(opened_ago))) AS ago FROM spans)
SELECT DATE '2024-01-31' - ago::INTEGER AS report_date, priority, count(*) FILTER (opened_ago = ago) AS opened,
    count(*) FILTER (finished_ago = ago) AS finished,
    count(*) FILTER (opened_ago >= ago AND finished_ago < ago) AS backlog
FROM days, spans GROUP BY ALL"""

TICKETS_AFTER_POOR_NETWORK = f"""{MODELS}
SELECT ticket_id, t.customer_id, ticket_date, category,
    count(*) FILTER (ticket_date - event_date <= 30) AS readings_30d,
    count(*) FILTER (ticket_date - event_date <= 30 AND {IS_POOR}) AS poor_readings_30d,
    max(event_date) AS last_reading_date,
    last(signal_strength ORDER BY event_date, nq_id) AS last_signal_strength
FROM tickets t LEFT JOIN measurements m ON m.customer_id = t.customer_id AND event_date <= ticket_date
GROUP BY ALL"""

NETWORK_BY_CHURN_REASON = f"""{MODELS}
SELECT churn_reason, (churn_reason LIKE 'Poor%') IS TRUE AS is_poor_reason,
    count(DISTINCT customer_id) AS customers, count(*) AS readings, avg(signal_strength) AS avg_signal_strength,
    avg(data_speed_mbps) AS avg_data_speed_mbps, avg(dropped_calls) AS avg_dropped_calls,
    avg(outage_minutes) AS avg_outage_minutes
FROM measurements JOIN people USING (customer_id) GROUP BY churn_reason"""
