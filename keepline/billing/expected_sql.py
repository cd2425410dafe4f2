"""Reference DuckDB SQL over the landing tables, used by the tests to verify the billing queries."""

from keepline.plans.expected_sql import MODELS

_BILLABLE = f"""{MODELS},
service AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', signup_date),
        date_trunc('month', if(is_churned = 1, churn_date, DATE '2024-01-31')),
        INTERVAL 1 MONTH))::DATE AS billing_month
    FROM accounts),
billable AS (
    SELECT customer_id, billing_month, coalesce(monthly_fee, 29.99) AS monthly_fee,
        coalesce(nullif(data_limit_gb, 0), 999) AS data_limit_gb, coalesce(data_used_gb, 0) AS data_used_gb
    FROM service LEFT JOIN used USING (customer_id, billing_month)),
rated AS (SELECT *, 10 * greatest(data_used_gb - data_limit_gb, 0) AS overage FROM billable)"""

BILLABLE_MONTHS = f"{_BILLABLE} SELECT * FROM billable"

MONTHLY_BILLING_RUN = f"""{_BILLABLE},
facts AS (
    SELECT * FROM billing_inputs QUALIFY input_id = max(input_id) OVER (PARTITION BY customer_id, billing_month))
SELECT customer_id, billing_month, round(monthly_fee, 2) AS base_charge, round(overage, 2) AS overage_charge,
    round(monthly_fee * coalesce(discount_rate, 0), 2) AS discount_amount,
    round(monthly_fee + overage - monthly_fee * coalesce(discount_rate, 0), 2) AS total_amount,
    CASE WHEN is_paid THEN 'Paid' WHEN is_overdue THEN 'Overdue' ELSE 'Pending' END AS payment_status,
    CASE WHEN is_paid THEN payment_date END AS payment_date
FROM rated LEFT JOIN facts USING (customer_id, billing_month)"""

BILLING_RECONCILIATION = f"""{_BILLABLE},
compared AS (
    SELECT customer_id, billing_month, any_value(round(monthly_fee, 2) + round(overage, 2)) AS expected_amount,
        count(bill_id) AS invoices,
        sum(coalesce(base_charge, 0) + coalesce(overage_charge, 0))::DECIMAL(20,4) AS billed_amount
    FROM rated FULL JOIN bills USING (customer_id, billing_month)
    WHERE customer_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN expected_amount IS NULL THEN 'unexpected' WHEN invoices = 0 THEN 'unbilled'
    WHEN invoices > 1 THEN 'billed_twice' WHEN expected_amount != billed_amount THEN 'amount_differs' END AS finding
FROM compared WHERE finding IS NOT NULL"""

RECEIVABLES_AGING = f"""{MODELS},
unpaid AS (
    SELECT customer_id, billing_month, total_amount, DATE '2024-01-31' - billing_month AS days FROM bills
    WHERE payment_status IN ('Pending', 'Overdue') AND customer_id IS NOT NULL AND days IS NOT NULL
        AND total_amount IS NOT NULL)
SELECT customer_id, is_churned = 1 AS is_churned, count(*) AS unpaid_invoices, min(billing_month) AS oldest_month,
    sum(if(days <= 30, total_amount, 0)) AS due_0_30,
    sum(if(days > 30 AND days <= 60, total_amount, 0)) AS due_31_60,
    sum(if(days > 60 AND days <= 90, total_amount, 0)) AS due_61_90,
    sum(if(days > 90, total_amount, 0)) AS due_over_90, sum(total_amount) AS total_due
FROM unpaid LEFT JOIN people USING (customer_id) GROUP BY ALL"""

BEST_FIT_PLAN = f"""{MODELS},
costs AS (
    SELECT customer_id, plan_id, count(*) AS months,
        sum(monthly_fee + 10 * greatest(coalesce(data_used_gb, 0) - coalesce(nullif(data_limit_gb, 0), 999), 0))
            AS cost
    FROM used JOIN plans ON monthly_fee IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM costs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cost, plan_id) = 1)
SELECT best.customer_id, best.months, e.plan_id AS current_plan_id, present.cost AS current_cost,
    best.plan_id AS best_plan_id, best.cost AS best_cost, present.cost - best.cost AS saving
FROM best JOIN people c USING (customer_id) JOIN enriched e USING (customer_id)
LEFT JOIN costs present ON present.customer_id = e.customer_id AND present.plan_id = e.plan_id
WHERE c.is_churned = 0"""
