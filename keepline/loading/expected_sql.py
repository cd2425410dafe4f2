"""What the validation queries must return, as plain DuckDB SQL over the tables. The tests compare both."""

from __future__ import annotations

from collections.abc import Iterator

from keepline.plans.expected_sql import MODELS
from keepline.schemas import CHILD_TABLES, LANDING_TABLES, Table

_FOREIGN_KEYS = [(table, "customer_id", "customers") for table in CHILD_TABLES]
_FOREIGN_KEYS.append((CHILD_TABLES[0], "plan_id", "subscription_plans"))

ORPHAN_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, child.{table.key} AS row_id, '{column}' AS column_name,
        child.{column}::VARCHAR AS parent_key, if(parent.{column} IS NULL, 'missing', 'deleted') AS reason
    FROM {table.name} child LEFT JOIN {parent} parent ON parent.{column} = child.{column}
    WHERE child._cdc_op IS DISTINCT FROM 'd' AND child.{column} IS NOT NULL
        AND (parent.{column} IS NULL OR parent._cdc_op = 'd')"""
    for table, column, parent in _FOREIGN_KEYS
)


def _violation_aggregates(table: Table) -> Iterator[tuple[str, str, str]]:
    """Each column and rule of a table with the aggregate that counts its violations."""
    yield table.key, "unique", f"count({table.key}) - count(DISTINCT {table.key})"
    if table.name == "customers":
        yield "email", "unique", "count(email) - count(DISTINCT strip_accents(lower(email)))"
    if table.name == "usage_records":
        filled = "FILTER (customer_id IS NOT NULL AND billing_month IS NOT NULL)"
        repeats = (
            f"count(*) {filled} - count(DISTINCT (customer_id, billing_month)) {filled}"
        )
        yield "customer_id,billing_month", "unique", repeats
    for field in table.fields:
        name = field.name
        if field.required:
            yield name, "not_null", f"count(*) - count({name})"
        if field.values:
            yield name, "enum", f"count(*) FILTER ({name} NOT IN {field.values})"
        if field.length:
            yield name, "length", f"count(*) FILTER (length({name}) > {field.length})"
        if field.source_digits:
            precision, scale = field.source_digits
            inexact = f"abs({name}) >= {10 ** (precision - scale)} OR round({name}, {scale}) != {name}"
            yield name, "precision", f"count(*) FILTER ({inexact})"


_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}', '{column}', '{rule}', {count} FROM {table.name} WHERE _cdc_op IS DISTINCT FROM 'd'"
    for table in LANDING_TABLES
    for column, rule, count in _violation_aggregates(table)
)

VALIDATE_CONSTRAINTS = f"""
SELECT * FROM (
    SELECT table_name, column_name, 'foreign_key' AS rule, count(*) AS violations FROM ({ORPHAN_ROWS}) GROUP BY ALL
    UNION ALL {_RULE_COUNTS})
WHERE violations > 0"""

ASSIGN_CUSTOMER_IDS = """
WITH numbers AS (
    SELECT TRY_CAST(customer_id[5:] AS BIGINT) AS number
    FROM (SELECT customer_id FROM customers UNION ALL SELECT customer_id FROM import_rows)
    WHERE regexp_full_match(customer_id, 'CUST[0-9]{1,16}'))
SELECT *, printf('CUST%06d', customer_number) AS customer_id
FROM (
    SELECT line_no,
        row_number() OVER (ORDER BY line_no) + (SELECT coalesce(max(number), 0) FROM numbers) AS customer_number
    FROM import_rows WHERE target_table = 'customers' AND customer_id IS NULL)"""

CONTRADICTORY_ROWS = f"""{MODELS},
holders AS (
    SELECT *, (SELECT count(*) FROM periods s WHERE s.customer_id = c.customer_id AND is_active = 1) AS held
    FROM people c),
checked AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, unnest([
        if(is_churned = 1 AND churn_date IS NULL, 'churned_without_date', NULL),
        if(is_churned = 0 AND churn_date IS NOT NULL, 'retained_with_churn_date', NULL),
        if(churn_date < signup_date, 'churn_before_signup', NULL),
        if(is_churned = 1 AND held > 0, 'churned_but_subscribed', NULL),
        if(is_churned = 0 AND held = 0, 'retained_without_subscription', NULL),
        if(held > 1, 'several_active_subscriptions', NULL)]) AS finding
    FROM holders
    UNION ALL
    SELECT 'customer_subscriptions', subscription_id::VARCHAR, unnest([
        if(end_date < start_date, 'ends_before_start', NULL),
        if(is_active = 1 AND end_date IS NOT NULL, 'active_with_end_date', NULL),
        if(is_active = 0 AND end_date IS NULL, 'inactive_without_end_date', NULL)])
    FROM periods
    UNION ALL
    SELECT 'usage_records', usage_id::VARCHAR, unnest([
        if(day(billing_month) > 1, 'mid_month_date', NULL),
        if(data_used_gb < 0 OR call_minutes_used < 0 OR sms_sent < 0 OR intl_calls_min < 0 OR roaming_days < 0,
            'negative_usage', NULL),
        if(roaming_days > day(last_day(billing_month)), 'more_roaming_than_days', NULL)])
    FROM usage_rows
    UNION ALL
    SELECT 'billing_records', bill_id::VARCHAR, unnest([
        if(day(billing_month) > 1, 'mid_month_date', NULL),
        if(abs(base_charge + coalesce(overage_charge, 0) - coalesce(discount_amount, 0) - total_amount) > 0.01,
            'total_does_not_add_up', NULL),
        if(payment_status = 'Paid' AND payment_date IS NULL, 'paid_without_date', NULL),
        if(payment_status IN ('Pending', 'Overdue') AND payment_date IS NOT NULL, 'unpaid_with_date', NULL)])
    FROM bills
    UNION ALL
    SELECT 'support_tickets', ticket_id::VARCHAR, unnest([
        if(satisfaction_score < 1 OR satisfaction_score > 5, 'score_out_of_range', NULL),
        if(resolution_days < 0, 'resolved_before_opened', NULL),
        if(status IN ('Open', 'In Progress') AND resolution_days IS NOT NULL, 'open_but_resolved', NULL)])
    FROM tickets)
SELECT * FROM checked WHERE finding IS NOT NULL"""
