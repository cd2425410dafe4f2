"""What the change-log queries must return, as plain DuckDB SQL over the tables. The tests compare both."""

from __future__ import annotations

from collections.abc import Callable

from keepline.plans.expected_sql import day
from keepline.schemas import (
    CUSTOMERS,
    INVOICES,
    LANDING_TABLES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    Table,
)

_DECLARED = ", ".join(
    f"('{table.name}', '{field.name}', '{field.kind.value}', {field.name == table.key})"
    for table in LANDING_TABLES
    for field in table.fields
)

# `records` has every distinct record with its fate, and `cells` every checked value with its landing text.
RECORDS = rf"""
WITH declared(table_name, member, kind, is_key) AS (VALUES {_DECLARED}),
parsed AS (
    SELECT log.*, (log_offset, log_partition, topic) AS position, table_name,
        CASE WHEN json_valid(record_key) THEN record_key -> 'payload' -> member END AS sent_key,
        CASE WHEN json_valid(record_value) THEN record_value -> 'payload' END AS payload
    FROM (SELECT *, count(*) AS deliveries FROM change_log GROUP BY ALL) log
    LEFT JOIN declared ON is_key AND table_name = string_split(topic, '.')[-1]),
shaped AS MATERIALIZED (
    SELECT *, json_exists(payload, 'op') AS is_envelope,
        if(is_envelope, payload ->> 'op', if((payload -> '__deleted')::VARCHAR = '"true"', 'd', 'u')) AS op,
        if(is_envelope, payload -> if(op = 'd', 'before', 'after'), payload) AS image
    FROM parsed),
sent AS (
    SELECT position, member, kind, image -> member AS value FROM shaped JOIN declared USING (table_name)
    UNION ALL SELECT position, 'before.' || member, kind, payload -> 'before' -> member
        FROM shaped JOIN declared USING (table_name) WHERE is_envelope
    UNION ALL SELECT position, '_key', kind, sent_key FROM shaped JOIN declared USING (table_name) WHERE is_key
    UNION ALL SELECT position, '_time', 'millis', payload -> 'ts_ms' FROM shaped WHERE is_envelope),
forms AS (
    SELECT *, json_type(value) AS form, value ->> '$' AS text,
        CASE WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN TRY_CAST(text AS BIGINT) END AS whole,
        CASE WHEN kind = 'decimal' AND form = 'VARCHAR' AND regexp_full_match(text, '[A-Za-z0-9+/]+={{0,2}}')
            THEN TRY(hex(from_base64(text))) END AS digits,
        CASE WHEN digits < '8' THEN TRY_CAST('0x0' || ltrim(digits, '0') AS BIGINT)
            ELSE -1 - TRY_CAST('0x0' || translate(ltrim(digits, 'F'), '0123456789ABCDEF', 'FEDCBA9876543210')
                AS BIGINT) END AS unscaled,
        CASE WHEN form IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text END AS number
    FROM sent WHERE json_type(value) != 'NULL'),
cells AS (
    SELECT position, member, CASE
        WHEN kind = 'text' THEN if(form = 'VARCHAR', text, NULL)
        WHEN kind = 'id' THEN whole::VARCHAR
        WHEN kind = 'int' THEN TRY_CAST(whole AS INTEGER)::VARCHAR
        WHEN kind = 'flag' THEN TRY_CAST(whole AS SMALLINT)::VARCHAR
        WHEN kind = 'days' THEN if(whole BETWEEN -354285 AND 2932896, text, NULL)
        WHEN kind = 'millis' AND whole BETWEEN -30610224000000 AND 253402300799999 THEN text
        WHEN kind = 'millis' THEN if(regexp_full_match(text, '[1-9]\d{{3}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z'),
            epoch_ms(TRY_CAST(text AS TIMESTAMP))::VARCHAR, NULL)
        WHEN member LIKE '%signal_strength'
            THEN TRY_CAST(coalesce(number, (unscaled * 0.1)::VARCHAR) AS DECIMAL(6,2))::VARCHAR
        ELSE TRY_CAST(coalesce(number, (unscaled * 0.01)::VARCHAR) AS DECIMAL(10,4))::VARCHAR END AS landed
    FROM forms),
landed AS (
    SELECT position, map(list(member), list(landed)) AS row,
        bool_or(landed IS NULL AND member NOT LIKE 'before.%') AS has_bad_field
    FROM cells GROUP BY position),
records AS MATERIALIZED (
    SELECT *, row['_key'] AS row_key, row['_time']::BIGINT AS ts_ms, CASE
        WHEN table_name IS NULL THEN 'other_topic' WHEN record_value IS NULL THEN 'tombstone'
        WHEN row['_key'] IS NULL THEN 'bad_key'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (op IN ('r', 'c', 'u', 'd')) IS NOT TRUE THEN 'bad_op'
        WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_image'
        WHEN has_bad_field THEN 'bad_field' ELSE 'valid' END AS fate
    FROM shaped LEFT JOIN landed USING (position)),
changes AS (SELECT * FROM records WHERE fate = 'valid')"""


def _image(table: Table) -> str:
    key, *others = table.fields
    values = [
        f"row['{field.name}']::{field.landing_type} AS {field.name}" for field in others
    ]
    return ", ".join([f"row_key::{key.landing_type} AS {key.name}", *values])


def merged(table: Table, condition: str = "true") -> str:
    """A subquery over `RECORDS`: the table after its changes, with the `log_offset` of each row's last."""
    return f"""(
    WITH winners AS (
        SELECT {_image(table)}, op AS _cdc_op, ts_ms AS _cdc_ts, log_offset
        FROM changes WHERE table_name = '{table.name}' AND {condition}
        QUALIFY position = max(position) OVER (PARTITION BY row_key))
    SELECT * REPLACE (_loaded_at AT TIME ZONE 'UTC' AS _loaded_at)
    FROM {table.name} ANTI JOIN winners USING ({table.key})
    UNION ALL BY NAME
    SELECT w.*, if(s.{table.key} IS NULL, TIMESTAMP '2024-02-04', s._loaded_at AT TIME ZONE 'UTC') AS _loaded_at
    FROM winners w LEFT JOIN {table.name} s ON s.{table.key} = w.{table.key})"""


CDC_UPSERT_CUSTOMERS = (
    f"{RECORDS} SELECT * EXCLUDE (log_offset) FROM {merged(CUSTOMERS)}"
)
RELATIONAL_SINK = f"{RECORDS} SELECT * EXCLUDE (log_offset) FROM {merged(TICKETS)}"

_MERGED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS row_key,
        {"customer_id" if "customer_id" in table.columns else "NULL"} AS customer_id,
        created_at, _cdc_op, _cdc_ts, _loaded_at FROM {merged(table)}"""
    for table in LANDING_TABLES
)

CDC_SINK_REPLAY = f"{RECORDS} {_MERGED_ROWS}"

CDC_SCHEMA_EVOLVE = f"""{RECORDS},
added AS (
    SELECT DISTINCT table_name, member AS column_name
    FROM (SELECT table_name, unnest(json_keys(image)) AS member FROM changes)
    ANTI JOIN declared USING (table_name, member)
    WHERE member NOT IN ('__deleted', '_cdc_op', '_cdc_ts', '_loaded_at')),
last_images AS (SELECT table_name, row_key, arg_max(image, position) AS image FROM changes GROUP BY ALL)
SELECT table_name, row_key, column_name, image ->> ('$."' || column_name || '"') AS column_value
FROM ({_MERGED_ROWS}) JOIN added USING (table_name) LEFT JOIN last_images USING (table_name, row_key)"""

CDC_BOOTSTRAP_INVOICES = f"""{RECORDS}
SELECT bill_id, customer_id, {day("billing_month")} AS billing_month, base_charge, overage_charge,
    discount_amount, total_amount, payment_status, {day("payment_date")} AS payment_date,
    if(log_offset IS NULL, 'snapshot', 'log') AS origin, coalesce(log_offset, -1) AS log_offset
FROM {merged(INVOICES)} WHERE _cdc_op IS DISTINCT FROM 'd'"""

CDC_TICKETS_AS_OF = f"""{RECORDS}
SELECT ticket_id, customer_id, {day("ticket_date")} AS ticket_date, category, priority, status,
    resolution_days, satisfaction_score, log_offset
FROM {merged(TICKETS, "logged_at <= TIMESTAMPTZ '2024-01-31 12:00:00+00'")} WHERE _cdc_op IS DISTINCT FROM 'd'"""

CDC_DECODE_READINGS = f"""{RECORDS}
SELECT * REPLACE ({day("event_date")} AS event_date, epoch_ms(created_at) AS created_at)
FROM (SELECT topic, log_partition, log_offset, op, ts_ms, {_image(READINGS)}
    FROM changes WHERE table_name = 'network_quality')"""

CDC_SUBSCRIPTION_HISTORY = f"""{RECORDS},
entries AS (
    SELECT {_image(SUBSCRIPTIONS)}, op, position, logged_at AT TIME ZONE 'UTC' AS valid_from
    FROM changes WHERE table_name = 'customer_subscriptions'
    UNION ALL BY NAME SELECT *, 'r' AS op FROM customer_subscriptions WHERE _cdc_op IS DISTINCT FROM 'd')
SELECT subscription_id, (count(*) FILTER (op != 'd') OVER w)::INTEGER AS version_no, customer_id, plan_id,
    is_active, auto_renew, {day("end_date")} AS end_date, valid_from, lead(valid_from) OVER w AS valid_to,
    lead(op) OVER w IS NULL AS is_current
FROM entries WINDOW w AS (PARTITION BY subscription_id ORDER BY position NULLS FIRST) QUALIFY op != 'd'"""

CDC_DEAD_LETTERS = f"""{RECORDS}
SELECT topic, log_partition, log_offset, fate AS reason, record_key, record_value
FROM records WHERE fate NOT IN ('valid', 'tombstone', 'other_topic')"""

CDC_TOPIC_SUMMARY = f"""{RECORDS}
SELECT topic, table_name, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
    count(*) FILTER (fate = 'tombstone') AS tombstones,
    count(*) FILTER (fate NOT IN ('valid', 'tombstone', 'other_topic')) AS dead_letters,
    count(*) FILTER (fate = 'valid' AND op = 'r') AS snapshot_reads,
    count(*) FILTER (fate = 'valid' AND op = 'c') AS creates,
    count(*) FILTER (fate = 'valid' AND op = 'u') AS updates,
    count(*) FILTER (fate = 'valid' AND op = 'd') AS deletes
FROM records GROUP BY ALL"""

CDC_SCHEMA_HISTORY = f"""{RECORDS},
listed AS (
    SELECT table_name, log_partition, log_offset, position, unnest(if(is_envelope,
        json_extract(list_filter(entries, lambda e: (e ->> 'field') = 'after')[1], '$.fields[*]'),
        list_filter(entries, lambda e: (e ->> 'field') != '__deleted'))) AS entry
    FROM (SELECT *, TRY(json_extract(record_value, '$.schema.fields[*]')) AS entries FROM changes))
SELECT table_name, log_partition, entry ->> 'field' AS column_name, entry ->> 'type' AS wire_type,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(DISTINCT position) AS records
FROM listed WHERE json_type(entry, 'field') = 'VARCHAR' AND json_type(entry, 'type') = 'VARCHAR' GROUP BY ALL"""

CDC_COLUMN_CHANGES = f"""{RECORDS},
members AS (
    SELECT *, unnest(list_distinct(json_keys(payload -> 'before') || json_keys(image))) AS column_name
    FROM changes WHERE is_envelope AND op = 'u' AND json_type(payload, 'before') = 'OBJECT'),
pairs AS (
    SELECT table_name, row_key, column_name,
        coalesce((payload -> ('$.before."' || column_name || '"'))::VARCHAR, 'null') AS old_text,
        coalesce((image -> ('$."' || column_name || '"'))::VARCHAR, 'null') AS new_text
    FROM members)
SELECT table_name, column_name, count(*) AS changes, count(DISTINCT row_key) AS rows_changed,
    count(*) FILTER (new_text = 'null') AS set_to_null, count(*) FILTER (old_text = 'null') AS set_from_null
FROM pairs
WHERE coalesce(TRY_CAST(old_text AS DECIMAL(38,12)) != TRY_CAST(new_text AS DECIMAL(38,12)), old_text != new_text)
GROUP BY ALL"""

CDC_STALE_ROWS = f"""{RECORDS},
keyed AS (
    SELECT *, max(position) FILTER (fate = 'valid') OVER w AS last_good,
        max(log_offset) FILTER (fate = 'valid') OVER w AS last_good_offset
    FROM records WHERE row_key IS NOT NULL AND record_value IS NOT NULL
    WINDOW w AS (PARTITION BY table_name, row_key))
SELECT table_name, row_key, count(*) AS lost_changes, last_good_offset,
    min(logged_at AT TIME ZONE 'UTC') AS stale_since
FROM keyed WHERE last_good_offset IS NULL OR position > last_good GROUP BY ALL"""

CDC_LOG_COMPACTION = f"""{RECORDS}
SELECT log_offset, topic, log_partition, logged_at AT TIME ZONE 'UTC' AS logged_at, record_key, record_value
FROM changes QUALIFY position = max(position) OVER (PARTITION BY table_name, row_key)"""


def _live_values_sql(rows: Callable[[Table], str]) -> str:
    """A subquery: the live rows of all tables, each with its values as a map of texts."""
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS row_key,
            MAP {{{", ".join(f"'{name}': {name}::VARCHAR" for name in table.columns)}}} AS row
        FROM {rows(table)} WHERE _cdc_op IS DISTINCT FROM 'd'"""
        for table in LANDING_TABLES
    )


_STATES = f"""{RECORDS},
compared AS (SELECT table_name, list(member ORDER BY member) AS names FROM declared WHERE NOT is_key GROUP BY ALL),
held AS ({_live_values_sql(lambda table: table.name)})"""

CDC_REPLICA_DRIFT = f"""{_STATES}
SELECT table_name, row_key,
    CASE WHEN held.row IS NULL THEN 'missing' WHEN due.row IS NULL THEN 'surplus' ELSE 'different' END AS finding,
    CASE WHEN finding = 'different'
        THEN array_to_string([name FOR name IN names IF held.row[name] IS DISTINCT FROM due.row[name]], ',')
    END AS column_names
FROM held FULL JOIN ({_live_values_sql(merged)}) due USING (table_name, row_key) JOIN compared USING (table_name)
WHERE finding != 'different' OR column_names != ''"""

CDC_CONTINUITY_BREAKS = f"""{_STATES},
steps AS (
    SELECT *, lag(if(op = 'd', NULL, row)) OVER (PARTITION BY table_name, row_key ORDER BY position NULLS FIRST)
        AS previous
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM held)),
checked AS (
    SELECT *, CASE WHEN previous IS NOT NULL AND op IN ('u', 'd') AND json_type(payload, 'before') = 'OBJECT' THEN
        array_to_string([name FOR name IN names IF previous[name] IS DISTINCT FROM row['before.' || name]], ',')
    END AS differing
    FROM steps JOIN compared USING (table_name) WHERE is_envelope)
SELECT topic, log_partition, log_offset, table_name, row_key, op, CASE
    WHEN op = 'c' AND previous IS NOT NULL THEN 'already_exists'
    WHEN op IN ('u', 'd') AND previous IS NULL THEN 'unknown_row'
    WHEN differing != '' THEN 'before_differs' END AS finding, nullif(differing, '') AS column_names
FROM checked WHERE finding IS NOT NULL"""


def _cells_sql(table: Table, value: str) -> str:
    cells = (
        f"{{'name': '{name}', 'value': ({value.format(name)})::VARCHAR}}"
        for name in table.columns[1:]
    )
    return f"[{', '.join(cells)}]"


def _row_text_sql(cells: str) -> str:
    filled = f"list_sort(list_filter({cells}, lambda cell: cell.value IS NOT NULL))"
    return f"coalesce(array_to_string(list_transform({filled}, lambda cell: cell.name || '=' || cell.value), '|'), '')"


_REPLICA_ROWS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS row_key, {_cells_sql(table, "{}")} AS declared_cells,
        _cdc_op, _cdc_ts, _loaded_at FROM {merged(table)}"""
    for table in LANDING_TABLES
)

# `replica` has every merged row with its values, added ones included, as a list of names and texts.
_REPLICA = f"""{RECORDS},
last_images AS (SELECT table_name, row_key, arg_max(image, position) AS image FROM changes GROUP BY ALL),
additions AS (
    SELECT table_name, row_key, list({{'name': member, 'value': image ->> ('$."' || member || '"')}}) AS added_cells
    FROM (SELECT *, unnest(json_keys(image)) AS member FROM last_images) ANTI JOIN declared USING (table_name, member)
    WHERE member NOT IN ('__deleted', '_cdc_op', '_cdc_ts', '_loaded_at') GROUP BY ALL),
replica AS (
    SELECT *, list_concat(declared_cells, added_cells) AS held
    FROM ({_REPLICA_ROWS}) LEFT JOIN additions USING (table_name, row_key))"""

MERGED_ROWS_AS_TEXT = f"""{_REPLICA}
SELECT table_name, row_key, {_row_text_sql("held")} AS row_text, _cdc_op, _cdc_ts, _loaded_at FROM replica"""

_ADDED_IN_COPY = {
    CUSTOMERS: "[{'name': 'loyalty_tier', 'value': loyalty_tier}]",
    READINGS: "[{'name': 'latency_ms', 'value': latency_ms::VARCHAR}]",
}
_SOURCE_ROWS = " UNION ALL ".join(
    f"""(SELECT table_name, {table.key}::VARCHAR AS row_key,
        list_concat({_cells_sql(table, "{}")}, {_ADDED_IN_COPY.get(table, "[]")}) AS due
    FROM (SELECT *, unnest(payload) FROM source_copy) WHERE table_name = '{table.name}' AND {table.key} IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY {table.key}))"""
    for table in LANDING_TABLES
)
_COMPARED = "list_filter(held, lambda cell: list_contains(list_transform(due, lambda own: own.name), cell.name))"

CDC_REPLICA_RESYNC = f"""{_REPLICA}
SELECT table_name, row_key, action, {_row_text_sql("if(action IN ('inserted', 'updated'), due, held)")} AS row_text,
    CASE action WHEN 'kept' THEN _cdc_op WHEN 'deleted' THEN 'd' ELSE 'r' END AS _cdc_op,
    if(action = 'kept', _cdc_ts, 1707004800000) AS _cdc_ts,
    if(held IS NULL, TIMESTAMP '2024-02-04', _loaded_at) AS _loaded_at
FROM (
    SELECT *, CASE WHEN held IS NULL OR _cdc_op = 'd' THEN if(due IS NULL, 'kept', 'inserted')
        WHEN due IS NULL THEN 'deleted'
        WHEN {_row_text_sql("due")} = {_row_text_sql(_COMPARED)} THEN 'kept' ELSE 'updated' END AS action
    FROM replica FULL JOIN ({_SOURCE_ROWS}) USING (table_name, row_key))"""
