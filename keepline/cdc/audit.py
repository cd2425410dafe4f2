"""Change log audits: record counts, schema history, column changes, stale rows and replication lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.cdc.decode import (
    POSITION,
    decode,
    deduplicate_records,
    filter_by_topic,
    decode_valid_changes,
)
from keepline.functions import wire
from keepline.functions.dates import utc_date
from keepline.functions.sql import exprs
from keepline.operators.joins import lookup_join
from keepline.sources.scratch import materialize

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
LAG_ACCURACY = 2000

_OPERATION_COUNTS = {
    "r": "snapshot_reads",
    "c": "creates",
    "u": "updates",
    "d": "deletes",
}


def summarize_topics(log: DataFrame) -> DataFrame:
    """Count deliveries, distinct records, tombstones, dead letters and each operation type per topic."""
    records = (
        decode(log)
        .selectExpr(
            *POSITION,
            "table_name",
            "table_name IS NOT NULL AND record_value IS NULL AS is_tombstone",
            "reason IS NOT NULL AS is_bad",
            "IF(is_valid, op, NULL) AS op",
        )
        .groupBy(*POSITION, "table_name", "is_tombstone", "is_bad", "op")
        .count()
    )
    agg_exprs = exprs(
        "sum(count) AS deliveries",
        "count(*) AS records",
        "count_if(is_tombstone) AS tombstones",
        "count_if(is_bad) AS dead_letters",
        *(f"count_if(op = '{op}') AS {name}" for op, name in _OPERATION_COUNTS.items()),
    )
    return records.groupBy("topic", "table_name").agg(*agg_exprs)


def build_schema_history(log: DataFrame) -> DataFrame:
    """Return the first and last offset of each column and wire type, per table and partition.

    Records are grouped by schema JSON first, so the schema is parsed once per group rather than per record.
    """
    schema_expr = "get_json_object(record_value, '$.schema') AS schema_json"
    offset_ranges = (
        deduplicate_records(
            decode_valid_changes(log), "table_name", "is_envelope", schema_expr
        )
        .groupBy("table_name", "log_partition", "is_envelope", "schema_json")
        .agg(
            *exprs(
                "min(log_offset) AS first_offset",
                "max(log_offset) AS last_offset",
                "count(*) AS records",
            )
        )
    )
    field_to_struct = (
        "entry -> struct(entry.field AS column_name, entry.type AS wire_type)"
    )
    columns = f"array_distinct(transform({wire.parse_schema_fields('schema_json', 'is_envelope')}, {field_to_struct}))"
    agg_exprs = exprs(
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "sum(records) AS records",
    )
    exploded = offset_ranges.selectExpr("*", f"inline({columns})")
    return exploded.groupBy(
        "table_name", "log_partition", "column_name", "wire_type"
    ).agg(*agg_exprs)


def count_column_changes(log: DataFrame) -> DataFrame:
    """Count value changes, affected rows and transitions to and from null, per table and column.

    Raw values are compared: strings exactly and numbers by value. A missing field is treated as null.
    """

    def is_null(value: str) -> str:
        return f"({value} IS NULL OR is_variant_null({value}))"

    # Equal numbers serialize to the same JSON, unless one was written in scientific notation.
    is_same_number = (
        "'DOUBLE' IN (schema_of_variant(old), schema_of_variant(new))"
        f" AND {wire.is_number_type('schema_of_variant(old)')} AND {wire.is_number_type('schema_of_variant(new)')}"
        " AND try_cast(old AS double) = try_cast(new AS double)"
    )
    is_unchanged = f"coalesce(to_json(old), 'null') = coalesce(to_json(new), 'null') OR {is_same_number}"
    diff_expr = f"IF({is_unchanged}, NULL, struct({is_null('new')} AS cleared, {is_null('old')} AS filled))"
    diff_map = f"map_zip_with({wire.variant_to_map('before')}, image, (name, old, new) -> {diff_expr})"
    column_changes = (
        decode_valid_changes(log)
        .filter("is_envelope AND op = 'u'")
        .selectExpr(
            "*",
            f"explode(map_filter({diff_map}, (name, change) -> change IS NOT NULL)) AS (column_name, change)",
        )
    )
    agg_exprs = exprs(
        "count(*) AS changes",
        "count(DISTINCT row_key) AS rows_changed",
        "count_if(cleared) AS set_to_null",
        "count_if(filled) AS set_from_null",
    )
    deduped = deduplicate_records(
        column_changes, "table_name", "row_key", "column_name", "change.*"
    )
    return deduped.groupBy("table_name", "column_name").agg(*agg_exprs)


def find_stale_rows(log: DataFrame) -> DataFrame:
    """Find rows that are stale because their latest change records were dead-lettered."""
    key_cols = ["table_name", "row_key"]
    records = materialize(
        decode(filter_by_topic(log).filter("record_value IS NOT NULL"))
        .filter("row_key IS NOT NULL")
        .selectExpr(
            *key_cols,
            f"struct({', '.join(POSITION)}) AS position",
            "logged_at",
            "is_valid",
        )
    )
    last_valid = (
        records.filter("is_valid")
        .groupBy(*key_cols)
        .agg(expr("max(position) AS last_good"))
    )
    dead_letters = lookup_join(
        records.filter("NOT is_valid").distinct(), last_valid, key_cols, "position"
    )
    agg_exprs = exprs(
        "count(*) AS lost_changes",
        "max(last_good.log_offset) AS last_good_offset",
        "min(logged_at) AS stale_since",
    )
    return (
        dead_letters.filter("last_good IS NULL OR position > last_good")
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def compute_replication_lag(log: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of source-to-log lag, per table and UTC day."""
    lags = deduplicate_records(
        decode_valid_changes(log).filter("ts_ms IS NOT NULL"),
        "table_name",
        f"{utc_date('logged_at')} AS log_date",
        "unix_millis(logged_at) - ts_ms AS lag_ms",
    )
    agg_exprs = exprs(
        "count(*) AS changes",
        "max(lag_ms) AS max_lag_ms",
        f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {LAG_ACCURACY}) AS points",
    )
    return (
        lags.groupBy("table_name", "log_date")
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS p50_ms",
            "points[1] AS p95_ms",
            "points[2] AS p99_ms",
        )
    )
