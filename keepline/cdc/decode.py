"""Decode raw CDC records into typed changes. Decoding requires no shuffle and supports batch and streaming.

A record's value is an envelope `{before, after, op, ts_ms}`, a flat row with `__deleted`, or null for a
tombstone. Its row image is the flat row, or `before` for a delete and `after` otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from keepline.functions import wire
from keepline.functions.sql import case, literal, literals
from keepline.operators.sizing import is_broadcastable
from keepline.schemas import LANDING_TABLES, Field, FieldKind, Table

# Snapshot read, create, update and delete.
OPERATIONS = ("r", "c", "u", "d")

# These columns uniquely identify a record and, in this order, form the sort key for changes to the same row.
POSITION = ["log_offset", "log_partition", "topic"]

# Merged tables store the position of each row's latest change so that an older change cannot overwrite it.
POSITION_COLUMNS = ["_cdc_offset", "_cdc_partition", "_cdc_topic"]

_DECODED_COLUMNS = (
    "row_key",
    "is_valid",
    "reason",
    "is_envelope",
    "op",
    "ts_ms",
    "image",
    "before",
    "row",
    "unknown",
)
_SOURCE_TIME_FIELD = Field("ts_ms", FieldKind.MILLIS)
_DEAD_LETTER_REASON = case(
    [
        ("table_name IS NULL OR record_value IS NULL", "NULL"),
        ("row_key IS NULL", "'bad_key'"),
        ("payload IS NULL", "'bad_json'"),
        (f"op IS NULL OR op NOT IN ({literals(OPERATIONS)})", "'bad_op'"),
        ("image IS NULL", "'no_image'"),
        ("sent_time.text IS NOT NULL AND ts_ms IS NULL", "'bad_field'"),
        ("exists(map_values(row), text -> text IS NULL)", "'bad_field'"),
    ]
)


def _case_by_table(tables: Sequence[Table], build_expr: Callable[[Table], str]) -> str:
    """Build a CASE expression on `table_name` with one branch per table."""
    return case(
        (f"table_name = {literal(table.name)}", build_expr(table)) for table in tables
    )


def _topic_matches_table(table: Table) -> str:
    return f"(topic = {literal(table.name)} OR endswith(topic, {literal('.' + table.name)}))"


def filter_by_topic(
    log: DataFrame, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Keep records whose topic ends in one of the table names. The filter is pushed down to the scan."""
    return log.filter(" OR ".join(map(_topic_matches_table, tables)))


def decode(log: DataFrame, tables: Sequence[Table] = LANDING_TABLES) -> DataFrame:
    """Parse and validate the records of all tables in a single pass, adding these columns to the log:

    - `table_name`, null for other topics, and `row_key`, the primary key as a string;
    - `is_valid` and the dead-letter `reason`; tombstones and other topics are neither valid nor dead letters;
    - `is_envelope`, `op` and `ts_ms`;
    - `image`, the row image's raw fields, and `before`, the envelope's before image;
    - `row`, the image's non-null landing columns as strings that can be cast to their landing types;
    - `unknown`, the image's remaining fields with their JSON `type` and `text`.

    As a side effect, allows duplicate keys in variants for the rest of the session.
    """
    log.sparkSession.conf.set(wire.ALLOW_DUPLICATE_KEYS, "true")
    log = log.drop(*_DECODED_COLUMNS)
    decoded = _repartition_for_parsing(log) if len(tables) > 1 else log
    for projection in (
        *_build_unwrap_projections(tables),
        *_build_validation_projections(tables),
    ):
        decoded = decoded.selectExpr("*", *projection)

    # Predicate pushdown inlines projected expressions into filters, which would re-parse the JSON for every
    # reference to a decoded column. The generator blocks that pushdown.
    return decoded.selectExpr(
        *log.columns,
        "table_name",
        f"inline(array(struct({', '.join(_DECODED_COLUMNS)})))",
    )


def _repartition_for_parsing(log: DataFrame) -> DataFrame:
    """Repartition small batch inputs, since compressed JSON too small to split can still take seconds to parse."""
    if log.isStreaming or not is_broadcastable(log):
        return log
    return log.repartition(log.sparkSession.sparkContext.defaultParallelism, *POSITION)


def _build_unwrap_projections(tables: Sequence[Table]) -> list[list[str]]:
    """Build projections that extract the table, key, operation, timestamp and row image. Apply them in order."""
    key_name = _case_by_table(tables, lambda table: literal(table.key))
    key = f"{wire.payload_members('parsed_key', 'record_key')}[{key_name}]"
    is_envelope = "payload.op IS NOT NULL"
    flat_op = f"IF({wire.json_string('payload.__deleted')} = 'true', 'd', 'u')"
    envelope_image = wire.variant_to_map("IF(op = 'd', payload.before, payload.after)")
    return [
        [
            f"{case((_topic_matches_table(table), literal(table.name)) for table in tables)} AS table_name",
            f"{wire.parse_record('record_key')} AS parsed_key",
            f"{wire.parse_record('record_value')} AS parsed_value",
        ],
        [
            f"{key} AS key_value",
            f"{wire.payload_members('parsed_value', 'record_value')} AS payload",
        ],
        [
            f"{is_envelope} AS is_envelope",
            f"IF({is_envelope}, {wire.json_string('payload.op')}, {flat_op}) AS op",
            f"{wire.variant_to_cell('key_value')} AS sent_key",
            f"IF({is_envelope}, {wire.variant_to_cell('payload.ts_ms')}, NULL) AS sent_time",
        ],
        [
            f"IF(is_envelope, {envelope_image}, payload) AS image",
            "IF(is_envelope, payload.before, NULL) AS before",
        ],
    ]


def _build_validation_projections(tables: Sequence[Table]) -> list[list[str]]:
    """Build projections that convert the key, timestamp and image values and report the first validation error."""
    return [
        [f"{_extract_cells('image', tables)} AS cells"],
        [
            f"{_case_by_table(tables, lambda table: wire.landing_text('sent_key', table.fields[0]))} AS row_key",
            f"CAST({wire.landing_text('sent_time', _SOURCE_TIME_FIELD)} AS bigint) AS ts_ms",
            f"{_convert_cells('cells', tables)} AS row",
            "map_filter(cells, (name, cell) -> cell.conversion IS NULL AND name != '__deleted') AS unknown",
        ],
        [f"{_DEAD_LETTER_REASON} AS reason"],
        [
            "table_name IS NOT NULL AND record_value IS NOT NULL AND reason IS NULL AS is_valid"
        ],
    ]


def _distinct_conversions(tables: Sequence[Table]) -> list[str]:
    """Return the distinct `cell` conversion expressions. Columns share them by index to keep the query plan small."""
    return list(
        dict.fromkeys(
            wire.landing_text("cell", field)
            for table in tables
            for field in table.fields
        )
    )


def _extract_cells(image: str, tables: Sequence[Table]) -> str:
    """Build an expression mapping image fields to cells, tagging landing columns with their `conversion` index."""
    conversions = _distinct_conversions(tables)

    def build_conversion_map(table: Table) -> str:
        entries = (
            f"{literal(f.name)}, {conversions.index(wire.landing_text('cell', f))}"
            for f in table.fields
        )
        return f"map({', '.join(entries)})"

    cell_expr = wire.variant_to_cell(
        "value", f"({_case_by_table(tables, build_conversion_map)})[name] AS conversion"
    )
    return f"transform_values({image}, (name, value) -> {cell_expr})"


def _convert_cells(cells: str, tables: Sequence[Table]) -> str:
    non_null_cells = f"map_filter({cells}, (name, cell) -> cell.conversion IS NOT NULL AND cell.text IS NOT NULL)"
    converted = case(
        (f"cell.conversion = {index}", expr)
        for index, expr in enumerate(_distinct_conversions(tables))
    )
    return f"transform_values({non_null_cells}, (name, cell) -> {converted})"


def before_image(tables: Sequence[Table] = LANDING_TABLES) -> str:
    """Return an expression for a decoded envelope's `before` in the format of `row`, or null if not an object."""
    return _convert_cells(_extract_cells(wire.variant_to_map("before"), tables), tables)


def decode_valid_changes(
    log: DataFrame, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Return the valid decoded records for the given tables. Duplicate deliveries are not removed."""
    return decode(filter_by_topic(log, tables), tables).filter("is_valid")


def deduplicate_records(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select the log position and `columns`, then deduplicate. Projecting first avoids shuffling the raw JSON."""
    return decoded.selectExpr(
        "topic", "log_partition", "log_offset", *columns
    ).distinct()


def image_columns(table: Table) -> list[str]:
    """Return expressions casting a valid change to its landing types. The primary key comes from the record key."""
    key_field, *value_fields = table.fields
    return [
        f"CAST(row_key AS {key_field.landing_type}) AS {key_field.name}",
        *(
            f"CAST(row[{literal(field.name)}] AS {field.landing_type}) AS {field.name}"
            for field in value_fields
        ),
    ]


def to_landing_rows(
    changes: DataFrame, table: Table, loaded_at: datetime | None, *extra_cols: str
) -> DataFrame:
    """Convert one table's valid changes to landing rows with audit and position columns, plus `extra_cols`."""
    return changes.selectExpr(
        *image_columns(table),
        "op AS _cdc_op",
        "ts_ms AS _cdc_ts",
        f"CAST({literal(loaded_at)} AS timestamp_ltz) AS _loaded_at",
        *(f"{column} AS {alias}" for column, alias in zip(POSITION, POSITION_COLUMNS)),
        *extra_cols,
    )


def decode_table_changes(
    log: DataFrame, table: Table, loaded_at: datetime | None = None, *extra_cols: str
) -> DataFrame:
    """Decode one table's changes from the log into landing rows."""
    return to_landing_rows(
        decode_valid_changes(log, [table]), table, loaded_at, *extra_cols
    )
