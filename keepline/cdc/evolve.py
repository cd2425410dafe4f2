"""Schema evolution for columns that appear in the change log but are not yet in the landing tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.cdc.decode import POSITION, POSITION_COLUMNS
from keepline.functions import wire
from keepline.functions.sql import case, literal, literals, quote
from keepline.operators.keyed import last_per_key
from keepline.schemas import AUDIT_COLUMNS, EVENT_COLUMNS, Table

# Table name -> added field name -> Spark type.
AddedColumns = dict[str, dict[str, str]]

ADDED_VALUES_SCHEMA = (
    "table_name string, row_key string, column_name string, column_value string"
)

# Map column that preserves added values as strings when they can't be stored in a typed column.
UNCASTABLE_VALUES = "_cdc_unfit"

# The longest column name that all common databases accept without truncation.
_MAX_COLUMN_NAME_LENGTH = 63

# Wire type -> Spark type, with numeric types ordered narrowest to widest. Other types default to string.
_NUMERIC_TYPES = {
    "int8": "smallint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
}
_NUMERIC_TYPES |= {"float": "double", "double": "double"}
_COLUMN_TYPES = _NUMERIC_TYPES | {"boolean": "boolean"}


def with_added_members(decoded_df: DataFrame) -> DataFrame:
    """Add `added`, a map of the row image's unknown fields, and `schema_json` for records that have any.

    Strings are kept unchanged; other values are serialized as compact JSON.
    """
    image_path = case(
        [("NOT is_envelope", "''"), ("op = 'd'", "'.before'")], "'.after'"
    )
    raw_value = f"from_json(get_json_object(record_value, '$.payload' || {image_path}), 'map<string, string>')[name]"
    # Variants reorder object keys and drop trailing zeros, so re-read those values from the raw record.
    value_expr = (
        f"IF(cell.type RLIKE '^(OBJECT|ARRAY|DECIMAL|DOUBLE)', {raw_value}, cell.text)"
    )
    unknown_fields = (
        f"map_filter(unknown, (name, cell) -> name NOT IN ({literals(AUDIT_COLUMNS)}))"
    )
    return decoded_df.selectExpr(
        "*",
        f"IF(is_valid, transform_values({unknown_fields}, (name, cell) -> {value_expr}), NULL) AS added",
    ).selectExpr(
        "*",
        "IF(cardinality(added) > 0, get_json_object(record_value, '$.schema'), NULL) AS schema_json",
    )


def find_added_columns(records_df: DataFrame) -> AddedColumns:
    """Infer the type of each added field from the record schemas, for every table with a valid change.

    The same few schemas repeat across records, so they are deduplicated before parsing. Only one row per
    column is collected to the driver, which the table schemas have to hold anyway.
    """
    field_schema = f"get(filter({wire.parse_schema_fields('schema_json', 'is_envelope')}, entry -> entry.field = member), 0)"
    column_type = case(
        [
            ("declared IS NULL", "NULL"),
            (
                "declared.type = 'bytes' AND declared.scale BETWEEN 0 AND 18",
                "'decimal(38,' || declared.scale || ')'",
            ),
            *(
                (f"declared.type = {literal(wire_type)}", literal(spark_type))
                for wire_type, spark_type in _COLUMN_TYPES.items()
            ),
        ],
        "'string'",
    )
    type_rows = (
        records_df.filter("reason IS NULL")
        .selectExpr(
            "table_name",
            "is_envelope",
            "schema_json",
            "explode_outer(map_keys(added)) AS member",
        )
        .distinct()
        .selectExpr("table_name", "member", f"{field_schema} AS declared")
        .groupBy("table_name", "member")
        .agg(expr(f"collect_set({column_type}) AS types"))
        .collect()
    )
    columns = defaultdict(dict)
    for table_name, field, types in sorted(type_rows, key=lambda row: row.member or ""):
        columns[table_name] |= {} if field is None else {field: _common_type(types)}
    return dict(columns)


def _common_type(types: list[str]) -> str:
    widening_order = list(_NUMERIC_TYPES.values())
    if types and all(column_type in widening_order for column_type in types):
        return max(types, key=widening_order.index)
    return types[0] if len(types) == 1 else "string"


def evolve_schema(
    df: DataFrame,
    added_types: Mapping[str, str],
    stored_types: Mapping[str, str],
    max_new_columns: int | None = None,
) -> DataFrame:
    """Expand the `added` map of landing rows into typed columns. Existing columns keep their stored type.

    For database targets, `max_new_columns` caps the number of new columns and enforces the name length limit.
    Values that get no column or fail the cast are preserved in `UNCASTABLE_VALUES`.
    """
    if not added_types:
        return df.drop("added")
    names = _resolve_column_names(list(added_types), list(stored_types))
    new_columns = [name for name in names.values() if name not in stored_types]
    allowed_columns = {
        *stored_types,
        *(
            new_columns
            if max_new_columns is None
            else [name for name in new_columns if len(name) <= _MAX_COLUMN_NAME_LENGTH][
                :max_new_columns
            ]
        ),
    }
    types = {
        field: stored_types.get(name, added_types[field])
        for field, name in names.items()
        if name in allowed_columns
    }
    fields_by_type = defaultdict(list)
    for field, column_type in types.items():
        fields_by_type[column_type].append(field)
    cast_checks = (
        f"member IN ({literals(fields)}) AND {_cast_to_column_type('text', dtype)} IS NOT NULL"
        for dtype, fields in fields_by_type.items()
    )
    uncastable_map = f"map_filter(added, (member, text) -> NOT ({' OR '.join(['text IS NULL', *cast_checks])}))"
    return df.selectExpr(
        "* EXCEPT (added)",
        *(
            f"{_cast_to_column_type(f'added[{literal(field)}]', dtype)} AS `{names[field]}`"
            for field, dtype in types.items()
        ),
        f"IF(cardinality({uncastable_map}) > 0, {uncastable_map}, NULL) AS {UNCASTABLE_VALUES}",
    )


def get_value_columns(df: DataFrame, key: str) -> list[str]:
    """Return the names of a merged table's non-key source columns, including added columns."""
    excluded_columns = {
        key,
        *AUDIT_COLUMNS,
        *POSITION_COLUMNS,
        *EVENT_COLUMNS,
        UNCASTABLE_VALUES,
    }
    return [name for name in df.columns if name not in excluded_columns]


def format_rows_as_text(merged_df: DataFrame, table: Table) -> DataFrame:
    """Serialize each row's non-null values to `row_text` as pipe-delimited `name=value` pairs sorted by name."""
    names = get_value_columns(merged_df, table.key)
    entry_exprs = (
        f"struct({literal(_unescape_column_name(name))} AS key, string({quote(name)}) AS value)"
        for name in names
    )
    entries = (
        f"filter(array({', '.join(entry_exprs)}), entry -> entry.value IS NOT NULL)"
    )
    if UNCASTABLE_VALUES in merged_df.columns:
        entries += f" || coalesce(map_entries({UNCASTABLE_VALUES}), array())"
    return merged_df.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"string({table.key}) AS row_key",
        f"array_join(transform(sort_array({entries}), entry -> entry.key || '=' || entry.value), '|') AS row_text",
        *AUDIT_COLUMNS,
    )


def get_added_values(
    merged_df: DataFrame, changes_df: DataFrame, table: Table, fields: Iterable[str]
) -> DataFrame:
    """Return each added field's string value from the latest change to every row of a merged table."""
    latest_df = last_per_key(
        changes_df.select("row_key", "added", *POSITION), ["row_key"], POSITION
    )
    return (
        merged_df.selectExpr(
            f"{literal(table.name)} AS table_name",
            f"CAST({table.key} AS string) AS row_key",
        )
        .join(latest_df, "row_key", "left")
        .selectExpr("*", f"explode(array({literals(fields)})) AS column_name")
        .selectExpr(
            "table_name", "row_key", "column_name", "added[column_name] AS column_value"
        )
    )


def _resolve_column_names(
    fields: list[str], stored_columns: list[str]
) -> dict[str, str]:
    """Map field names to column names, escaping any that are unsafe or would collide.

    Field names are arbitrary, case-sensitive strings, while Spark is case-insensitive and a leading underscore
    is reserved for internal columns. Escaping sanitizes the name and appends the hex-encoded original.
    """
    canonical_names = {name.lower(): name for name in stored_columns}
    names = {}
    for field in fields:
        is_safe_name = (
            re.fullmatch(r"[A-Za-z]\w*", field, re.ASCII)
            and _unescape_column_name(field) == field
        )
        if is_safe_name and canonical_names.setdefault(field.lower(), field) == field:
            names[field] = field
        else:
            names[field] = _escape_member_name(field)
    return names


def _escape_member_name(field: str) -> str:
    return f"{re.sub('[^A-Za-z0-9]', '_', field)}_x{field.encode().hex()}"


def _unescape_column_name(column: str) -> str:
    hex_match = re.search("_x((?:[0-9a-f]{2})*)$", column)
    field = (
        bytes.fromhex(hex_match[1]).decode(errors="replace") if hex_match else column
    )
    return field if _escape_member_name(field) == column else column


def _cast_to_column_type(value_expr: str, column_type: str) -> str:
    direct_cast = f"try_cast({value_expr} AS {column_type})"
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", column_type):
        return f"coalesce(try_cast({wire.decode_binary_decimal(value_expr, int(decimal_match[1]))} AS {column_type}), {direct_cast})"
    return direct_cast
