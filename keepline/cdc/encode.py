"""Encode rows as JSON change records with an embedded schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from keepline.functions import wire
from keepline.functions.sql import literal
from keepline.schemas import Field, FieldKind, Table

# Topics are named <server>.<database>.<table>.
TOPIC_PREFIX = "src1.carrier"

# Decimals are serialized as JSON numbers because the binary encoding only holds the source scale, not the landing scale.
_WIRE_TYPES = {
    FieldKind.TEXT: {"type": "string"},
    FieldKind.INT: {"type": "int32"},
    FieldKind.LONG: {"type": "int64"},
    FieldKind.ID: {"type": "int64"},
    FieldKind.FLAG: {"type": "int16"},
    FieldKind.DAYS: {"type": "int32", "name": "org.apache.kafka.connect.data.Date"},
    FieldKind.MILLIS: {
        "type": "int64",
        "name": "org.apache.kafka.connect.data.Timestamp",
    },
    FieldKind.DECIMAL: {"type": "double"},
}
_DELETED_FIELD_SCHEMA = {"type": "string", "optional": True, "field": "__deleted"}
_KEEP_NULLS = "map('ignoreNullFields', 'false')"

# Declaring a nested value as a string makes `from_json` return it as JSON text.
_RECORD_PARTS_SCHEMA = (
    "'schema struct<fields: array<struct<field: string, fields: string>>>,"
    " payload struct<before: string, after: string>, error string',"
    " map('columnNameOfCorruptRecord', 'error')"
)
_UNWRAPPED_IMAGE = "IF(op = 'd', _parts.payload.before, _parts.payload.after)"
_UNWRAPPED_SCHEMA_FIELDS = "get(filter(_parts.schema.fields, entry -> entry.field = 'after' AND entry.fields LIKE '[%'), 0).fields"


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"))


def _entry(field: Field, optional: bool) -> dict:
    return {**_WIRE_TYPES[field.kind], "optional": optional, "field": field.name}


def _key_schema_fields(table: Table) -> list[dict]:
    return [_entry(table.fields[0], optional=False)]


def _envelope_schema_fields(table: Table) -> list[dict]:
    row_fields = _key_schema_fields(table) + [
        _entry(field, optional=True) for field in table.fields[1:]
    ]
    return [
        *(
            {"type": "struct", "fields": row_fields, "optional": True, "field": name}
            for name in ("before", "after")
        ),
        {"type": "string", "optional": False, "field": "op"},
        {"type": "int64", "optional": True, "field": "ts_ms"},
    ]


def _record_json(schema_fields: str, payload: str) -> str:
    return f"""concat('{{"schema":{{"type":"struct","fields":', {schema_fields}, '}},"payload":', {payload}, '}}')"""


def get_topic_name(table: Table, prefix: str = TOPIC_PREFIX) -> str:
    """Return the name of a table's CDC topic."""
    return f"{prefix}.{table.name}"


def record_columns(
    table: Table, op: str, ts_ms: str, before: str = "NULL"
) -> list[str]:
    """Return `record_key` and `record_value` expressions that encode a landing row as the envelope's `after`."""
    after = f"struct({', '.join(table.columns)})"
    envelope = (
        f"struct({before} AS before, {after} AS after, {op} AS op, {ts_ms} AS ts_ms)"
    )
    key = _record_json(
        literal(_to_compact_json(_key_schema_fields(table))),
        f"to_json(struct({table.key}))",
    )
    value = _record_json(
        literal(_to_compact_json(_envelope_schema_fields(table))),
        f"to_json({envelope}, {_KEEP_NULLS})",
    )
    return [f"{key} AS record_key", f"{value} AS record_value"]


def with_flat_value(decoded: DataFrame) -> DataFrame:
    """Add `flat_value`: each valid change as a flat record with its image fields, `__deleted` and their schema.

    Well-formed flat records pass through unchanged, and an envelope's image and schema are extracted as JSON text.
    Images that this would corrupt (e.g. a high-precision decimal or a duplicate `__deleted`) are rebuilt field by field.
    """
    deleted_flag = "IF(op = 'd', 'true', 'false')"
    needs_rewrite = f"is_valid AND (is_envelope OR {wire.json_string('image.__deleted')} IS DISTINCT FROM {deleted_flag})"
    can_unwrap = "is_envelope AND _parts.error IS NULL"
    is_safe_to_copy = "image.__deleted IS NULL AND NOT exists(map_values(unknown), cell -> cell.type LIKE '%DECIMAL%')"
    declared_fields = wire.raw_schema_fields(
        "get_json_object(record_value, '$.schema')", "is_envelope"
    )
    rebuilt_image = "to_json(map_filter(image, (name, value) -> name != '__deleted'))"
    fragment_exprs = {
        "_image": f"IF({can_unwrap} AND {is_safe_to_copy}, {_UNWRAPPED_IMAGE}, {rebuilt_image})",
        "_entries": f"coalesce(IF({can_unwrap}, {_UNWRAPPED_SCHEMA_FIELDS}, to_json({declared_fields})), '[]')",
    }
    schema_fields = _append_json_element(
        "_entries", literal(_to_compact_json(_DELETED_FIELD_SCHEMA))
    )
    payload = _append_json_element(
        "_image", f"""'"__deleted":"' || {deleted_flag} || '"'"""
    )
    return (
        decoded.selectExpr(
            "*",
            f"IF({needs_rewrite}, from_json(record_value, {_RECORD_PARTS_SCHEMA}), NULL) AS _parts",
        )
        .selectExpr(
            "*",
            *(
                f"IF(_parts IS NULL, NULL, {expr}) AS {name}"
                for name, expr in fragment_exprs.items()
            ),
        )
        .selectExpr(
            *decoded.columns,
            f"IF(is_valid, coalesce({_record_json(schema_fields, payload)}, record_value), NULL) AS flat_value",
        )
    )


def _append_json_element(container: str, element: str) -> str:
    """Build an expression that appends an element to a compact JSON object or array string."""
    separator = f"IF(length({container}) > 2, ',', '')"
    return f"concat(left({container}, length({container}) - 1), {separator}, {element}, right({container}, 1))"
