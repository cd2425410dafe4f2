"""Expressions for decoding the JSON wire format of CDC records.

Values are parsed as variants to preserve their JSON types, so the string "7" is distinct from the number 7.
"""

from __future__ import annotations

from datetime import date

from keepline.functions.dates import MILLIS_PER_DAY
from keepline.functions.sql import case
from keepline.schemas import Field, FieldKind

# JSON allows duplicate keys, and the last value is used. Spark only accepts them with this session config.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_FIRST_DAY, _LAST_DAY = (
    (day - date(1970, 1, 1)).days for day in (date(1000, 1, 1), date(9999, 12, 31))
)
_INTEGER_RANGES = {
    FieldKind.FLAG: (-(2**15), 2**15 - 1),
    FieldKind.INT: (-(2**31), 2**31 - 1),
    FieldKind.LONG: (-(2**63), 2**63 - 1),
    FieldKind.ID: (-(2**63), 2**63 - 1),
    FieldKind.DAYS: (_FIRST_DAY, _LAST_DAY),
    FieldKind.MILLIS: (
        _FIRST_DAY * MILLIS_PER_DAY,
        (_LAST_DAY + 1) * MILLIS_PER_DAY - 1,
    ),
}
_ISO_INSTANT = r"r'^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z'"
_BASE64 = r"r'^[A-Za-z0-9+/]+={0,2}\z'"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def parse_record(raw_json: str) -> str:
    """Parse a `{schema, payload}` JSON record for `payload_members`, skipping the large schema.

    Spark's parser stops after the first value, so the record is wrapped in an array and followed by a sentinel.
    The sentinel is a hash of the record, so trailing garbage can't imitate it.
    """
    wrapped_json = f"""concat('{{"values":[', {raw_json}, ',{{"mark":"', {_end_sentinel(raw_json)}, '"}}]}}')"""
    wrapper_schema = (
        "'values array<struct<payload: variant, mark: string>>, error string'"
    )
    return f"from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON})"


def _end_sentinel(raw_json: str) -> str:
    return f"CAST(xxhash64({raw_json}) AS string)"


def payload_members(parsed: str, raw_json: str) -> str:
    """Return the payload as a map, or null unless the record is a single JSON value with an object payload."""
    is_well_formed = f"{parsed}.error IS NULL AND get({parsed}.values, 1).mark = {_end_sentinel(raw_json)}"
    return variant_to_map(
        f"IF({is_well_formed}, get({parsed}.values, 0).payload, NULL)"
    )


def variant_to_map(value: str) -> str:
    """Cast a variant object to map<string, variant>. Non-objects become null."""
    return f"try_cast({value} AS map<string, variant>)"


def json_string(value: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def variant_to_cell(value: str, *extra_fields: str) -> str:
    """Convert a variant to a struct of its JSON `type` and its `text`, which is null for a JSON null.

    Variant access is slower than string operations, so this is done once per value.
    """
    fields = (
        f"schema_of_variant({value}) AS type",
        f"CAST({value} AS string) AS text",
        *extra_fields,
    )
    return f"struct({', '.join(fields)})"


def is_number_type(json_type: str) -> str:
    """Return a predicate for variant types that represent a JSON number."""
    return f"({json_type} = 'BIGINT' OR {json_type} = 'DOUBLE' OR startswith({json_type}, 'DECIMAL'))"


def decode_binary_decimal(encoded: str, scale: int) -> str:
    """Decode an unscaled value (padded base64, big-endian two's complement) to a decimal string.

    The result is null if the input isn't valid base64 or needs more than 60 bits, excluding sign extension.
    """
    hex_digits = f"hex(unbase64({encoded}))"
    sign_extended = (
        f"concat(IF({hex_digits} >= '8', '{'F' * 16}', '{'0' * 16}'), {hex_digits})"
    )
    number = f"concat(conv(right({sign_extended}, 16), 16, -10), 'E-{scale}')"
    in_range = f"length({encoded}) <= 8 OR {hex_digits} RLIKE '^(0*|F*).{{0,15}}$'"
    return f"IF(length({encoded}) % 4 = 0 AND {encoded} RLIKE {_BASE64}, IF({in_range}, {number}, NULL), NULL)"


def landing_text(cell: str, field: Field) -> str:
    """Convert a `variant_to_cell` struct to a string that can be cast to the field's landing type.

    The result is null if the wire format is unsupported or the value is out of range.
    """
    text = f"{cell}.text"
    is_string = f"{cell}.type = 'STRING'"
    if field.kind is FieldKind.TEXT:
        return case([(is_string, text)])
    if field.kind is FieldKind.DECIMAL:
        decoded = decode_binary_decimal(text, field.source_digits[1])
        number = case([(is_string, decoded), (is_number_type(f"{cell}.type"), text)])
        return f"CAST(try_cast({number} AS {field.landing_type}) AS string)"
    min_value, max_value = _INTEGER_RANGES[field.kind]
    # A number with fewer characters than either bound has digits is always in range, so it needs no parsing.
    is_short = f"length({text}) < {len(str(min(-min_value, max_value)))}"
    in_range = f"{is_short} OR try_cast({text} AS bigint) BETWEEN {min_value}L AND {max_value}L"
    branches = [(f"{cell}.type = 'BIGINT' AND ({in_range})", text)]
    if field.kind is FieldKind.MILLIS:
        millis = f"CAST(unix_millis(try_cast({text} AS timestamp_ltz)) AS string)"
        branches.append((f"{is_string} AND {text} RLIKE {_ISO_INSTANT}", millis))
    return case(branches)


def _schema_field_attribute(attribute: str) -> str:
    return json_string(f"try_variant_get(entry, '$.{attribute}')")


def raw_schema_fields(schema_json: str, is_envelope: str) -> str:
    """Extract the row's column definitions from a record's schema, as an array of variants."""

    def get_fields(parent: str) -> str:
        return f"try_variant_get({parent}, '$.fields', 'array<variant>')"

    top_fields = get_fields(f"try_parse_json({schema_json})")
    after_fields = get_fields(
        f"get(filter({top_fields}, entry -> {_schema_field_attribute('field')} = 'after'), 0)"
    )
    return f"IF({is_envelope}, {after_fields}, filter({top_fields}, entry -> {_schema_field_attribute('field')} != '__deleted'))"


def parse_schema_fields(schema_json: str, is_envelope: str) -> str:
    """Parse the well-formed `raw_schema_fields` into structs of `field`, `type` and, for binary decimals, `scale`."""
    field_struct = (
        f"struct({_schema_field_attribute('field')} AS field, {_schema_field_attribute('type')} AS type,"
        " try_variant_get(entry, '$.parameters.scale', 'int') AS scale)"
    )
    fields = f"transform({raw_schema_fields(schema_json, is_envelope)}, entry -> {field_struct})"
    return (
        f"filter({fields}, entry -> entry.field IS NOT NULL AND entry.type IS NOT NULL)"
    )
