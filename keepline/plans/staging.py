"""Staging models: filter soft-deleted landing rows and decode dates, timestamps and booleans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from keepline.functions.dates import from_epoch_days
from keepline.functions.sql import literal
from keepline.functions.text import clean_email
from keepline.operators.keyed import union_by_name
from keepline.schemas import (
    FIELDS_BY_NAME,
    INVOICES,
    READINGS,
    TICKETS,
    USAGE,
    Field,
    FieldKind,
    Table,
)

# The column used as `activity_date` for each source table.
ACTIVITY_DATES = {
    USAGE: "billing_month",
    INVOICES: "billing_month",
    TICKETS: "ticket_date",
    READINGS: "event_date",
}

IS_NOT_DELETED = "_cdc_op IS DISTINCT FROM 'd'"

_STAGED_NAMES = {"international": "is_international"}
_TRAILING_COLUMNS = ("created_at", "cdc_op", "cdc_event_at", "_loaded_at")


def exclude_deleted(landing_df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. Rows with a null CDC operation are kept."""
    return landing_df.filter(IS_NOT_DELETED)


def stage(landing_df: DataFrame, table: Table, decode_flags: bool = True) -> DataFrame:
    """Return a landing table's non-deleted rows with columns decoded to their logical types.

    A flag is true only if it is 1. Pass `decode_flags=False` to distinguish 0 from other values.
    Customer rows also get a full name and a normalized email.
    """
    return exclude_deleted(landing_df).selectExpr(*staged_columns(table, decode_flags))


def staged_columns(table: Table, decode_flags: bool = True) -> list[str]:
    """Return the select expressions for a table's staging model."""
    columns = []
    for field in table.fields:
        columns.append(_staged_column(field, decode_flags))
        if field.name == "last_name":
            columns.append("concat(first_name, ' ', last_name) AS full_name")
    return [
        *columns,
        "_cdc_op AS cdc_op",
        "timestamp_millis(_cdc_ts) AS cdc_event_at",
        "_loaded_at",
    ]


def _staged_column(field: Field, decode_flags: bool) -> str:
    name = field.name
    if field.kind is FieldKind.FLAG and decode_flags:
        return f"{name} = 1 AS {_STAGED_NAMES.get(name, name)}"
    return (
        f"{clean_email(name)} AS {name}"
        if name == "email"
        else _decode_epoch_column(name)
    )


def _decode_epoch_column(name: str) -> str:
    kind = FIELDS_BY_NAME[name].kind if name in FIELDS_BY_NAME else None
    if kind is FieldKind.DAYS:
        return f"{from_epoch_days(name)} AS {name}"
    return f"timestamp_millis({name}) AS {name}" if kind is FieldKind.MILLIS else name


def decode_epoch_columns(*names: str) -> list[str]:
    """Return select expressions for landing columns, decoding epoch days to dates and millis to timestamps."""
    return [_decode_epoch_column(name) for name in names]


def union_activity(staged_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union staged usage, invoices, tickets and readings into a single customer activity table."""
    activity_df = union_by_name(
        staged_dfs[table].selectExpr(
            f"{literal(table.name)} AS source_table",
            f"{table.key} AS record_id",
            "customer_id",
            f"{date_col} AS activity_date",
            f"* EXCEPT ({table.key}, customer_id, {date_col})",
        )
        for table, date_col in ACTIVITY_DATES.items()
    )
    return activity_df.selectExpr(
        f"* EXCEPT ({', '.join(_TRAILING_COLUMNS)})", *_TRAILING_COLUMNS
    )
