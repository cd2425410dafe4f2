"""Build landing rows from input fields, adding defaults, generated ids and audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from keepline.functions.sql import literal
from keepline.operators.ordered import number_rows
from keepline.schemas import Field, FieldKind, Table


def assign_primary_keys(
    df: DataFrame, order_col: str, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Assign primary keys in `order_col` order, starting after the highest existing key, including deleted rows."""
    (max_key,) = existing_df.selectExpr(f"coalesce(max({table.key}), 0)").first()
    return number_rows(df, order_col, table.key, after=max_key)


def to_landing_rows(
    df: DataFrame, table: Table, written_at: str, loaded_at: datetime, *extra_exprs: str
) -> DataFrame:
    """Project input rows onto the landing schema as CDC inserts, followed by the `extra_exprs` columns.

    Missing or null fields use the source default. `written_at` is a SQL timestamp expression.
    """
    input_cols = set(df.columns)

    def build_field_expr(field: Field) -> str:
        if field.kind is FieldKind.MILLIS:
            return f"unix_millis({written_at})"
        if field.name not in input_cols:
            return literal(field.default)
        if field.kind is FieldKind.DAYS:
            return f"unix_date({field.name})"
        return (
            field.name
            if field.default is None
            else f"coalesce({field.name}, {literal(field.default)})"
        )

    return df.selectExpr(
        *(
            f"CAST({build_field_expr(field)} AS {field.landing_type}) AS {field.name}"
            for field in table.fields
        ),
        "'c' AS _cdc_op",
        f"unix_millis({written_at}) AS _cdc_ts",
        f"{literal(loaded_at)} AS _loaded_at",
        *extra_exprs,
    )
