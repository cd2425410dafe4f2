"""Helpers for deduplicating by key and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from keepline.functions.sql import exprs, quote

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{ddl}>) AS row")
        .filter("false")
        .select("row.*")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _pick_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = {
        quote(field.name): field.dataType
        for field in df.schema
        if field.name not in key_cols
    }
    # Spark can hash-aggregate fixed-width values, but falls back to sort aggregation for structs.
    if len(order_by) == 1 and all(
        isinstance(data_type, _FIXED_WIDTH) for data_type in value_cols.values()
    ):
        return df.groupBy(*key_cols).agg(
            *exprs(
                *(f"{agg_func}({name}, {order_by[0]}) AS {name}" for name in value_cols)
            )
        )
    agg_expr = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _picked"
    )
    return df.groupBy(*key_cols).agg(agg_expr).selectExpr(*key_cols, "_picked.*")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the `order_by` expressions. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _pick_per_key(df, key_cols, order_by, "max_by")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the `order_by` expressions."""
    return _pick_per_key(df, key_cols, order_by, "min_by")


def anti_join(df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `keys_df`, using null-safe equality."""
    excluded_keys = keys_df.selectExpr(
        *(f"{name} AS _gone_{name}" for name in key_cols)
    )
    return df.join(
        excluded_keys,
        expr(" AND ".join(f"{name} <=> _gone_{name}" for name in key_cols)),
        "left_anti",
    )
