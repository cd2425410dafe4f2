"""Merge changes into a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepline.cdc.decode import POSITION_COLUMNS
from keepline.functions.sql import exprs, quote
from keepline.operators.keyed import union_by_name


def merge_changes(stored_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert changes (landing rows with position columns, possibly unordered or duplicated) into a table.

    For each key, keep the entire row with the highest log position; null positions sort first. Deletes are
    retained as soft-deleted rows, so a late-arriving older change can't restore them. Existing keys keep
    their `_loaded_at`. Columns missing from either side are filled with nulls.

    Uses a single aggregation, so duplicates and hot keys are reduced before the shuffle.
    """
    combined_df = union_by_name(
        [
            stored_df.selectExpr("*", "false AS _is_change"),
            changes_df.selectExpr("*", "true AS _is_change"),
        ]
    )
    order_by = ", ".join([*POSITION_COLUMNS, "NOT _is_change"])
    latest_df = combined_df.groupBy(key).agg(
        *exprs(
            f"max_by(struct(* EXCEPT ({key}, _loaded_at, _is_change)), struct({order_by})) AS _winner",
            "min_by(_loaded_at, _is_change) AS _loaded_at",
        )
    )
    columns = (quote(name) for name in combined_df.columns if name != "_is_change")
    return latest_df.selectExpr(key, "_winner.*", "_loaded_at").selectExpr(*columns)
