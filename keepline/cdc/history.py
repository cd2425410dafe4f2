"""Point-in-time restore and version history, built from a stored table and its subsequent change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from keepline.cdc.decode import POSITION_COLUMNS, decode_table_changes
from keepline.cdc.merge import merge_changes
from keepline.functions.sql import literal
from keepline.operators.keyed import union_by_name
from keepline.operators.ordered import scan_groups
from keepline.plans.staging import exclude_deleted
from keepline.schemas import Table


def restore_as_of(
    stored_df: DataFrame, log_df: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Return a table's non-deleted rows after merging the changes logged at or before `as_of`."""
    changes_df = decode_table_changes(
        log_df.filter(f"logged_at <= {literal(as_of)}"), table
    )
    return exclude_deleted(merge_changes(stored_df, changes_df, table.key))


def build_version_history(
    stored_df: DataFrame, log_df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `columns`, with validity intervals and versions numbered from 1 per key.

    The stored row is the first version and has a null `valid_from`. A delete closes a version without adding one.
    """
    changes_df = decode_table_changes(log_df, table, None, "logged_at").selectExpr(
        table.key,
        *columns,
        *POSITION_COLUMNS,
        "logged_at AS valid_from",
        "_cdc_op != 'd' AS is_version",
    )
    combined_df = union_by_name(
        [
            changes_df.distinct(),
            exclude_deleted(stored_df).selectExpr(
                table.key, *columns, "true AS is_version"
            ),
        ]
    )
    versioned_df = scan_groups(
        combined_df,
        [table.key],
        POSITION_COLUMNS,
        totals={"version_no": "CAST(is_version AS int)"},
        following={"valid_to": "valid_from"},
    )
    return versioned_df.filter("is_version").selectExpr(
        table.key,
        "CAST(version_no AS int) AS version_no",
        *columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
