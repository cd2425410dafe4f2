"""Repair a replica that has missed changes by reconciling it with a fresh copy of the source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from keepline.cdc.decode import POSITION_COLUMNS
from keepline.cdc.evolve import UNCASTABLE_VALUES, get_value_columns
from keepline.functions.sql import case, literal, quote
from keepline.operators.keyed import last_per_key, union_by_name
from keepline.schemas import SOURCE_COPY_EXTRA_COLUMNS, LANDING_TABLES, Table
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Replace, Store, Upsert

LAST_REPAIR = "last_repair"


def extract_source_table(source_copy_df: DataFrame, table: Table) -> DataFrame:
    """Extract one table from the source copy and deduplicate by key, keeping the last row copied."""
    table_df = source_copy_df.filter(
        f"table_name = {literal(table.name)} AND {table.key} IS NOT NULL"
    ).selectExpr("*", "payload.*")
    columns = [*table.columns, *SOURCE_COPY_EXTRA_COLUMNS.get(table.name, ())]
    return last_per_key(
        table_df.select(*columns, "row_no"), [table.key], ["row_no"]
    ).drop("row_no")


def compute_repairs(
    source_df: DataFrame, replica_df: DataFrame, key: str, repaired_at: datetime
) -> DataFrame:
    """Return the rows to upsert so that the replica matches its source table, each with its `_action`.

    A repaired row keeps the log position of its latest change, so replaying the log can't undo the repair.
    Columns missing from the source aren't compared. Values that can't be cast losslessly to the replica's
    column type are preserved in `UNCASTABLE_VALUES`.
    """
    value_columns = get_value_columns(source_df, key)
    types = (
        dict(source_df.dtypes)
        | {UNCASTABLE_VALUES: "map<string,string>"}
        | dict(replica_df.dtypes)
    )
    missing_columns = (
        f"CAST(NULL AS {types[name]}) AS {name}"
        for name in types
        if name not in replica_df.columns
    )
    aligned_df = replica_df.selectExpr("*", *missing_columns)

    def build_equality_expr(name: str) -> str:
        return f"string(due.{name}) <=> coalesce(string(held.{name}), held.{UNCASTABLE_VALUES}[{literal(name)}])"

    cast_exprs = {
        name: f"try_cast(due.{name} AS {types[name]})" for name in value_columns
    }
    cast_exprs = {
        name: f"IF(string({expr}) = string(due.{name}), {expr}, NULL)"
        for name, expr in cast_exprs.items()
    }
    uncastable_entries = ", ".join(
        f"{literal(name)}, IF({cast_exprs[name]} IS NULL, string(due.{name}), NULL)"
        for name in value_columns
    )
    uncastable_map = (
        f"map_filter(map({uncastable_entries}), (name, text) -> text IS NOT NULL)"
    )
    source_exprs = cast_exprs | {
        UNCASTABLE_VALUES: f"IF(cardinality({uncastable_map}) > 0, {uncastable_map}, NULL)"
    }
    output_exprs = {
        name: f"IF(due IS NULL, held.{quote(name)}, {source_exprs.get(name, 'NULL')})"
        for name in aligned_df.columns
    }
    output_exprs |= {
        name: f"held.{name}" for name in POSITION_COLUMNS if name in output_exprs
    }
    output_exprs |= {
        key: key,
        "_cdc_op": "IF(due IS NULL, 'd', 'r')",
        "_cdc_ts": f"unix_millis({literal(repaired_at)})",
        "_loaded_at": f"IF(held IS NULL, {literal(repaired_at)}, held._loaded_at)",
    }
    action = case(
        [
            ("held IS NULL OR held._cdc_op = 'd'", "IF(due IS NULL, NULL, 'inserted')"),
            ("due IS NULL", "'deleted'"),
            (
                f"NOT ({' AND '.join(map(build_equality_expr, value_columns))})",
                "'updated'",
            ),
        ]
    )
    joined_df = source_df.selectExpr(key, "struct(*) AS due").join(
        aligned_df.selectExpr(key, "struct(*) AS held"), key, "full"
    )
    mismatched_df = joined_df.selectExpr("*", f"{action} AS _action").filter(
        "_action IS NOT NULL"
    )
    return mismatched_df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in output_exprs.items()), "_action"
    )


def resync(
    source_copy_df: DataFrame,
    replica: Store,
    repaired_at: datetime,
    tables: Sequence[Table] = LANDING_TABLES,
) -> DataFrame:
    """Repair a replica's tables, publish them together, and return table_name, row_key and action of each repair.

    Only partitions containing mismatched rows are rewritten. Missing tables are created.
    """

    def materialize_repairs(table: Table) -> DataFrame:
        source_df = extract_source_table(source_copy_df, table)
        replica_df = replica.read_or_empty(table.name)
        return materialize(
            compute_repairs(source_df, replica_df, table.key, repaired_at)
        )

    repairs_by_table = run_concurrently(
        replica.spark, {table: partial(materialize_repairs, table) for table in tables}
    )
    report_df = union_by_name(
        df.selectExpr(
            f"{literal(table.name)} AS table_name",
            f"string({table.key}) AS row_key",
            "_action AS action",
        )
        for table, df in repairs_by_table.items()
    )
    writes = {
        table.name: Upsert(df.drop("_action"), [table.key])
        for table, df in repairs_by_table.items()
    }
    replica.publish({**writes, LAST_REPAIR: Replace(report_df)})
    return replica.read(LAST_REPAIR)
