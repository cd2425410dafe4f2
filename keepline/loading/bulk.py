"""Atomic bulk load of import lines into six related tables, parents first."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.functions.sql import case, exprs, first_missing, literal
from keepline.loading import customers
from keepline.loading.rows import to_landing_rows, assign_primary_keys
from keepline.operators.joins import lookup_join, prefilter_by_keys
from keepline.operators.keyed import union_by_name
from keepline.plans.staging import exclude_deleted, stage
from keepline.schemas import (
    CHILD_TABLES,
    CUSTOMER_MONTH,
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    USAGE,
    Table,
)
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Append, Store, Upsert, Write

LOADABLE_TABLES = (CUSTOMERS, *CHILD_TABLES)
REJECTED_LINES = "refused_lines"


def _target_table_predicate(table: Table) -> str:
    return f"target_table = {literal(table.name)}"


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Flatten the payload and add `problem`, the row-level validation error, if any."""

    def get_required_fields(table: Table) -> list[str]:
        return [
            field.name
            for field in table.fields
            if field.required and field.default is None
        ]

    error_expr = case(
        (
            (_target_table_predicate(table), first_missing(get_required_fields(table)))
            for table in LOADABLE_TABLES
        ),
        "'unknown_table'",
    )
    return lines.selectExpr("* EXCEPT (payload)", "payload.*").selectExpr(
        "*", f"{error_expr} AS problem"
    )


def _join_customers(
    tables: Store, validated_df: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join lines to a lookup of the customers that will exist once all customer lines are loaded."""
    incoming_customers = validated_df.filter(
        f"{_target_table_predicate(CUSTOMERS)} AND problem IS NULL"
    )
    customer_lookup = customers.build_customer_lookup(
        tables.read_or_empty(CUSTOMERS.name), incoming_customers, "line_no"
    )
    return lookup_join(
        lines, customer_lookup, ["customer_id"], "line_no", keys_like=validated_df
    )


def _join_plans_and_months(tables: Store, validated_df: DataFrame) -> DataFrame:
    """Add `has_plan` to subscription lines and `month_line` (first line of a new customer-month) to usage lines."""
    usage = validated_df.filter(_target_table_predicate(USAGE))
    first_lines = usage.groupBy(*CUSTOMER_MONTH).agg(expr("min(line_no) AS month_line"))
    stored_months = (
        stage(tables.read_or_empty(USAGE.name), USAGE)
        .select(*CUSTOMER_MONTH)
        .distinct()
    )
    new_months = first_lines.join(
        prefilter_by_keys(stored_months, first_lines, CUSTOMER_MONTH),
        CUSTOMER_MONTH,
        "left_anti",
    )
    plans = exclude_deleted(tables.read_or_empty(PLANS.name)).selectExpr(
        "plan_id", "true AS has_plan"
    )
    return union_by_name(
        [
            validated_df.filter(
                f"NOT ({_target_table_predicate(USAGE)} OR {_target_table_predicate(SUBSCRIPTIONS)})"
            ),
            lookup_join(usage, new_months, CUSTOMER_MONTH, "line_no"),
            lookup_join(
                validated_df.filter(_target_table_predicate(SUBSCRIPTIONS)),
                plans,
                ["plan_id"],
                "line_no",
            ),
        ]
    )


def _with_outcomes(
    lines: DataFrame, columns: list[str], conflicts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Materialize `columns` with `outcome`, `reason` and `destination`, given (predicate, reason) conflict pairs."""
    reason = case(
        [
            ("problem IS NOT NULL", "problem"),
            (_target_table_predicate(CUSTOMERS), customers.conflict_reason("line_no")),
            *conflicts,
        ]
    )
    outcome = case(
        [("problem IS NOT NULL", "'rejected'"), ("reason IS NOT NULL", "'ignored'")],
        "'inserted'",
    )
    outcomes_df = lines.selectExpr(*columns, f"{reason} AS reason").selectExpr(
        "* EXCEPT (problem)",
        f"{outcome} AS outcome",
        f"IF(reason IS NULL, target_table, {literal(REJECTED_LINES)}) AS destination",
    )
    return materialize(outcomes_df, cluster_by="destination")


def _publish(
    target: Store, outcomes_df: DataFrame, tables: Sequence[Table], loaded_at: datetime
) -> DataFrame:
    def filter_by_destination(name: str) -> DataFrame:
        return outcomes_df.filter(f"destination = {literal(name)}").drop("destination")

    def build_write(table: Table) -> Write:
        lines = filter_by_destination(table.name)
        if table is CUSTOMERS:
            # Upsert because a new customer may reuse a deleted customer's id and must replace that row.
            return Upsert(
                to_landing_rows(lines, table, literal(loaded_at), loaded_at),
                [table.key],
            )
        keyed_df = assign_primary_keys(
            lines, "line_no", table, target.read_or_empty(table.name)
        )
        return Append(
            to_landing_rows(keyed_df, table, literal(loaded_at), loaded_at), table.key
        )

    writes = run_concurrently(
        target.spark, {table.name: partial(build_write, table) for table in tables}
    )
    target.publish(
        {
            **writes,
            REJECTED_LINES: Append(filter_by_destination(REJECTED_LINES), "line_no"),
        }
    )
    return outcomes_df.drop("destination")


def load_batch(lines: DataFrame, target: Store, loaded_at: datetime) -> DataFrame:
    """Load import lines, publish the six tables atomically, and return every line with its outcome and reason.

    A line is rejected if its table is unknown or a required field is null. It is ignored if it duplicates the
    unique key of a stored or earlier row, or if its customer or plan doesn't exist. Customers load first, so a
    child line may precede its parent. Rejected and ignored lines go to `refused_lines` and do not fail the load.
    """
    validated_df = _validate_lines(lines)
    conflicts = [
        ("is_stored IS NULL", "'unknown_customer'"),
        (
            f"{_target_table_predicate(SUBSCRIPTIONS)} AND has_plan IS NULL",
            "'unknown_plan'",
        ),
        (
            f"{_target_table_predicate(USAGE)} AND line_no IS DISTINCT FROM month_line",
            "'month_taken'",
        ),
    ]
    joined_df = _join_customers(
        target, validated_df, _join_plans_and_months(target, validated_df)
    )
    return _publish(
        target,
        _with_outcomes(joined_df, validated_df.columns, conflicts),
        LOADABLE_TABLES,
        loaded_at,
    )


def load_customers(lines: DataFrame, target: Store, loaded_at: datetime) -> DataFrame:
    """Load only the customer lines, applying the same rules as `load_batch`."""
    validated_df = _validate_lines(lines.filter(_target_table_predicate(CUSTOMERS)))
    outcomes_df = _with_outcomes(
        _join_customers(target, validated_df, validated_df), validated_df.columns, []
    )
    return _publish(target, outcomes_df, [CUSTOMERS], loaded_at)


def summarize_load(outcomes_df: DataFrame) -> DataFrame:
    """Count a load's lines per target table and outcome."""
    counts = (
        f"count_if(outcome = '{outcome}') AS {outcome}"
        for outcome in ("inserted", "ignored", "rejected")
    )
    return outcomes_df.groupBy("target_table").agg(
        *exprs("count(*) AS offered", *counts)
    )
