"""Validate the landing tables against their source constraints. Deleted rows are excluded."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions.sql import literal, literals
from keepline.functions.text import email_dedup_key
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import union_by_name
from keepline.plans.staging import exclude_deleted
from keepline.schemas import CUSTOMERS, LANDING_TABLES, PLANS, USAGE, Field, Table
from keepline.sources.scratch import materialize
from keepline.sources.store import Replace, Store

VIOLATIONS = "constraint_violations"

# Exact-match unique keys other than primary keys, mapped to SQL string expressions. Nulls are never duplicates.
_UNIQUE_KEYS = {
    USAGE: {"customer_id,billing_month": "concat(billing_month, ' ', customer_id)"}
}
_PARENT_TABLES = (CUSTOMERS, PLANS)
_COLUMN_KEY = ["table_name", "column_name"]


def _row_rules(field: Field, is_primary_key: bool) -> Iterator[tuple[str, str]]:
    """Yield the rule name and SQL violation condition for each row-level constraint on a field."""
    name = field.name
    if field.required or is_primary_key:
        yield "not_null", f"{name} IS NULL"
    if field.values:
        yield "enum", f"{name} NOT IN ({literals(field.values)})"
    if field.length:
        yield "length", f"length({name}) > {field.length}"
    if field.source_digits:
        precision, scale = field.source_digits
        yield "precision", f"try_cast({name} AS decimal({precision},{scale})) IS DISTINCT FROM {name}"


def _row_rule_violations(df: DataFrame, table: Table) -> DataFrame:
    checks = [
        (
            condition,
            f"struct({literal(field.name)} AS column_name, {literal(rule)} AS rule)",
        )
        for field in table.fields
        for rule, condition in _row_rules(field, field.name == table.key)
    ]
    violation_exprs = ", ".join(
        f"IF({condition}, {violation}, NULL)" for condition, violation in checks
    )
    return df.filter(" OR ".join(condition for condition, _ in checks)).selectExpr(
        f"{literal(table.name)} AS table_name",
        f"inline(array_compact(array({violation_exprs})))",
        "1L AS violations",
    )


def _unique_key_values(df: DataFrame, table: Table) -> DataFrame:
    key_exprs = {
        table.key: f"CAST({table.key} AS string)",
        **_UNIQUE_KEYS.get(table, {}),
    }
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in key_exprs.items()
    )
    return df.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"stack({len(key_exprs)}, {stack_args}) AS (column_name, value)",
    )


def _uniqueness_violations(values: DataFrame) -> DataFrame:
    value_counts = (
        values.filter("value IS NOT NULL").groupBy(*_COLUMN_KEY, "value").count()
    )
    return value_counts.filter("count > 1").selectExpr(
        *_COLUMN_KEY, "'unique' AS rule", "count - 1 AS violations"
    )


def _foreign_keys(tables: Store, parent: Table) -> DataFrame:
    """Return all non-null foreign keys referencing `parent`, aliased to its primary key, with their child row IDs."""
    return union_by_name(
        exclude_deleted(tables.read(table.name))
        .filter(f"{field.name} IS NOT NULL")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key} AS row_id",
            f"{literal(field.name)} AS column_name",
            f"{field.name} AS {parent.key}",
        )
        for table in LANDING_TABLES
        for field in table.fields
        if field.parent == parent.name
    )


def _foreign_key_violations(tables: Store, parent: Table) -> DataFrame:
    """Return orphaned foreign key values per child table, each with a `reason` and a `violations` count."""
    parent_keys = tables.read(parent.name).selectExpr(
        parent.key, "_cdc_op <=> 'd' AS is_deleted"
    )
    return (
        _foreign_keys(tables, parent)
        .groupBy(*_COLUMN_KEY, parent.key)
        .agg(F.expr("count(*) AS violations"))
        .join(parent_keys, parent.key, "left")
        .filter("is_deleted IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (is_deleted)", "IF(is_deleted, 'deleted', 'missing') AS reason"
        )
    )


def find_orphans(tables: Store) -> DataFrame:
    """Return child rows whose customer or plan is `missing` or `deleted`, one row per foreign key violation.

    Orphaned key values are computed first. There are usually few, in which case no child rows are shuffled.
    """

    def find_orphans_for_parent(parent: Table) -> DataFrame:
        orphaned_keys = materialize(
            _foreign_key_violations(tables, parent)
            .select(parent.key, "reason")
            .distinct()
        )
        return lookup_join(
            _foreign_keys(tables, parent),
            orphaned_keys,
            [parent.key],
            "row_id",
            "inner",
        ).selectExpr(
            "table_name",
            "row_id",
            "column_name",
            f"CAST({parent.key} AS string) AS parent_key",
            "reason",
        )

    return union_by_name(map(find_orphans_for_parent, _PARENT_TABLES))


def count_violations(tables: Store) -> DataFrame:
    """Count the rows that violate each constraint: not_null, enum, length, precision, unique and foreign_key."""
    active_rows = {
        table: exclude_deleted(tables.read(table.name)) for table in LANDING_TABLES
    }
    keys = union_by_name(
        _unique_key_values(active_rows[table], table) for table in LANDING_TABLES
    )
    emails = (
        active_rows[CUSTOMERS]
        .selectExpr(literal(CUSTOMERS.name), "'email'", email_dedup_key("email"))
        .toDF(*keys.columns)
    )
    duplicates = union_by_name(map(_uniqueness_violations, (keys, emails)))
    orphaned_keys = union_by_name(
        _foreign_key_violations(tables, parent).selectExpr(
            *_COLUMN_KEY, "'foreign_key' AS rule", "violations"
        )
        for parent in _PARENT_TABLES
    )
    violations = union_by_name(
        [
            *(
                _row_rule_violations(active_rows[table], table)
                for table in LANDING_TABLES
            ),
            duplicates,
            orphaned_keys,
        ]
    )
    return violations.groupBy(*_COLUMN_KEY, "rule").agg(
        F.expr("sum(violations) AS violations")
    )


def validate(tables: Store, target: Store) -> bool:
    """Commit the violations report and pass/fail status to `target`. Return True if there are no violations."""
    target.stage({VIOLATIONS: Replace(count_violations(tables))})
    passed = target.notes["constraints_passed"] = target.read(VIOLATIONS).isEmpty()
    target.commit()
    return passed
