"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as `agg` that don't accept strings."""
    return [expr(expression) for expression in expressions]


def quote(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's variable substitution of `${...}`.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        timestamp = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP_LTZ '{timestamp.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def first_missing(columns: Iterable[str]) -> str:
    """Return 'missing_<column>' for the first null column, or null if all columns are populated."""
    return case(
        (f"{column} IS NULL", literal(f"missing_{column}")) for column in columns
    )
