"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from keepline.schemas import DECLARED_SCHEMAS


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, converting timestamps to naive UTC."""
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_by_key(df: DataFrame, key_column: str) -> dict[object, dict]:
    """Collect a DataFrame's rows into a dict keyed by `key_column`, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key_column]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_column} repeats"
    return rows_by_key


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB over the Parquet tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for name in DECLARED_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, map(_plain, row))) for row in result.fetchall()
        ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists contain the same rows in any order. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    exact_columns = [name for name in actual[0] if name not in float_columns]

    def sort_key(row: dict) -> list:
        return [
            (row[name] is None, _plain(row[name]))
            for name in [*exact_columns, *sorted(float_columns)]
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            if name in float_columns and None not in (value, expected_row[name]):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (name, actual_row, expected_row)
            else:
                assert _plain(value) == _plain(expected_row[name]), (
                    name,
                    actual_row,
                    expected_row,
                )
