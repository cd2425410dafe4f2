"""Replication checks: detect drift between a replica and its source, and gaps in the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepline.cdc.decode import (
    POSITION,
    to_landing_rows,
    before_image,
    decode_valid_changes,
)
from keepline.functions.sql import case, literal
from keepline.operators.keyed import last_per_key, union_by_name
from keepline.operators.ordered import scan_groups
from keepline.plans.staging import exclude_deleted
from keepline.schemas import LANDING_TABLES, Table
from keepline.sources.scratch import materialize
from keepline.sources.store import Store

_ROW_KEY_COLUMNS = ["table_name", "row_key"]


def detect_drift(
    source: Store, replica: Store, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Compare a replica's non-deleted rows with its source and report each `missing`, `surplus` or `different` row."""
    return union_by_name(
        _diff_rows(source.read(table.name), replica.read(table.name), table, "full")
        for table in tables
    )


def detect_drift_from_log(
    log: DataFrame, replica: Store, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Compare a replica with a log's latest change per key and report the rows that a replay would modify."""
    columns = ("table_name", "row_key", *POSITION, "op", "ts_ms", "row")
    latest_changes = materialize(
        last_per_key(
            decode_valid_changes(log, tables).selectExpr(*columns),
            _ROW_KEY_COLUMNS,
            POSITION,
        ),
        "table_name",
    )

    def diff_table(table: Table) -> DataFrame:
        expected = to_landing_rows(
            latest_changes.filter(f"table_name = {literal(table.name)}"), table, None
        )
        return _diff_rows(expected, replica.read(table.name), table, "left")

    return union_by_name(map(diff_table, tables))


def _diff_rows(
    expected: DataFrame, actual: DataFrame, table: Table, how: str
) -> DataFrame:
    value_columns = sorted(table.columns[1:])
    values_expr = f"IF(_cdc_op <=> 'd', NULL, struct({', '.join(value_columns)}))"
    mismatched_columns = ", ".join(
        f"IF(due.{name} <=> held.{name}, NULL, {literal(name)})"
        for name in value_columns
    )
    finding = case(
        [("held IS NULL", "'missing'"), ("due IS NULL", "'surplus'")], "'different'"
    )
    return (
        expected.selectExpr(table.key, f"{values_expr} AS due")
        .join(actual.selectExpr(table.key, f"{values_expr} AS held"), table.key, how)
        .filter("due IS DISTINCT FROM held")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"CAST({table.key} AS string) AS row_key",
            f"{finding} AS finding",
            f"IF(due IS NULL OR held IS NULL, NULL, concat_ws(',', {mismatched_columns})) AS column_names",
        )
    )


def find_continuity_violations(
    store: Store, log: DataFrame, tables: Sequence[Table] = LANDING_TABLES
) -> DataFrame:
    """Return the change envelopes that conflict with the row state implied by the store and earlier changes.

    A create for an existing row is reported as `already_exists`. An update or delete is reported as `unknown_row`
    if the row is absent, or `before_differs` if its before image does not match. Each indicates a missed change.
    """
    changes = materialize(
        decode_valid_changes(log, tables)
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            *POSITION,
            "is_envelope",
            "op",
            "row",
            f"{before_image(tables)} AS before",
        )
        .dropDuplicates(POSITION)
    )
    # Give each changed key an initial state with no log position: its stored values, or null if there are none.
    initial_states = (
        changes.select(*_ROW_KEY_COLUMNS)
        .distinct()
        .join(
            union_by_name(_read_stored_state(store, table) for table in tables),
            _ROW_KEY_COLUMNS,
            "left",
        )
    )
    history = union_by_name(
        [
            changes.selectExpr("* EXCEPT (row)", "IF(op = 'd', NULL, row) AS state"),
            initial_states,
        ]
    )
    next_change = "struct(topic, log_partition, log_offset, op, is_envelope, before)"
    transitions = scan_groups(
        history, _ROW_KEY_COLUMNS, POSITION, following={"next": next_change}
    ).selectExpr(*_ROW_KEY_COLUMNS, "state", "next.*")

    key_name = case(
        (f"table_name = {literal(table.name)}", literal(table.key)) for table in tables
    )
    mismatch_flags = f"map_zip_with(state, before, (name, known, sent) -> name != {key_name} AND NOT known <=> sent)"
    mismatched_columns = f"array_join(array_sort(map_keys(map_filter({mismatch_flags}, (name, differs) -> differs))), ',')"
    finding = case(
        [
            ("op = 'c'", "IF(state IS NULL, NULL, 'already_exists')"),
            ("state IS NULL", "'unknown_row'"),
            ("column_names IS NOT NULL", "'before_differs'"),
        ]
    )
    return (
        transitions.filter("is_envelope AND op != 'r'")
        .selectExpr(
            "*", f"IF(op = 'c', NULL, nullif({mismatched_columns}, '')) AS column_names"
        )
        .selectExpr(
            "topic",
            "log_partition",
            "log_offset",
            *_ROW_KEY_COLUMNS,
            "op",
            f"{finding} AS finding",
            "column_names",
        )
        .filter("finding IS NOT NULL")
    )


def _read_stored_state(store: Store, table: Table) -> DataFrame:
    map_entries = ", ".join(
        f"{literal(name)}, CAST({name} AS string)" for name in table.columns
    )
    return exclude_deleted(store.read(table.name)).selectExpr(
        f"{literal(table.name)} AS table_name",
        f"CAST({table.key} AS string) AS row_key",
        f"map({map_entries}) AS state",
    )
