"""First-writer-wins conflict resolution for inserts with multiple unique keys.

Each row makes one *claim* per key, on its value for that key. The row is inserted if none of its values is
already taken. A value is taken after a claim if it was taken before or the claiming row was inserted, so each
claim only needs a link to the previous claim on the same value.

The "taken" state is encoded as an integer *term*: 1 (true), -1 (false), n (the state after claim n) or -n (its
negation). Each iteration replaces a row's terms with the terms of the claims they reference (pointer jumping).
This doubles the distance a term spans, so a dependency chain resolves in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.functions.sql import exprs
from keepline.operators.joins import lookup_join, prefilter_by_keys
from keepline.operators.keyed import union_by_name
from keepline.operators.ordered import scan_groups
from keepline.sources.scratch import materialize

_TRUE, _FALSE = 1, -1


def resolve_unique_conflicts(
    df: DataFrame, existing_df: DataFrame, order_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return `order_col` and `keys` for the rows that would be accepted if inserted sequentially.

    `order_col` must contain distinct integers. A row is rejected if an existing or previously inserted row has
    the same value in any of the `keys` columns; nulls never conflict. Rejected rows do not block later rows, so
    a row's outcome can depend on an arbitrarily long chain of earlier rows.
    """
    row_id_expr = f"2 + {len(keys)} * monotonically_increasing_id() AS _row"
    candidates_df = materialize(
        df.selectExpr(f"bigint({order_col}) AS {order_col}", *keys, row_id_expr)
    )
    term_cols = [f"_before_{i}" for i in range(len(keys))]
    ddl = (
        ", ".join(f"{c} bigint" for c in (order_col, "_row", *term_cols))
        + ", after array<bigint>, inserted boolean"
    )

    def propagate_terms(pending_df: DataFrame) -> DataFrame:
        sorted_df = pending_df.repartitionByRange(order_col).sortWithinPartitions(
            order_col
        )
        return materialize(sorted_df.mapInArrow(_range_sweep(), ddl))

    conflicts = materialize(
        _find_conflicting_rows(candidates_df, existing_df, order_col, keys, term_cols)
    )
    done = []
    latest = propagate_terms(
        _substitute_terms(
            conflicts, _key_claims(conflicts, len(keys)), order_col, term_cols
        )
    )
    is_unresolved = f"inserted IS NULL OR exists(after, term -> abs(term) != {_TRUE})"
    while not latest.filter("inserted IS NULL").isEmpty():
        claim_terms_df = union_by_name([*done, latest]).selectExpr(
            "_row", "posexplode(after) AS (key, term)"
        )
        claim_terms_df = claim_terms_df.selectExpr("_row + key AS claim", "term")
        done.append(latest.filter(f"NOT ({is_unresolved})"))
        latest = propagate_terms(
            _substitute_terms(
                latest.filter(is_unresolved), claim_terms_df, order_col, term_cols
            )
        )
    return candidates_df.join(
        union_by_name([*done, latest]).filter("NOT inserted"), "_row", "left_anti"
    ).drop("_row")


def _find_conflicting_rows(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    order_col: str,
    keys: Sequence[str],
    term_cols: list[str],
) -> DataFrame:
    """Return rows with an earlier claim on any key value, using the previous claim on each value as its term.

    Existing values are ordered before all candidate rows and always count as taken.
    """
    claim_dfs = []
    for i, key in enumerate(keys):
        non_null_df = candidates_df.filter(f"{key} IS NOT NULL")
        claim_dfs.append(
            non_null_df.selectExpr(
                key, order_col, "_row", f"_row + {i} AS claim", "false AS is_stored"
            )
        )
        existing_keys_df = prefilter_by_keys(
            existing_df.select(key).dropna(), non_null_df, [key]
        ).distinct()
        claim_dfs.append(
            existing_keys_df.selectExpr(key, f"{_TRUE}L AS claim", "true AS is_stored")
        )
    claims_df = union_by_name(claim_dfs).selectExpr("*", f"~{order_col} AS _turn")
    linked_df = scan_groups(
        claims_df, keys, ["is_stored", "_turn"], following={"previous": "claim"}
    )
    term_exprs = (
        f"max(IF(claim = _row + {i}, previous, {_FALSE})) AS {c}"
        for i, c in enumerate(term_cols)
    )
    return (
        linked_df.filter("previous IS NOT NULL")
        .groupBy(order_col, "_row")
        .agg(*exprs(*term_exprs))
    )


def _key_claims(df: DataFrame, num_keys: int) -> DataFrame:
    """Return one row per claim, with a term that references the claim itself."""
    return df.selectExpr(
        f"explode(sequence(_row, _row + {num_keys - 1})) AS claim"
    ).selectExpr("claim", "claim AS term")


def _substitute_terms(
    df: DataFrame, claim_terms_df: DataFrame, order_col: str, term_cols: list[str]
) -> DataFrame:
    """Replace each term with the term of its claim in `claim_terms_df`, preserving negation.

    Claims missing from the lookup belong to rows inserted without conflict, so they default to true.
    """
    result_df = df
    for term_col in term_cols:
        keyed_df, keys_df = (
            frame.selectExpr("*", f"abs({term_col}) AS claim")
            for frame in (result_df, df)
        )
        joined_df = lookup_join(
            keyed_df, claim_terms_df, ["claim"], order_col, keys_like=keys_df
        )
        term_expr = f"IF({term_col} > 0, 1, -1) * coalesce(term, {_TRUE}) AS {term_col}"
        result_df = joined_df.selectExpr(
            order_col, "_row", *(term_expr if c == term_col else c for c in term_cols)
        )
    return result_df


def _range_sweep() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that propagates terms through a range partition in a single pass.

    The function is nested so that it is pickled by value and executors don't need this package installed.
    """

    def simplify_or(terms: list[int]) -> int | None:
        """Reduce the logical OR of `terms` to a single term, or return None if that is not possible."""
        distinct_terms = set(terms) - {_FALSE}
        if _TRUE in distinct_terms or any(
            -term in distinct_terms for term in distinct_terms
        ):
            return _TRUE
        return None if len(distinct_terms) > 1 else max(distinct_terms, default=_FALSE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        claim_terms: dict[int, int] = {}
        for batch in batches:
            after_terms, inserted_flags = [], []
            for row_id, *terms in zip(
                *(column.to_pylist() for column in batch.columns[1:])
            ):
                before = [
                    (
                        claim_terms.get(term, term)
                        if term > 0
                        else -claim_terms.get(-term, -term)
                    )
                    for term in terms
                ]
                for i, taken in enumerate(before):
                    blocked = simplify_or(before[:i] + before[i + 1 :])
                    after = None if blocked is None else simplify_or([taken, -blocked])
                    claim_terms[row_id + i] = row_id + i if after is None else after
                after_terms.append(
                    [claim_terms[row_id + i] for i in range(len(before))]
                )
                inserted_flags.append(
                    {_TRUE: False, _FALSE: True}.get(simplify_or(before))
                )
            output_batch = batch.append_column(
                "after", pa.array(after_terms, pa.list_(pa.int64()))
            )
            yield output_batch.append_column(
                "inserted", pa.array(inserted_flags, pa.bool_())
            )

    return process_partition
