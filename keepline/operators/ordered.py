"""Row numbers, running totals and lead values, without moving a whole table or skewed group into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from keepline.functions.sql import exprs
from keepline.sources.scratch import materialize

# Distinct integers that differ only in their low 16 bits form a block of at most 65,536 rows.
BLOCK_BITS = 16
MAX_COLLECTED_BLOCKS = 1024


def number_rows(
    df: DataFrame, order_col: str, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at `after + 1` and ordered by `order_col`.

    `order_col` must hold distinct integers. The input is scanned twice, once for that column only.
    """
    prefix_sums = _exclusive_prefix_sum(
        df.selectExpr("*", f"{order_col} AS _position", "1L AS _weight")
    )
    return prefix_sums.selectExpr(
        "* EXCEPT (_position, _weight, _before)",
        f"_before + {after + 1}L AS {output_col}",
    )


def _exclusive_prefix_sum(df: DataFrame) -> DataFrame:
    """Add `_before`, the total `_weight` of all rows with a smaller `_position`.

    Each block is summed independently, then offset by the total of the preceding blocks. The offsets are
    themselves a prefix sum over positions 16 bits shorter, so the recursion is at most four levels deep.
    """
    blocked_df = df.selectExpr("*", f"shiftright(_position, {BLOCK_BITS}) AS _block")
    block_totals = blocked_df.groupBy("_block").agg(F.expr("sum(_weight) AS _weight"))
    collected_blocks = block_totals.orderBy("_block").take(MAX_COLLECTED_BLOCKS + 1)
    if len(collected_blocks) > MAX_COLLECTED_BLOCKS:
        prefix_sums = _exclusive_prefix_sum(
            materialize(block_totals.withColumnRenamed("_block", "_position"))
        )
        offsets_df = prefix_sums.selectExpr("_position AS _block", "_before AS _start")
    else:
        offsets = accumulate((weight for _, weight in collected_blocks), initial=0)
        values_sql = (
            ", ".join(
                f"({block}L, {offset}L)"
                for (block, _), offset in zip(collected_blocks, offsets)
            )
            or "(0L, 0L)"
        )
        offsets_df = broadcast(
            df.sparkSession.sql(f"VALUES {values_sql} AS starts(_block, _start)")
        )
    running_sum = "sum(_weight) OVER (PARTITION BY _block ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    return blocked_df.join(offsets_df, "_block").selectExpr(
        "* EXCEPT (_block, _start)", f"_start + {running_sum} - _weight AS _before"
    )


def scan_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lead (next-row) values within groups of any size.

    `totals` and `following` map new column names to expressions. Running totals include the current row and
    treat nulls as zero. `order_cols` must uniquely identify each row within its group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned by the group and order
    columns, so a skewed group spans many partitions. Each partition is scanned independently, then adjusted with
    values carried across its boundaries. These take at most two rows per partition, so they are safe to broadcast.
    """
    totals, following = totals or {}, following or {}
    group_sql = ", ".join(group_cols)
    order_sql = ", ".join(order_cols)
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )

    group_window = f"PARTITION BY {group_sql} ORDER BY _slice"
    preceding_window = (
        f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    boundary_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(
            *exprs(*(f"sum({expr}) AS {name}" for name, expr in totals.items())),
            *exprs(
                *(
                    f"min_by({expr}, struct({order_sql})) AS {name}"
                    for name, expr in following.items()
                )
            ),
        )
        .selectExpr(
            f"struct({group_sql}, _slice) AS _edge",
            f"count(*) OVER (PARTITION BY {group_sql}) AS _slices",
            *(
                f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
                for name in totals
            ),
            *(
                f"lead({name}) OVER ({group_window}) AS _carried_{name}"
                for name in following
            ),
        )
        .filter("_slices > 1")
    )

    local_window = f"PARTITION BY {group_sql}, _slice ORDER BY {order_sql}"
    return partitioned_df.join(
        broadcast(boundary_df), F.expr(f"struct({group_sql}, _slice) = _edge"), "left"
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce(sum({expr}) OVER ({local_window} ROWS UNBOUNDED PRECEDING), 0)"
            f" + coalesce(_carried_{name}, 0) AS {name}"
            for name, expr in totals.items()
        ),
        *(
            f"IF(lead(true) OVER ({local_window}), lead({expr}) OVER ({local_window}), _carried_{name}) AS {name}"
            for name, expr in following.items()
        ),
    )
