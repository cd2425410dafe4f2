"""Approximate frequent items in a single pass at full scan parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keepline.functions.sql import exprs

# Task sketches are merged in this many groups first, so that no single task has to merge them all.
SKETCH_GROUPS = 256


def frequent_items(
    df: DataFrame, item_expr: str, listed: int, tracked: int
) -> DataFrame:
    """Estimate the `listed` most frequent values of an expression as (item, count, total) with a fixed-size sketch."""
    sketches = (
        df.selectExpr(
            f"{item_expr} AS item",
            f"pmod(spark_partition_id(), {SKETCH_GROUPS}) AS sketch_group",
        )
        .groupBy("sketch_group")
        .agg(
            *exprs(
                "count(*) AS total",
                f"approx_top_k_accumulate(item, {tracked}) AS sketch",
            )
        )
    )
    # Group by a constant: in a global aggregate, empty partitions emit empty sketches, which Spark can't merge.
    return (
        sketches.groupBy(lit(True))
        .agg(
            *exprs(
                "sum(total) AS total",
                f"approx_top_k_combine(sketch, {tracked}) AS sketch",
            )
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {listed}))", "total")
    )
