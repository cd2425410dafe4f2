"""Joins optimized for skewed keys and for small batches against large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.operators.sizing import is_broadcastable, get_shuffle_partitions
from keepline.operators.sketches import frequent_items

# At most this many keys can each account for 1% of the rows. Adaptive query execution handles milder skew.
MAX_HOT_KEYS = 100

# Salts are hash-partitioned, so use many small salt buckets per hot key to balance the load despite collisions.
SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the salt count for each key hash that would fill more than half of a shuffle partition on its own.

    Uses a fixed-size sketch in one pass over the key columns. Estimation errors affect balance, not correctness.
    """
    top_keys = frequent_items(df, key_hash, MAX_HOT_KEYS, 10 * MAX_HOT_KEYS).collect()
    partition_shares = {
        key: count / total * get_shuffle_partitions(df)
        for key, count, total in top_keys
    }
    return {
        key: math.ceil(SALTS_PER_PARTITION * share)
        for key, share in partition_shares.items()
        if share > 0.5
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key. `how` is left, inner, left_semi or left_anti.

    - If the lookup table is small, Spark broadcasts it automatically.
    - If `df` is small, its join keys prefilter the lookup table, so a micro-batch never shuffles a large table.
    - Otherwise hot keys are salted using `salt_by`, an expression that varies across rows with the same key,
      and the matching lookup row is replicated once per salt. The salt is a hash rather than a random
      number, so a retried task sends every row to the same partition.

    Pass `keys_like` to detect hot keys from a cheaper source with roughly the same keys as `df`.
    With `distinct`, `df` is deduplicated, reusing the join's shuffle if there is one.
    """

    def maybe_deduplicate(input_df: DataFrame, *partition_exprs: str) -> DataFrame:
        return (
            input_df.repartition(*map(expr, partition_exprs)).distinct()
            if distinct
            else input_df
        )

    on = list(on)
    if is_broadcastable(lookup_df):
        return maybe_deduplicate(df, salt_by).join(lookup_df, on, how)
    if is_broadcastable(df):
        return maybe_deduplicate(df, salt_by).join(
            prefilter_by_keys(lookup_df, df, on), on, how
        )

    key_hash = f"xxhash64({', '.join(on)})"
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key_hash)
    # Values that compare equal across types or under a collation hash differently, so their salts wouldn't match.
    key_types = df.select(*on).dtypes
    if (
        not hot_keys
        or key_types != lookup_df.select(*on).dtypes
        or any("collate" in data_type for _, data_type in key_types)
    ):
        return maybe_deduplicate(df, *on).join(lookup_df, on, how)
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    num_salts = f"coalesce(try_element_at(map({map_entries}), {key_hash}), 1)"
    salted_df = df.selectExpr(
        "*", f"CAST(pmod(xxhash64({salt_by}), {num_salts}) AS int) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return (
        maybe_deduplicate(salted_df, *on, "_salt")
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys present in a small `keys_df` before joining them.

    If `keys_df` is too large to broadcast, the filter would need its own shuffle, so `df` is returned unchanged.
    """
    if is_broadcastable(df) or not is_broadcastable(keys_df):
        return df
    return df.join(keys_df.select(*on), list(on), "left_semi")
