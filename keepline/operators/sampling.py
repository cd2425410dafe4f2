"""Reproducible random sampling with an exact sample size."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, log2, shiftrightunsigned, xxhash64


def sample_rows(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest hashes of the seed and unique key, so the result is independent of row
    order and file layout. A first pass builds a histogram of hash bit lengths. This gives a threshold that at
    most about twice `size` rows pass, regardless of the number of tasks, and only those rows are sorted.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 1)
    hash_bits = floor(log2(row_hash + 1.0))
    histogram = sorted(df.groupBy(hash_bits).count().collect())
    thresholds = (
        bits
        for (bits, _), total in zip(
            histogram, accumulate(count for _, count in histogram)
        )
        if total >= size
    )
    return (
        df.filter(hash_bits <= next(thresholds, 64))
        .orderBy(row_hash, key_col)
        .limit(size)
    )
