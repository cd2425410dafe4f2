"""Feature vectors for MLlib."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def feature_array(features: Iterable[str]) -> str:
    """Build an array of doubles from feature expressions, replacing nulls with zero."""
    return f"array({', '.join(f'coalesce(CAST({feature} AS double), 0)' for feature in features)})"


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert the `features` array column to the vector type that MLlib estimators expect."""
    return df.withColumn("features", array_to_vector(col("features")))
