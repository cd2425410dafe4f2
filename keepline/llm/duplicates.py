"""Build duplicate groups from exact matches and links between canonical records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from keepline.llm.batches import sanitize_text
from keepline.llm.tables import hint_hash_join_if_fits
from keepline.operators.components import connected_components
from keepline.operators.joins import lookup_join


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest (truncated SHA-256) of the sanitized text."""
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def with_canonical_ids(df: DataFrame, key: str) -> DataFrame:
    """Add `original`, the minimum `key` with the same `digest`. A row with a null digest gets its own key."""
    by_digest = df.filter("digest IS NOT NULL").groupBy("digest")
    digest_stats = by_digest.agg(F.min(key).alias("original"), count(key).alias("n"))
    joined = lookup_join(df, digest_stats.filter("n > 1").drop("n"), ["digest"], key)
    return joined.withColumn(
        "original", when(col(key).isNotNull(), coalesce("original", key))
    )


def fetch_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Fetch one full row of `docs` for each (doc_id, digest) in `selected_keys`. Texts are shuffled only once."""
    join_keys = ["doc_id", "digest"]
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        text_digest("text").alias("digest"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.join(
            hint_hash_join_if_fits(selected_keys.select(*join_keys)), join_keys
        )
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def fetch_texts(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Like `fetch_rows`, but return only doc_id and the sanitized text."""
    return fetch_rows(
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text")),
        selected_keys,
    )


def with_connected_components(df: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `original` reachable from the row's own through the links (a, b)."""
    node_components = connected_components(links)
    component_ids = node_components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    components = lookup_join(
        node_components, component_ids, ["component"], "node"
    ).selectExpr("node AS original", "component_id")
    joined = lookup_join(df, components, ["original"], key)
    return joined.withColumn("component_id", coalesce("component_id", "original"))
