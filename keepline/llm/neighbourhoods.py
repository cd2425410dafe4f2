"""Group documents that share a blocking key into bounded-size tiles without enumerating pairs.

One document is chosen as the leader of each key, and the documents of all keys with the same leader form a
neighbourhood. Documents that share a key therefore share a neighbourhood, but a document that shares a thousand
keys with its near-duplicate is still shuffled only once.

Large neighbourhoods are hash-partitioned into blocks, with the leader replicated to each block. Members found to
be connected to the leader need no further comparison with each other, so a cluster of near-duplicates takes
linear work. Only the unmatched members, those not connected to the leader, are then compared against every
block. Tiles emit one link per document rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, struct, when, xxhash64

from keepline.llm.tables import checkpoint_to_scratch
from keepline.operators.joins import lookup_join
from keepline.operators.sizing import get_shuffle_partitions


class Groups:
    """Tracks the connected components of a tile's rows. With `sides`, only rows on opposite sides are compared."""

    def __init__(self, labels: np.ndarray, sides: np.ndarray | None = None):
        self.labels = labels.copy()
        self._sides = sides

    def unsettled(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates not yet connected to `row`, restricted to the opposite side if sides are set."""
        candidates = candidates[self.labels[candidates] != self.labels[row]]
        return (
            candidates
            if self._sides is None
            else candidates[self._sides[candidates] != self._sides[row]]
        )

    def link(self, row: int, matched_rows: np.ndarray) -> None:
        """Merge the components of `matched_rows` into the component of `row`."""
        for label in set(self.labels[matched_rows].tolist()):
            self.labels[self.labels == label] = self.labels[row]


TileJoin = Callable[[pa.Table, Groups], None]


def spanning_links(
    postings: DataFrame, payloads: DataFrame, join_tile: TileJoin, block_weight: int
) -> DataFrame:
    """Return links (a, b) spanning the components that `join_tile` finds among documents that share a key.

    `postings` has doc_id, key, `weight` (the document's contribution to block size) and `rank`. The document with
    the minimum rank is the key's leader, and keys with only null ranks are ignored. `payloads` has doc_id, `size`
    and any other columns needed by `join_tile`, which receives its rows sorted by ascending size.
    """
    members = _assign_blocks(postings, block_weight)
    total_weight = members.select(F.sum("weight")).first()[0] or 0
    n_tiles = max(get_shuffle_partitions(members), 2 * total_weight // block_weight)
    payload_columns = payloads.columns

    def join_blocks(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        ids = tile["doc_id"].to_numpy()
        is_first = np.append(True, ids[1:] != ids[:-1])
        groups = Groups(ids[is_first])
        join_tile(tile.select(payload_columns).filter(is_first), groups)
        root_by_id = dict(zip(ids[is_first].tolist(), groups.labels.tolist()))
        roots, leader_roots = (
            np.array([root_by_id[doc_id] for doc_id in tile[name].to_pylist()])
            for name in ("doc_id", "leader")
        )
        resolved_roots = np.where(
            roots == leader_roots, tile["leader"].to_numpy(), roots
        )
        return tile.select(
            ["leader", "doc_id", "weight", "blocks", "block"]
        ).append_column("root", pa.array(resolved_roots))

    def join_unmatched(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        groups = Groups(tile["root"].to_numpy(), tile["straggles"].to_numpy())
        join_tile(tile.select(payload_columns), groups)
        return (
            pa.table({"a": tile["root"], "b": groups.labels})
            .group_by(["a", "b"])
            .aggregate([])
        )

    tiled_members = members.join(payloads, "doc_id").withColumn(
        "tile", pmod(xxhash64("leader", "block"), n_tiles)
    )
    schema = "leader long, doc_id long, weight long, blocks long, block long, root long"
    member_roots = checkpoint_to_scratch(
        tiled_members.groupBy("tile").applyInArrow(join_blocks, schema)
    )
    links = member_roots.selectExpr("doc_id AS a", "root AS b")
    unmatched = member_roots.filter("blocks > 1 AND root != leader")
    if unmatched.isEmpty():
        return links
    unmatched_tiles = _build_straggler_tiles(
        member_roots.filter("blocks > 1"), unmatched, block_weight
    ).join(payloads, "doc_id")
    return links.union(
        unmatched_tiles.groupBy("leader", "block", "batch").applyInArrow(
            join_unmatched, "a long, b long"
        )
    )


def _count_blocks(members: DataFrame, block_weight: int, output_col: str) -> DataFrame:
    count_expr = (
        f"least(1 + sum(weight) DIV {block_weight}, 1 + count(*) DIV 4) AS {output_col}"
    )
    return members.groupBy("leader").agg(expr(count_expr))


def _assign_blocks(postings: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per (leader, block, doc_id). Checkpointing `leaders` lets Spark split the skewed join."""
    candidate = when(col("rank").isNotNull(), struct("rank", "doc_id"))
    key_stats = postings.groupBy("key").agg(
        F.min(candidate)["doc_id"].alias("leader"), count("*").alias("n")
    )
    leaders = checkpoint_to_scratch(
        key_stats.filter("n > 1 AND leader IS NOT NULL").drop("n")
    )
    members = checkpoint_to_scratch(
        postings.join(leaders, "key")
        .selectExpr("leader", "doc_id", "bigint(weight)")
        .distinct()
    )
    block_counts = _count_blocks(members, block_weight, "blocks").filter("blocks > 1")
    members_with_counts = lookup_join(
        members, block_counts, ["leader"], "doc_id"
    ).fillna({"blocks": 1})
    blocks_expr = "IF(doc_id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return members_with_counts.selectExpr("*", f"explode({blocks_expr}) AS block")


def _build_straggler_tiles(
    members: DataFrame, unmatched: DataFrame, block_weight: int
) -> DataFrame:
    """Hash-partition unmatched members into batches and pair each batch with every block in its neighbourhood."""
    batch_counts = checkpoint_to_scratch(
        _count_blocks(unmatched, block_weight, "batches")
    )
    common_columns = ("leader", "doc_id", "root")
    replicated_unmatched = lookup_join(
        unmatched, batch_counts, ["leader"], "doc_id", "inner"
    ).selectExpr(
        *common_columns,
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(doc_id), batches) AS batch",
        "true AS straggles",
    )
    replicated_members = lookup_join(
        members, batch_counts, ["leader"], "doc_id", "inner"
    ).selectExpr(
        *common_columns,
        "block",
        "explode(sequence(0L, batches - 1)) AS batch",
        "false AS straggles",
    )
    return replicated_unmatched.union(replicated_members)
