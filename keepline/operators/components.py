"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.operators.joins import lookup_join
from keepline.sources.scratch import materialize

# Target number of edges per task, and the chunk size for computing local components.
LOCAL_EDGES = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the undirected edge list (a, b), ignoring self-loops.

    Each component is labelled with an arbitrary member node. Each step merges every node into the lowest-hash
    node it is connected to within any one task, so its neighbours are always candidates. The graph shrinks
    by a constant factor on average, so even a path graph converges in a logarithmic number of steps. As the
    graph shrinks, each task processes a larger share of it.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while edge_count := edges.count():
        mapping = _choose_targets(
            edges.repartition(1 + edge_count // LOCAL_EDGES), step=len(mappings)
        )
        mappings.append(mapping)
        # A single task processed all edges at once, so no edges remain between different targets.
        if edge_count < LOCAL_EDGES:
            break
        for endpoint, other in (("a", "b"), ("b", "a")):
            targets = mapping.withColumnRenamed("node", endpoint)
            edges = lookup_join(edges, targets, [endpoint], other, "inner").selectExpr(
                f"component AS {endpoint}", other
            )
        edges = _normalize_edges(edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        final_labels = labels.toDF("component", "final")
        joined_df = lookup_join(mappings.pop(), final_labels, ["component"], "node")
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_targets(edges: DataFrame, step: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({step}, a) AS rank_a", f"xxhash64({step}, b) AS rank_b"
    )
    candidates = ranked_edges.mapInArrow(
        _make_local_targets_fn(), f"node {node_type}, rank bigint, target {node_type}"
    )
    return materialize(
        candidates.groupBy("node").agg(
            expr("min(struct(rank, target)).target AS component")
        )
    )


def _make_local_targets_fn() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function. Nested functions are pickled by value, so executors don't need this package."""

    def find_local_components(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
        _, first_idx, node_ids = np.unique(
            endpoints.dictionary_encode().indices,
            return_index=True,
            return_inverse=True,
        )
        rank_order = np.argsort(ranks[first_idx], kind="stable")
        src = np.argsort(rank_order)[node_ids]
        first_idx = first_idx[rank_order]
        dst = np.roll(src, len(edges))
        roots = np.arange(len(first_idx))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
        root_idx = first_idx[roots]
        return pa.record_batch(
            {
                "node": endpoints.take(first_idx),
                "rank": ranks[root_idx],
                "target": endpoints.take(root_idx),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LOCAL_EDGES:
                yield find_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_local_components(pa.Table.from_batches(buffer))

    return process_partition
