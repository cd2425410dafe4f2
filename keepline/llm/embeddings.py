"""Near-duplicate vector detection using LSH on binary codes, with verification in double precision.

Only the codes are shuffled to the LSH buckets. There, a confidence bound on each cosine estimate prunes nearly all
pairs, and full vectors are fetched only for the remaining candidates. A pair is counted only in the first band in
which it collides. Skewed buckets are split into tiles of bounded size, and each tile emits a count and one link
per vector, so no task ever outputs a full list of pairs.

A dense cluster of near-duplicates would still need a quadratic number of tiles. However, vectors within half the
threshold angle of a centroid (a `ball`) are all linked to each other, so their links are counted without pairwise
comparison, and they only need to be compared with vectors outside the cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, mode

from keepline.functions.sql import exprs
from keepline.llm.batches import make_batch_udf, get_offsets, make_struct_array
from keepline.llm.binary_codes import (
    LshBanding,
    Quantizer,
    error_bounds,
    estimate_cosines,
    record_dtype,
)
from keepline.llm.duplicates import with_connected_components, with_canonical_ids
from keepline.llm.tables import run_with_scratch_cleanup, checkpoint_to_scratch
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import empty

MIN_COSINE = 0.95
RECALL = 0.9999
SIGMAS = 5.0
BLOCK_VECTORS = 1024
LEAST_BAND_BITS = 3

_BUCKET = ["dimensions", "band", "bucket"]
_TILE = [*_BUCKET, "low_block", "high_block"]


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sigmas: float = SIGMAS,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link (vec_id, embedding) rows by cosine similarity. Other columns are ignored.

    Returns vec_id, n_links (number of directly linked vectors), component_id (minimum reachable id) and kept
    (whether vec_id equals component_id). Pairs below `min_cosine` are never linked. A pair exactly at the threshold
    is found with probability `recall`, closer pairs with higher probability, and identical vectors always. Vectors
    that are null, empty, zero, or contain a null or non-finite element are never linked, nor are pairs of different
    dimensions. Rows with the same id are deduplicated to the minimum embedding. Rows with a null id produce a
    single row with a null component.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")

    def job() -> DataFrame:
        encoded = _encode(vectors, seed)
        canonical_ids = checkpoint_to_scratch(
            with_canonical_ids(encoded.select("vec_id", "digest"), "vec_id")
        )
        copy_counts = (
            canonical_ids.filter("digest IS NOT NULL")
            .groupBy(col("original").alias("vec_id"))
            .count()
        )
        canonical_vectors = checkpoint_to_scratch(
            encoded.drop("digest").join(
                copy_counts.withColumnRenamed("count", "copies"), "vec_id"
            )
        )

        band_bits = max(
            LEAST_BAND_BITS,
            math.ceil(math.log2(1 + 2 * canonical_vectors.count() / block_vectors)),
        )
        banding = LshBanding.for_recall(band_bits, min_cosine, recall, seed)
        find_candidates = partial(
            _find_candidate_pairs, banding=banding, min_cosine=min_cosine, sigmas=sigmas
        )
        bucketed = _with_buckets(canonical_vectors, banding)
        dense_clusters = _find_dense_clusters(
            bucketed, canonical_vectors, min_cosine, block_vectors
        )
        tiles = _assign_tiles(
            bucketed.join(dense_clusters.select("vec_id", "ball"), "vec_id", "left"),
            block_vectors,
        )
        verified = _verify_candidates(
            _suspects(tiles, find_candidates),
            canonical_vectors,
            find_candidates,
            min_cosine,
        )
        matches = checkpoint_to_scratch(
            verified.union(dense_clusters.select("vec_id", "links", "ball"))
        )

        link_counts = matches.select("vec_id", "links").union(
            canonical_vectors.selectExpr("vec_id", "copies - 1")
        )
        link_totals = link_counts.groupBy(col("vec_id").alias("original")).agg(
            F.sum("links").alias("n_links")
        )
        components = with_connected_components(
            canonical_ids, "vec_id", matches.selectExpr("vec_id AS a", "root AS b")
        )
        return lookup_join(
            components, link_totals, ["original"], "vec_id", keys_like=canonical_ids
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "component_id",
            "vec_id = component_id AS kept",
        )

    return run_with_scratch_cleanup(vectors.sparkSession, job)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to double and scale each row to near 1 by a power of two, which is exact and keeps squares finite."""
    doubles = matrix.astype(float)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _encode(vectors: DataFrame, seed: int) -> DataFrame:
    """Return the embedding and dimensions per id, plus a digest and binary code for finite, nonzero vectors."""

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        return partial(_encode_batch, quantizers={}, seed=seed)

    deduplicated = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    embedding = coalesce(col("embedding").cast("array<double>"), array())
    quantize = make_batch_udf(
        "digest binary, code binary", make_encoder, chunk_size=2**20
    )
    encoded = deduplicated.withColumn("coded", quantize(embedding))
    return checkpoint_to_scratch(
        encoded.selectExpr(
            "vec_id", "embedding", "size(embedding) AS dimensions", "coded.*"
        )
    )


def _encode_batch(
    lists: pa.Array, quantizers: dict[int, Quantizer], seed: int
) -> pa.Array:
    digests = [None] * len(lists)
    codes = [None] * len(lists)
    lengths = np.diff(get_offsets(lists))
    for length in set(lengths.tolist()) - {0}:
        rows = np.flatnonzero(lengths == length)
        matrix = (
            lists.take(rows)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, length)
        )
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        matrix = _rescale_rows(matrix[is_valid])
        if length not in quantizers:
            quantizers[length] = Quantizer(length, seed)
        records = quantizers[length](
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
        for row, vector, record in zip(rows[is_valid], matrix, records):
            digests[row], codes[row] = (
                hashlib.blake2b(vector.tobytes(), digest_size=16).digest(),
                record.tobytes(),
            )
    return make_struct_array(
        digest=pa.array(digests, pa.binary()), code=pa.array(codes, pa.binary())
    )


def _unpack_codes(codes: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), record_dtype(dimensions))


def _with_buckets(canonical_vectors: DataFrame, banding: LshBanding) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(codes: pa.Array, dimensions: pa.Array) -> pa.Array:
        keys = np.empty((len(codes), banding.bands), np.int64)
        lengths = dimensions.to_numpy()
        for length in set(lengths.tolist()):
            keys[lengths == length] = banding.keys(
                _unpack_codes(codes.filter(lengths == length), length)
            )
        return pa.array(list(keys), pa.list_(pa.int64()))

    return checkpoint_to_scratch(
        canonical_vectors.select(
            "vec_id",
            "code",
            "dimensions",
            compute_buckets("code", "dimensions").alias("buckets"),
        )
    )


def _explode_buckets(bucketed: DataFrame) -> DataFrame:
    return bucketed.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (band, bucket)"
    )


def _dot_product(first: str, second: str) -> str:
    return f"reduce(zip_with({first}, {second}, (x, y) -> double(x) * y), 0D, (total, product) -> total + product)"


def _find_dense_clusters(
    bucketed: DataFrame,
    canonical_vectors: DataFrame,
    min_cosine: float,
    block_vectors: int,
) -> DataFrame:
    """Return vectors near a group's centroid, with their in-cluster `links` count and minimum cluster id (`ball`).

    Vectors are grouped by `crowd`: the most frequent minimum id among the skewed buckets that they fall into.
    """
    bucket_sizes = (
        _explode_buckets(bucketed)
        .groupBy(*_BUCKET)
        .agg(*exprs("count(*) AS size", "min(vec_id) AS crowd"))
    )
    skewed_buckets = checkpoint_to_scratch(
        bucket_sizes.filter(f"size >= {block_vectors}")
    )
    if skewed_buckets.isEmpty():
        return empty(bucketed.sparkSession, "vec_id long, links long, ball long")
    memberships = lookup_join(
        _explode_buckets(bucketed.drop("code")),
        skewed_buckets,
        _BUCKET,
        "vec_id",
        "inner",
    )
    assignments = (
        memberships.groupBy("vec_id")
        .agg(mode("crowd", deterministic=True).alias("crowd"))
        .join(canonical_vectors, "vec_id")
    )
    max_abs_expr = "array_repeat(double(greatest(array_max(embedding), -array_min(embedding))), dimensions)"
    scaled_expr = f"zip_with(embedding, {max_abs_expr}, (x, most) -> x / most) AS own"
    scaled_vectors = checkpoint_to_scratch(
        assignments.selectExpr("vec_id", "copies", "crowd", scaled_expr)
    )

    dimension_means = (
        scaled_vectors.selectExpr("crowd", "posexplode(own)")
        .groupBy("crowd", "pos")
        .agg(expr("avg(col) AS mean"))
    )
    centroids = checkpoint_to_scratch(
        dimension_means.groupBy("crowd").agg(
            expr("sort_array(collect_list(struct(pos, mean))).mean AS centre")
        )
    )
    min_centroid_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    is_close = f"{_dot_product('own', 'centre')} > {min_centroid_cosine!r}D * sqrt({_dot_product('own', 'own')} * {_dot_product('centre', 'centre')})"
    members = checkpoint_to_scratch(
        lookup_join(scaled_vectors, centroids, ["crowd"], "vec_id")
        .filter(is_close)
        .select("vec_id", "copies", "crowd")
    )
    cluster_totals = members.groupBy("crowd").agg(
        *exprs("sum(copies) AS total", "min(vec_id) AS ball")
    )
    return lookup_join(members, cluster_totals, ["crowd"], "vec_id").selectExpr(
        "vec_id", "total - copies AS links", "ball"
    )


def _assign_tiles(bucketed: DataFrame, block_vectors: int) -> DataFrame:
    """Emit each code once per band or, in a skewed bucket, once per block that its own block is compared with.

    The largest dense cluster in a skewed bucket gets dedicated (`closed`) blocks, which need no comparison with
    each other. The remaining (`open`) blocks are numbered first.
    """
    members = _explode_buckets(bucketed)
    largest_cluster_expr = "max(IF(ball IS NULL, NULL, struct(count, ball))) AS core"
    bucket_sizes = (
        members.groupBy(*_BUCKET, "ball")
        .count()
        .groupBy(*_BUCKET)
        .agg(*exprs("sum(count) AS size", largest_cluster_expr))
    )
    skewed_buckets = bucket_sizes.filter(f"size >= {block_vectors}").selectExpr(
        *_BUCKET,
        "core.ball AS core_ball",
        f"1 + (size - coalesce(core.count, 0)) DIV {block_vectors} AS open",
        f"1 + core.count DIV {block_vectors} AS closed",
    )
    with_block_counts = lookup_join(
        members, checkpoint_to_scratch(skewed_buckets), _BUCKET, "vec_id"
    ).fillna({"open": 1, "closed": 0})
    block_pairs = with_block_counts.selectExpr(
        "*",
        "IF(ball = core_ball, open + pmod(xxhash64(vec_id), closed), pmod(xxhash64(vec_id), open)) AS block",
        "explode(sequence(0L, IF(ball = core_ball, open, open + closed) - 1)) AS other",
    )
    block_exprs = (
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "block",
    )
    return block_pairs.selectExpr(
        *_BUCKET, *block_exprs, "vec_id", "coalesce(ball, vec_id) AS ball", "code"
    )


PairFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def _find_candidate_pairs(
    tile: pa.Table, banding: LshBanding, min_cosine: float, sigmas: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose upper confidence bound reaches the threshold, excluding pairs counted elsewhere."""
    dimensions, band, _, low_block, high_block = (
        tile[name][0].as_py() for name in _TILE
    )
    records = _unpack_codes(tile["code"], dimensions)
    ids = tile["vec_id"].to_numpy()
    block = tile["block"].to_numpy()
    stored = np.flatnonzero(block == low_block)
    queries = np.flatnonzero(block == high_block)
    thresholds = min_cosine - error_bounds(
        records[stored], records[queries], min_cosine, sigmas
    )
    rows, columns = np.nonzero(
        estimate_cosines(records[stored], records[queries]) >= thresholds[:, None]
    )
    pairs = np.stack([stored[rows], queries[columns]])
    if low_block == high_block:
        pairs = pairs[:, ids[pairs[0]] < ids[pairs[1]]]
    if pairs.size:
        for keys in (tile["ball"].to_numpy(), *banding.keys(records).T[:band]):
            pairs = pairs[:, keys[pairs[0]] != keys[pairs[1]]]
    return pairs[0], pairs[1]


def _suspects(tiles: DataFrame, undecided: PairFinder) -> DataFrame:
    """Filter each tile to the rows that belong to a candidate pair."""

    def select_candidate_rows(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*undecided(tile)))

    return tiles.groupBy(*_TILE).applyInArrow(select_candidate_rows, tiles.schema)


def _verify_candidates(
    candidates: DataFrame,
    canonical_vectors: DataFrame,
    undecided: PairFinder,
    min_cosine: float,
) -> DataFrame:
    """Return, per tile, each linked vector's verified `links` count (including exact copies) and component `root`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        first, second = undecided(tile)
        matrix = _rescale_rows(
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        norms = np.linalg.norm(matrix, axis=1)
        dot_products = np.empty(len(first))
        bounds = np.flatnonzero(np.diff(first, prepend=-1, append=-1))
        for start, end in zip(bounds, bounds[1:]):
            dot_products[start:end] = matrix[second[start:end]] @ matrix[first[start]]
        is_link = dot_products / (norms[first] * norms[second]) >= min_cosine
        edges = np.concatenate([first[is_link], second[is_link]]), np.concatenate(
            [second[is_link], first[is_link]]
        )
        link_counts = np.bincount(
            edges[0], tile["copies"].to_numpy()[edges[1]], len(tile)
        ).astype(np.int64)
        ids = tile["vec_id"].to_numpy()
        return pa.table(
            {
                "vec_id": ids,
                "links": link_counts,
                "root": ids[_find_component_roots(len(tile), *edges)],
            }
        ).filter(link_counts > 0)

    candidate_vectors = candidates.join(
        canonical_vectors.select("vec_id", "embedding", "copies"), "vec_id"
    )
    return candidate_vectors.groupBy(*_TILE).applyInArrow(
        verify_tile, "vec_id long, links long, root long"
    )


def _find_component_roots(
    num_rows: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using tree hooking and pointer jumping."""
    roots = np.arange(num_rows)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
