"""Tests that binary codes estimate cosine similarity within bounds and near-duplicate links match brute force."""

import numpy as np
import pyarrow as pa
import pytest

from keepline.llm import binary_codes, embeddings
from tests.llm import brute_force
from tests.support.compare import collect_by_key
from tests.support.early import early_fixture
from tests.support.sessions import with_fixed_partitions


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_cosine_estimates_are_unbiased_across_rotations_and_within_bounds(cosine):
    axis = np.eye(1, 20)
    pair = np.vstack(
        [axis, make_vectors_at_cosines(axis, cosine, np.random.default_rng(0))]
    )
    codes = [binary_codes.Quantizer(20, seed)(pair) for seed in range(400)]
    errors = np.array(
        [
            binary_codes.estimate_cosines(code_pair[:1], code_pair[1:]).item() - cosine
            for code_pair in codes
        ]
    )
    bounds = np.array(
        [
            binary_codes.error_bounds(code_pair[:1], code_pair[1:], cosine, 4).item()
            for code_pair in codes
        ]
    )
    assert abs(errors.mean()) < 3 * errors.std() / 20
    assert (np.abs(errors) <= bounds).all() and bounds.mean() < 5 * errors.std()


def test_lsh_banding_meets_target_recall_across_band_widths():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((4000, 64)))
    quantize = binary_codes.Quantizer(64, 0)
    codes = quantize(vectors), quantize(make_vectors_at_cosines(vectors, 0.95, rng))
    for bits in (4, 20):
        keys = map(binary_codes.LshBanding.for_recall(bits, 0.95, 0.99, 0).keys, codes)
        assert np.equal(*keys).any(axis=1).mean() >= 0.985


def make_edge_case_vectors():
    """Build pairs on both sides of the threshold, plus a cluster of near and exact duplicates with half the rows."""
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((100, 48)))
    cluster = make_vectors_at_cosines(
        np.tile(base_vectors[0], (150, 1)), rng.uniform(0.955, 0.999, 150), rng
    )
    near_threshold = 7 * make_vectors_at_cosines(
        base_vectors, [0.94, 0.94999, 0.95001, 0.96] * 25, rng
    )
    return np.vstack([base_vectors, near_threshold, cluster, cluster[[0] * 50]]).astype(
        np.float32
    )


INVALID_VECTORS = [
    None,
    [],
    [0.0] * 48,
    [0.0] * 48,
    [1.0, None],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]
VECTORS = make_edge_case_vectors()


@early_fixture
def found(spark):
    session = with_fixed_partitions(spark, 3, broadcasts=False)
    rows = [
        *enumerate(VECTORS.tolist() + INVALID_VECTORS),
        (5, VECTORS[5].tolist()),
        (None, VECTORS[0].tolist()),
    ]
    rows += [(-1, [3e38, 3e38]), (-2, [1e-30, 1.1e-30]), (-3, [1.0, 1.0, 0.0])]
    ids, values = zip(*rows)
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(values, pa.list_(pa.float32())),
            "digest": ids,
        }
    )
    return collect_by_key(
        embeddings.near_duplicates(session.createDataFrame(table), block_vectors=64),
        "vec_id",
    )


def test_link_counts_and_components_match_brute_force(found):
    normalized = normalize_vectors(VECTORS.astype(float))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = brute_force.connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    assert [tuple(found[n].values()) for n in components] == [
        (n, adjacency[n].sum(), c, n == c) for n, c in components.items()
    ]


def test_tile_row_count_is_linear_for_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    row_counts = []
    original_suspects = embeddings._suspects

    def suspects_spy(tiles, undecided):
        row_counts.append(tiles.filter("band = 0").count())
        return original_suspects(tiles, undecided)

    monkeypatch.setattr(embeddings, "_suspects", suspects_spy)
    cluster = make_vectors_at_cosines(np.tile(np.eye(1, 48), (1500, 1)), 0.9999, rng)
    table = pa.table({"vec_id": range(len(cluster)), "embedding": cluster.tolist()})

    result = embeddings.near_duplicates(spark.createDataFrame(table), block_vectors=50)
    assert result.select("n_links", "component_id").distinct().collect() == [(1499, 0)]
    assert row_counts == [len(cluster)]


def test_invalid_vectors_and_null_ids_have_no_links(found):
    assert all(
        found[n]["kept"] and not found[n]["n_links"]
        for n in len(VECTORS) + np.arange(len(INVALID_VECTORS))
    )
    assert (found[None]["n_links"], found[None]["component_id"]) == (0, None)


def test_matching_ignores_magnitude_and_requires_same_dimension(found):
    assert [found[n]["component_id"] for n in (-1, -2, -3)] == [-2, -2, -3]
