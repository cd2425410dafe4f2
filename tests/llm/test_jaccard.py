"""Tests that the Jaccard similarity join finds the same clusters as a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import jaccard
from keepline.llm.neighbourhoods import Groups
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_by_key
from tests.support.early import early_fixture
from tests.support.sessions import with_fixed_partitions


def make_shingle_table(shingle_sets):
    return pa.table(
        {
            "size": [len(s) for s in shingle_sets],
            "shingles": [sorted(s) for s in shingle_sets],
        }
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 60, 80, 100]),
)
def test_prefix_filter_has_no_false_negatives(shingle_sets, percent):
    shingle_sets = sorted(shingle_sets, key=len)
    index = jaccard.PrefixIndex(make_shingle_table(shingle_sets), percent)
    for row, probe in enumerate(shingle_sets):
        candidates = index.candidates(row, Groups(np.arange(len(shingle_sets))))
        expected = {
            n
            for n, other in enumerate(shingle_sets[:row])
            if 100 * len(probe & other) >= percent * len(probe | other)
        }
        assert set(index.verified(row, candidates)) == expected


def test_prefix_is_extended_only_when_it_reduces_verifications():
    dissimilar_sets = [{0, *range(100 * n, 100 * n + 99)} for n in range(1, 30)]
    index = jaccard.PrefixIndex(make_shingle_table(dissimilar_sets), 80)
    groups = Groups(np.arange(29))
    assert index.choose_matches(28, np.ones(28)) == 2
    assert not len(index.candidates(28, groups))
    assert (
        jaccard.PrefixIndex(make_shingle_table([range(100)] * 2), 80).choose_matches(
            1, np.array([12])
        )
        == 1
    )


def make_edge_case_texts():
    """Build a large near-threshold cluster, a transitive chain, exact duplicates, borderline pairs and edge cases."""
    generator = TextGenerator(1)
    cluster_words = generator.words(120)
    chain_words = generator.words(500)
    numbered_words = [f"w{n}" for n in range(14)]
    long_doc_words = generator.words(20_000)
    all_texts = [
        generator.edited(cluster_words, generator.choice([1, 2, 2, 3]))
        for _ in range(90)
    ]
    all_texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)
    ]
    all_texts += ["same text again"] * 60 + ["SAME\ttext  AGAIN\n", "ÉCOLE", "école"]
    all_texts += [
        " ".join(numbered_words[:length]) for length in (4, 5, 7, 8, 9, 12, 14)
    ]
    all_texts += [
        " ".join(long_doc_words),
        generator.edited(long_doc_words, 100),
        *EDGE_CASE_TEXTS * 2,
        *(generator.prose(40) for _ in range(30)),
    ]
    generator.shuffle(all_texts)
    return {7 * n - 300: text for n, text in enumerate(all_texts)} | {
        2**63 - 1: "same text again"
    }


TEXTS = make_edge_case_texts()


@early_fixture
def groups(spark):
    session = with_fixed_partitions(spark, 3, broadcasts=False)
    rows = [
        *TEXTS.items(),
        *list(TEXTS.items())[:40],
        (None, "same text again"),
        (None, None),
    ]
    conflicting_columns = {
        name: ["x"] * len(rows) for name in ("digest", "component_id", "size")
    }
    return collect_by_key(
        jaccard.cluster_near_duplicates(
            make_documents_df(session, rows, **conflicting_columns), block_shingles=1500
        ),
        "doc_id",
    )


def test_clusters_match_brute_force_when_spanning_many_tiles(groups):
    actual = {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in groups.items()
        if doc_id is not None
    }
    assert actual == brute_force.jaccard_groups(TEXTS)


def test_rows_with_null_id_have_no_component(groups):
    assert groups[None]["component_id"] is None


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard.cluster_near_duplicates(make_documents_df(spark, {}), percent=0)
