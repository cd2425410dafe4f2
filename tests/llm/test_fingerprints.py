"""Tests that fingerprint similarity tracks full-text edit distance and clusters use only verified links."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import fingerprints
from keepline.llm.batches import code_points
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_by_key, collect_rows
from tests.support.sessions import max_rows_per_task, with_fixed_partitions


def compute_fingerprints(texts):
    buffer = b"".join(fingerprints.fingerprint_batch(pa.array(texts)).to_pylist())
    return np.frombuffer(buffer, np.uint8).reshape(len(texts), -1)


def add_typos(text, count, generator):
    for _ in range(count):
        pos = generator.randrange(len(text))
        text = (
            text[:pos] + generator.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
        )
    return text


def test_similarity_decreases_with_edit_count_and_tolerates_shifts():
    generator = TextGenerator(4)
    texts = [generator.prose(200) for _ in range(40)]
    similarities = [
        (
            compute_fingerprints(texts)
            == compute_fingerprints([add_typos(t, n, generator) for t in texts])
        ).mean()
        for n in (0, 1, 5, 25, 400)
    ]
    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.9 and similarities[-1] < 0.2


def test_fingerprint_weights_start_and_end_of_text_equally():
    generator = TextGenerator(5)
    texts = [generator.prose(300)[:1500] for _ in range(40)]
    for edited_texts in (
        [text[:1000] + "z" * 500 for text in texts],
        [text[:1000] for text in texts],
    ):
        assert (
            0.55
            < (compute_fingerprints(texts) == compute_fingerprints(edited_texts)).mean()
            < 0.75
        )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(0, 6))
def test_edit_distance_check_matches_brute_force(source, target, max_edits):
    expected = brute_force.edit_distance(source, target) <= max_edits
    assert (
        fingerprints.is_within_edit_distance(
            code_points(source), code_points(target), max_edits
        )
        == expected
    )


def test_edit_distance_check_is_exact_for_long_texts_with_many_edits():
    generator = TextGenerator(7)
    text = generator.prose(80)
    # The corrupted copies are synthetic test data.
    for copy in (
        add_typos(text, 60, generator),
        text[50:] + "x" * 40,
        text[:200] + text[290:],
        generator.prose(75),
    ):
        distance = brute_force.edit_distance(text, copy)
        for pair in (
            (code_points(text), code_points(copy)),
            (code_points(copy), code_points(text)),
        ):
            assert fingerprints.is_within_edit_distance(
                *pair, distance
            ) and not fingerprints.is_within_edit_distance(*pair, distance - 1)


@pytest.mark.parametrize("length", [50, 500, 5000])
def test_banding_tolerates_ten_percent_edit_rate_across_lengths(length):
    generator = TextGenerator(8)
    texts = [generator.prose(length // 3)[:length] for _ in range(200)]
    # The typos are synthetic test data.
    copies = [add_typos(text, length // 10, generator) for text in texts]
    original_keys, copy_keys = (
        np.array(fingerprints.band_batch(pa.array(batch)).to_pylist())
        for batch in (texts, copies)
    )
    assert (original_keys == copy_keys).any(axis=1).mean() >= 0.95
    assert (original_keys[1:] == copy_keys[:-1]).any(axis=1).mean() <= 0.05


def test_fingerprint_is_independent_of_other_rows(spark):
    fingerprinted = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2)).withColumn(
        "print", fingerprints.fingerprint("text")
    )
    rows = collect_rows(
        fingerprinted.withColumn(
            "same", fingerprints.fingerprint_similarity("print", "print")
        )
    )
    assert all(
        row["print"] == compute_fingerprints([row["text"] or ""]).tobytes()
        and row["same"] == 1
        for row in rows
    )
    assert len({row["print"] for row in rows}) == len(EDGE_CASE_TEXTS) - 1


def test_clusters_only_texts_within_edit_threshold(spark):
    generator = TextGenerator(6)
    originals = [generator.prose(250) for _ in range(20)]
    variants = [
        (n, add_typos(originals[n], 3, generator)) for n in [*range(20), *[0] * 40]
    ]
    variants += [
        (1, originals[1]),
        (2, originals[2] + "x" * 30),
        (None, None),
        (82, ""),
        (None, "ab"),
        (None, "ac"),
    ]
    # Appending 1/9 of the length edits 10% of the longer text, so these fall just inside and outside the threshold.
    variants += [(5, originals[5] + "x" * (len(originals[5]) // 9))]
    variants += [(None, originals[6] + "x" * (len(originals[6]) // 9 + 1))]
    rows = [
        *enumerate(originals + [text for _, text in variants]),
        (3, originals[3]),
        (None, originals[4]),
    ]

    docs = make_documents_df(spark, rows, fingerprint=["x"] * len(rows))
    actual = collect_by_key(
        fingerprints.cluster_by_edit_distance(docs, block_chars=20_000), "doc_id"
    )
    expected = [
        *range(20),
        *(
            n if original_id is None else original_id
            for n, (original_id, _) in enumerate(variants, 20)
        ),
    ]
    assert [actual[n]["component_id"] for n in range(len(expected))] == expected
    assert actual[None]["component_id"] is None


def test_edit_threshold_scales_with_length_unless_capped_by_max_edits(spark):
    generator = TextGenerator(9)
    originals = [generator.words(count) for count in (200, 500, 2000, 8000)]
    # The copies are synthetic, with about 5% of the words replaced.
    copies = [generator.edited(words, len(words) // 20) for words in originals]
    docs = make_documents_df(spark, enumerate([*map(" ".join, originals), *copies]))
    for kwargs, expected in (({}, [0, 1, 2, 3] * 2), ({"max_edits": 16}, [*range(8)])):
        actual = collect_by_key(
            fingerprints.cluster_by_edit_distance(docs, **kwargs), "doc_id"
        )
        assert [actual[n]["component_id"] for n in range(8)] == expected


def test_partition_count_scales_to_limit_band_keys_per_task(spark, monkeypatch):
    session = with_fixed_partitions(spark, 1, broadcasts=False)
    generator = TextGenerator(10)
    originals = [generator.prose(60) for _ in range(20)]
    # The typos are synthetic test data.
    docs = make_documents_df(
        session,
        enumerate(originals + [add_typos(text, 2, generator) for text in originals]),
    )
    max_task_sizes = []
    original_spanning_links = fingerprints.spanning_links

    def spanning_links_spy(postings, *args):
        max_task_sizes.append(max_rows_per_task(postings))
        return original_spanning_links(postings, *args)

    monkeypatch.setattr(fingerprints, "KEYS_PER_TASK", 1000)
    monkeypatch.setattr(fingerprints, "spanning_links", spanning_links_spy)
    actual = collect_by_key(fingerprints.cluster_by_edit_distance(docs), "doc_id")
    assert [actual[n]["component_id"] for n in range(40)] == [*range(20)] * 2
    assert 0 < max(max_task_sizes) <= 1000
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
