"""Check that sequence packing includes every token exactly once and matches naive best-fit bin packing."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepline.llm import packing
from keepline.llm.queries import BYTE_VOCABULARY, get_tokenizer_path
from keepline.llm.tables import checkpoint_to_scratch
from keepline.llm.tokens import TokenEncoder
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_by_key, collect_rows

WINDOW = 100
TEXT_FRAGMENTS = [
    *"   \n\t\r\x1c\x85  　'.,-1é学🏫",
    "'s",
    "'ll",
    "the",
    "it",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TokenEncoder(Path(vocabulary).read_text(encoding="utf-8"))


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_best_fit_selects_fullest_bin_with_capacity(lengths, capacity):
    bin_usage = defaultdict(int)
    for length, (bin_id, offset) in zip(lengths, packing.best_fit(lengths, capacity)):
        assert (
            offset
            == bin_usage[bin_id]
            == max(
                (used for used in bin_usage.values() if used + length <= capacity),
                default=0,
            )
        )
        bin_usage[bin_id] += length


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(13)
    texts = [generator.prose(generator.randrange(60)) for _ in range(300)] + [
        generator.prose(5000),
        " a" * 99,
        " a" * 100,
    ]
    return [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]


@pytest.fixture(scope="module")
def placed(spark, vocabulary, rows):
    docs_df = make_documents_df(
        spark, rows, length=["x"] * len(rows), offset=["x"] * len(rows)
    )
    num_pools = packing.estimate_pool_count(docs_df, WINDOW, pool_pieces=500)
    assert num_pools > 1
    return checkpoint_to_scratch(
        packing.assign_to_sequences(
            packing.chunk_documents(docs_df, vocabulary, WINDOW), num_pools, WINDOW
        )
    )


def test_sequences_contain_each_document_once_with_little_padding(placed, rows, ids_of):
    sequences = collect_by_key(
        packing.build_sequences(placed, WINDOW, pad_id=7), "sequence_id"
    )
    tokens = {
        key: np.frombuffer(row["ids"], "<u4").tolist() for key, row in sequences.items()
    }
    actual = [
        (
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            tokens[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in collect_rows(placed)
    ]
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    expected = [
        (key, start, len(ids), ids[start : start + WINDOW])
        for key, ids in tokenized_docs
        for start in range(0, len(ids), WINDOW)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sum(row["n_tokens"] for row in sequences.values()) > 0.97 * WINDOW * len(
        sequences
    )
    for key, row in sequences.items():
        padding = 0 if row["n_tokens"].bit_count() == 1 else WINDOW - row["n_tokens"]
        assert tokens[key][sum(row["piece_lengths"]) :] == [7] * padding


def test_duplicate_rows_are_distributed_across_pools_without_skew(spark, vocabulary):
    docs_df = make_documents_df(spark, [(None, "page not found")] * 6000)
    num_pools = packing.estimate_pool_count(docs_df, WINDOW, pool_pieces=1000)
    chunks = collect_rows(
        packing.assign_to_sequences(
            packing.chunk_documents(docs_df, vocabulary, WINDOW), num_pools, WINDOW
        )
    )
    assert (
        len({(row["sequence_id"], row["offset"]) for row in chunks})
        == len(chunks)
        == 6000
    )
    assert (
        max(Counter(row["sequence_id"] % num_pools for row in chunks).values()) < 2000
    )


def test_sequence_assignment_is_independent_of_input_partitioning(placed):
    result_dfs = [
        packing.assign_to_sequences(placed.repartition(num_partitions), 2, WINDOW)
        for num_partitions in (1, 5)
    ]
    assert result_dfs[0].exceptAll(result_dfs[1]).isEmpty()
