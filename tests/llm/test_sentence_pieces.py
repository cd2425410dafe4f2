"""Check encoding and decoding against the sentencepiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keepline.llm import sentence_pieces
from keepline.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_rows

TEXTS = st.lists(st.text() | st.text("  ▁\n\r;}thein1é学🏫"), min_size=1, max_size=5)
IDS = st.lists(
    st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return sentence_pieces.PieceCodec(Path(model_file).read_bytes(), check_every=1000)


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert sentence_pieces.merge_symbols("aaaaa", {"aa": 1, "aaaa": 1}) == ["aaaa", "a"]


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_bos=True, add_eos=True
    )


@settings(deadline=None, derandomize=True, database=None)
@given(IDS)
def test_decode_matches_sentencepiece(codec, library, rows):
    expected = [library.decode(ids) if ids else "" for ids in rows]
    assert codec.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == expected


def test_encode_raises_on_sentencepiece_mismatch(model_file, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda fragment, _: list(fragment)
    )
    with pytest.raises(ValueError, match="disagrees"):
        sentence_pieces.PieceCodec(Path(model_file).read_bytes(), 1).encode(
            pa.array(["the"])
        )


def test_edge_case_and_long_texts_round_trip_in_spark(spark, model_file, library):
    texts = [*EDGE_CASE_TEXTS * 2, " " * 100, TextGenerator(12).prose(50_000, "south")]
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", sentence_pieces.encode("text", model_file)
    )
    for row in collect_rows(
        encoded_df.withColumn("back", sentence_pieces.decode("ids", model_file))
    ):
        assert row["ids"] == library.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["back"] == (row["text"] or "").replace("▁", " ")


def test_decode_ignores_null_ids(spark, model_file):
    ids_df = spark.sql("VALUES (NULL), (array()), (array(NULL, 261)) AS given(ids)")
    assert [
        text
        for (text,) in ids_df.select(
            sentence_pieces.decode("ids", model_file)
        ).collect()
    ] == ["", "", "t"]
