"""Tests for the built-in queries on sample and empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keepline.llm import expected_sql, queries
from tests.llm import brute_force
from tests.llm.made_up import write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows

TABLES = ("documents", "embeddings", "labels", "pages")
EXPECTED_SCHEMAS = {
    "similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "similar_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "lightly_edited_documents": "doc_id bigint, component_id bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean",
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,"
    " base_sha256 string, spans string, n_tagged bigint",
    "piece_round_trips": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_quality": "doc_id bigint, held_out boolean, score double, predicted int, strength double, kept boolean",
    "packed_pieces": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
}


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return {row["doc_id"]: row for row in read_rows(folder, "documents")}


@pytest.fixture(scope="module")
def runs(spark, folder, tmp_path_factory):
    """Run every query on both datasets in a thread pool and yield futures for their schemas and rows."""
    empty_tables = {
        name: pq.read_schema(Path(folder, f"{name}.parquet")).empty_table()
        for name in TABLES
    }
    data_dirs = {
        "sample": folder,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **empty_tables),
    }

    def run_query(name, dataset):
        result_df = getattr(queries, name)(spark.newSession(), data_dirs[dataset])
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, dataset)
        for dataset in data_dirs
        for name in EXPECTED_SCHEMAS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs):
    return lambda name: runs[name, "sample"].result()[1]


@pytest.mark.parametrize(
    "name", ["similar_documents", "repeated_passages", "similar_embeddings"]
)
def test_query_matches_reference_sql(result, folder, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(expected_sql, name.upper()))
        assert_same_rows(
            result(name),
            [dict(zip(expected.columns, row)) for row in expected.fetchall()],
        )


def test_language_accuracy_on_held_out_documents(result, docs):
    rows = result("document_languages")
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in rows
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01


def test_quality_accuracy_on_held_out_documents(result, folder):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    rows = [
        row
        for row in result("document_quality")
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert all(zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in rows)
    assert np.mean([row["predicted"] == labels[row["doc_id"]] for row in rows]) > 0.95


def test_pii_pattern_spans_match_brute_force(result, docs):
    for row in result("personal_data_spans"):
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_pii_spans(docs[row["doc_id"]]["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(spans)) and set(spans) <= set(
            row["spans"].split(",")
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in brute_force.PATTERNS
        )


def test_round_trip_digests_match_sentencepiece(result, docs):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    for doc_id, *digests in map(dict.values, result("piece_round_trips")):
        ids = processor.encode(docs[doc_id]["text"], add_bos=True, add_eos=True)
        assert digests == [
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(processor.decode(ids)),
        ]


def test_packing_preserves_all_tokens_with_little_padding(result, docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_VOCABULARY))
    chunks = result("packed_pieces")
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for doc_id, row in docs.items()
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]])
        for row in chunks
    )
    num_tokens = sum(row["length"] for row in chunks)
    sequence_ids = {row["sequence_id"] for row in chunks}
    assert (
        sum(map(len, ids_by_doc.values()))
        == num_tokens
        > 0.99 * 1024 * len(sequence_ids)
    )


def test_near_duplicate_groups_include_all_exact_duplicates(result, docs):
    assignments = {
        (docs[row["doc_id"]]["text"], row["component_id"])
        for row in result("lightly_edited_documents")
    }
    assert (
        len(assignments)
        == len({text for text, _ in assignments})
        > len({component_id for _, component_id in assignments})
    )


def test_page_texts_match_article_content(result, folder):
    def extract_article(page):
        paragraphs = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(folder, "pages")
    }
    assert {row["page_id"]: row["text"] for row in result("page_texts")} == expected


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(runs, name):
    assert runs[name, "empty"].result() == (EXPECTED_SCHEMAS[name], [])
    assert runs[name, "sample"].result()[0] == EXPECTED_SCHEMAS[name]
