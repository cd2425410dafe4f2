"""Predefined queries over the corpus tables. Each takes a SparkSession and the directory containing the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    expr,
    length,
    regexp_replace,
    sha2,
    trim,
)

from keepline.llm import (
    embeddings,
    fingerprints,
    jaccard,
    language,
    main_text,
    packing,
    passages,
    personal_data,
    quality,
    sentence_pieces,
)
from keepline.llm.batches import sanitize_text
from keepline.llm.personal_patterns import KINDS
from keepline.llm.tables import repartition_if_small, read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
GOOD_QUALITY_SCORE = 0.3


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its cluster, and whether to keep it."""
    return embeddings.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = language.detect_language(
        "text", language.train(docs.filter(~held_out))
    ).alias("answer")
    predictions_df = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), prediction
    )
    return predictions_df.select("doc_id", "held_out", "answer.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and cluster, linking pairs with Jaccard similarity >= 0.8."""
    return jaccard.cluster_near_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "digest"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a hash of the pattern matches, and all spans including the tagger's."""
    docs = read_table(spark, sf_dir, "documents")
    detected_spans = personal_data.find(
        "text", personal_data.train(personal_data.with_pattern_labels(docs))
    )
    spans_df = repartition_if_small(docs).select(
        "doc_id", detected_spans.alias("found")
    )
    serialize_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return spans_df.withColumn(
        "base", expr("filter(found, s -> NOT s.tagged)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('found')} AS spans",
        "bigint(size(found) - size(base)) AS n_tagged",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the rest."""
    deduped_df = passages.remove_duplicate_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    text = trim(regexp_replace(sanitize_text("remainder.text"), r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "remainder.n_words",
        "remainder.n_removed",
        sha2(text, 256).alias("kept_sha256"),
    )


def piece_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    round_trip = sentence_pieces.round_trip(
        "text", get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded_df = repartition_if_small(read_table(spark, sf_dir, "documents")).select(
        "doc_id", round_trip.alias("trip")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.text, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training.

    `predicted` applies a fixed score threshold. `kept` drops the same fraction of the corpus as was labelled poor.
    """
    held_out = _in_fold(0, 5)
    grades = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("grade"))
    )
    stats_df = quality.compute_statistics(read_table(spark, sf_dir, "documents"))
    model = quality.calibrate(
        quality.fit(stats_df, quality.preferences_from_grades(grades)), stats_df, grades
    )
    drop_fraction = (
        grades.select(avg((col("grade") <= 0).cast("double"))).first()[0] or 0.0
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = quality.score_documents(stats_df, model, drop_fraction)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength", "kept"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    chunks_df = packing.chunk_documents(
        docs, get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    checksums_df = chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "copy",
    )
    return packing.assign_to_sequences(
        checksums_df, packing.estimate_pool_count(docs)
    ).drop("copy")


def lightly_edited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose character edit distance is at most 10% of the longer text's length."""
    return fingerprints.cluster_by_edit_distance(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, sf_dir, "pages")
    text = main_text.extract_main_text("html", main_text.train(pages)).alias("text")
    return (
        repartition_if_small(pages)
        .select("page_id", "url", text)
        .withColumn("n_chars", length("text").cast("long"))
    )
