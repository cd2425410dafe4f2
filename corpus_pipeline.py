"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage. All stages except the
last preserve their input columns, regardless of name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py <input directory> <output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from keepline.llm import jaccard, language, packing, passages, personal_data
from keepline.llm.queries import BYTE_VOCABULARY, get_tokenizer_path
from keepline.llm.tables import (
    unique_column_name,
    repartition_if_small,
    read_table,
    checkpoint_to_scratch,
)
from keepline.session import build_session


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and, if `n_chars` exists, recompute it for rows whose text changed."""
    new_text_col = unique_column_name(docs, "new_text")
    updates = {"text": col(new_text_col)}
    if "n_chars" in docs.columns:
        length = F.length(new_text_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(new_text_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumn(new_text_col, text).withColumns(updates).drop(new_text_col)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language detector on the `lang` labels and drop documents it cannot classify confidently.

    Documents whose text is null or has no letters are dropped. A null `lang` is allowed, but if every label
    is null, no language is learned and all documents are dropped. Duplicate rows are kept or dropped together.
    """
    return repartition_if_small(docs).filter(
        ~language.detect_language("text", language.train(docs))["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicate documents, choosing the lowest id.

    Rows with no words or a null id never match another document and are always kept.
    """
    return jaccard.keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word passage that also appears in a document with a lower id.

    Documents that have all their words removed are dropped. Those with no words or a null id are unchanged.
    """
    result_col = unique_column_name(docs, "remainder")
    deduped = passages.remove_duplicate_passages(docs, result_col).filter(
        f"{result_col}.n_removed < greatest({result_col}.n_words, 1)"
    )
    return _replace_text(deduped, col(result_col)["text"]).drop(result_col)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers with placeholders, preserving all rows and nulls."""
    tagger = personal_data.train(personal_data.with_pattern_labels(docs))
    return _replace_text(
        repartition_if_small(docs), personal_data.redact("text", tagger)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and return its chunks with their token ids and sequence positions."""
    packed = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_VOCABULARY)
    ).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write the padded sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
