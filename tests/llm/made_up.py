"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "kra sto vik hul dra nor gen fjo sk rud".split(),
    "south": "mia lo ré tá ci bel ño au qui sa".split(),
    "east": "ми ра ко то ву зе на ли до ше".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "  two  spaces and others   here\r\n",
    "ÉCOLE école 学校 🏫 ▁mark \x00 nul",
    "12345 67890 !!!",
    "<s> </s> <unk> <0x41>",
    "a" * 5000,
]


class TextGenerator(random.Random):
    """Generates random text in synthetic languages."""

    def words(self, count: int, language: str = "north") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[language], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def prose(self, count: int, language: str = "north") -> str:
        return " ".join(self.words(count, language)) + "."

    def edited(self, words: list[str], num_edits: int) -> str:
        edited_words = list(words)
        for _ in range(num_edits):
            edited_words[self.randrange(len(edited_words))] = self.words(1)[0]
        return " ".join(edited_words)


def make_documents_table(
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
    **extra_columns: list,
) -> pa.Table:
    """Build an Arrow table with `doc_id`, `text` and any extra columns."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    ids, values = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    )
    return pa.table({"doc_id": ids, "text": values, **extra_columns})


def make_documents_df(spark: SparkSession, texts, **extra_columns: list) -> DataFrame:
    """Return the result of `make_documents_table` as a DataFrame."""
    return spark.createDataFrame(make_documents_table(texts, **extra_columns))


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    """Write tables as Parquet input for the built-in queries, and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
