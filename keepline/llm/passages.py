"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A window is 50 consecutive words. Its anchor (minimizer) is the minimum hash of its shorter n-grams, so identical
windows have the same anchor regardless of position, and adjacent windows usually share one. An excerpt is a run
of consecutive windows in a document that have the same anchor. The steps are:

1. Find candidates: split all documents into excerpts. Only excerpts whose anchor also occurs in another document
   can contain a duplicate.
2. Verify: count the candidates' windows across the corpus. Merge duplicate windows that always occur together
   into a passage, and record the first document that contains it.
3. Match: compile the passages into word-level automata, sharded by anchor, and scan each excerpt with the shard
   for its anchor. This avoids scanning every document with every automaton.
4. Remove: drop every occurrence outside the passage's first document.

Hashes are used only to find candidates. A word is removed only after an automaton has matched the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from keepline.functions.sql import exprs
from keepline.llm.batches import (
    sanitize_text,
    make_batch_udf,
    chunk_bounds,
    get_offsets,
    make_struct_array,
)
from keepline.llm.tables import (
    hint_hash_join_if_fits,
    repartition_if_small,
    run_with_scratch_cleanup,
    checkpoint_to_scratch,
)
from keepline.llm.words import as_bytes, hash_ngrams, hash_words
from keepline.operators.joins import lookup_join
from keepline.operators.sizing import get_shuffle_partitions

WINDOW_WORDS = 50

# Maximum windows per excerpt. Bounds excerpt size without affecting results.
EXCERPT_WINDOWS = 1024

# Per-shard word limits. Above them, passages are split across automata and excerpts across lanes (sub-partitions).
AUTOMATON_WORDS = 2**17
LANE_WORDS = 2**21

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_passages(
    docs: DataFrame,
    output_col: str = "remainder",
    window: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
    lane_words: int = LANE_WORDS,
) -> DataFrame:
    """Add a struct `output_col` with the deduplicated `text`, `n_words` and `n_removed` to (doc_id, text, ...).

    A word is removed if it is in a window that also occurs in the original text of a document with a smaller id.
    Whitespace between retained words is preserved, and text without duplicates, including null, is unchanged.
    Duplicates within a document, or among rows with the same id, are retained. Rows with a null id are neither
    modified nor matched against. All rows and all other columns are returned.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def find_spans_by_doc() -> DataFrame:
        excerpts = run_with_scratch_cleanup(
            docs.sparkSession, partial(_find_candidate_excerpts, docs, window)
        )
        passages = run_with_scratch_cleanup(
            docs.sparkSession, partial(_find_duplicate_passages, excerpts, window)
        )
        spans = _find_duplicate_spans(passages, excerpts, automaton_words, lane_words)
        return spans.groupBy("doc_id", "version").agg(
            collect_set(struct("start", "end")).alias("repeats")
        )

    spans_by_doc = hint_hash_join_if_fits(
        run_with_scratch_cleanup(docs.sparkSession, find_spans_by_doc)
    )
    joined = docs.select(*_doc_version_key(), struct("*").alias("row")).join(
        spans_by_doc, ["doc_id", "version"], "left"
    )
    deduplicated = arrow_udf(
        _remove_spans_from_batches, "text string, n_words long, n_removed long"
    )(sanitize_text("row.text"), "repeats")
    result = col("cut").withField(
        "text", coalesce("cut.text", col("row.text").cast("string"))
    )
    other_cols = [
        col("row")[name].alias(name) for name in docs.columns if name != output_col
    ]
    return joined.withColumn("cut", deduplicated).select(
        *other_cols, result.alias(output_col)
    )


def _doc_version_key() -> tuple[Column, Column]:
    """Return the join key: doc_id and a content hash that distinguishes different texts with the same id."""
    return col("doc_id").cast("long"), xxhash64(sanitize_text("text")).alias("version")


def _lists_to_matrices(lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of integer structs to a matrix with one column per field."""
    matrix = np.column_stack(
        [field.to_numpy(zero_copy_only=False) for field in lists.values.flatten()]
    )
    offsets = get_offsets(lists).tolist()
    return [matrix[start:end] for start, end in zip(offsets, offsets[1:])]


def compute_anchors(words: list[bytes], window: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its n-grams, where n is a quarter of the window size."""
    if len(words) < window:
        return np.empty(0, np.int64)
    covered = max(window // 4, 1)
    min_hashes = hash_ngrams(hash_words(words), covered)
    num_ngrams = 1
    while covered < window:
        step = min(num_ngrams, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
        num_ngrams = num_ngrams + step
    return min_hashes


def _anchor_spans_batch(texts: pa.Array, window: int) -> pa.Array:
    spans_by_doc = []
    for text in as_bytes(texts):
        anchors = compute_anchors(text.split(), window)
        is_start = np.ones(len(anchors) + 1, bool)
        is_start[1:-1] = anchors[1:] != anchors[:-1]
        is_start[::EXCERPT_WINDOWS] = True
        bounds = np.flatnonzero(is_start)
        spans_by_doc.append(
            (anchors[bounds[:-1]], bounds[:-1], bounds[1:] + window - 1)
        )
    anchor, start, end = (
        pa.array(np.concatenate(column)) for column in zip(*spans_by_doc)
    )
    offsets = np.cumsum([0, *(len(spans[0]) for spans in spans_by_doc)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, make_struct_array(anchor=anchor, start=start, end=end)
    )


def _find_candidate_excerpts(docs: DataFrame, window: int) -> DataFrame:
    """Return excerpts whose anchor occurs under multiple doc ids, with their words joined by single spaces."""
    anchor_spans_udf = make_batch_udf(
        "array<struct<anchor: long, start: long, end: long>>",
        lambda: partial(_anchor_spans_batch, window=window),
    )
    docs = docs.filter("doc_id IS NOT NULL")
    anchor_spans = checkpoint_to_scratch(
        repartition_if_small(docs).select(
            *_doc_version_key(), inline(anchor_spans_udf(sanitize_text("text")))
        )
    )
    anchors = anchor_spans.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    )
    # Materialize the anchors separately so Spark can split join partitions skewed by hot keys.
    candidates = anchor_spans.join(
        checkpoint_to_scratch(anchors.filter("recurs").select("anchor")),
        "anchor",
        "left_semi",
    )
    candidates_by_doc = candidates.groupBy("doc_id", "version").agg(
        collect_set(struct("anchor", "start", "end")).alias("of")
    )
    texts = docs.select(*_doc_version_key(), sanitize_text("text").alias("text"))
    joined = texts.join(
        hint_hash_join_if_fits(candidates_by_doc), ["doc_id", "version"]
    )
    return joined.mapInArrow(
        _excerpts,
        "doc_id long, version long, anchor long, start long, words long, text binary",
    )


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_bounds(batch["text"])
    ):
        spans_by_doc = _lists_to_matrices(rows["of"])
        excerpts = []
        for text, spans in zip(as_bytes(rows["text"]), spans_by_doc):
            words = text.split()
            spans[:] = spans[spans[:, 1].argsort()]
            excerpts += [
                b" ".join(words[start:end]) for _, start, end in spans.tolist()
            ]
        anchor, start, end = np.concatenate(spans_by_doc).T
        doc_keys = rows.select(["doc_id", "version"]).take(
            rows["of"].value_parent_indices()
        )
        fields = {
            "anchor": anchor,
            "start": start,
            "words": end - start,
            "text": pa.array(excerpts, pa.binary()),
        }
        yield pa.record_batch(
            {"doc_id": doc_keys["doc_id"], "version": doc_keys["version"], **fields}
        )


def _find_duplicate_passages(excerpts: DataFrame, window: int) -> DataFrame:
    """Return duplicate passages as (anchor, first_doc, words, text). Each duplicate window is in exactly one."""
    doc_range_aggs = (
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    distinct_excerpts = excerpts.groupBy("anchor", "text").agg(*doc_range_aggs)
    variants = checkpoint_to_scratch(
        distinct_excerpts.withColumn("variant", monotonically_increasing_id())
    )
    hash_windows_udf = make_batch_udf(
        "array<struct<window: long, next: long>>",
        lambda: partial(_hash_windows_batch, window=window),
        chunk_size=2**20,
    )
    windows = variants.select(
        "anchor",
        "variant",
        "first_doc",
        "last_doc",
        posexplode(hash_windows_udf("text")),
    )
    window_stats = windows.groupBy("anchor", "col.window").agg(
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.count("*").alias("n"),
        (F.min("col.next") == F.max("col.next")).cast("long").alias("one_sequel"),
        F.min("variant").alias("variant"),
        min_by("pos", "variant").cast("long").alias("pos"),
    )
    sorted_windows = sort_array(
        collect_list(struct("pos", "first_doc", "n", "one_sequel"))
    ).alias("windows")
    duplicate_windows = checkpoint_to_scratch(
        window_stats.filter("first_doc < last_doc")
        .groupBy("variant")
        .agg(sorted_windows)
    )
    return duplicate_windows.join(
        variants.select("anchor", "variant", "text"), "variant"
    ).mapInArrow(
        partial(_merge_windows, window=window),
        "anchor long, first_doc long, words long, text binary",
    )


def _hash_windows_batch(excerpts: pa.Array, window: int) -> pa.Array:
    """Return the hash of each window in each excerpt and of the next word (0 at the end of the excerpt)."""
    word_lists = [text.split() for text in as_bytes(excerpts)]
    window_counts = np.array([len(words) - window + 1 for words in word_lists])
    hashes = hash_words([word for words in word_lists for word in words])
    offsets = np.append(0, np.cumsum(window_counts))
    starts = np.arange(offsets[-1]) + np.repeat(
        np.arange(len(window_counts)) * (window - 1), window_counts
    )
    next_hashes = hashes.take(starts + window, mode="clip").view(np.int64)
    next_hashes[offsets[1:] - 1] = 0
    fields = make_struct_array(
        window=pa.array(hash_ngrams(hashes, window)[starts]), next=pa.array(next_hashes)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), fields)


def _merge_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each window with the previous one if it is that window's only successor and their counts match."""
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_bounds(batch["text"])
    ):
        row_indices = rows["windows"].value_parent_indices().to_numpy()
        pos, first_doc, count, has_one_successor = (
            field.to_numpy() for field in rows["windows"].flatten().flatten()
        )
        can_merge = (
            (np.diff(row_indices) == 0)
            & (np.diff(pos) == 1)
            & (np.diff(count) == 0)
            & (has_one_successor[:-1] == 1)
        )
        run_starts = np.flatnonzero(np.append(True, ~can_merge))
        lengths = np.diff(run_starts, append=len(pos)) + window - 1
        words = [text.split() for text in as_bytes(rows["text"])]
        spans = zip(
            row_indices[run_starts].tolist(), pos[run_starts].tolist(), lengths.tolist()
        )
        texts = pa.array(
            [
                b" ".join(words[row][start : start + length])
                for row, start, length in spans
            ],
            pa.binary(),
        )
        anchors = rows["anchor"].take(row_indices[run_starts])
        yield pa.record_batch(
            {
                "anchor": anchors,
                "first_doc": first_doc[run_starts],
                "words": lengths,
                "text": texts,
            }
        )


def _find_duplicate_spans(
    passages: DataFrame, excerpts: DataFrame, automaton_words: int, lane_words: int
) -> DataFrame:
    """Return (doc_id, version, start, end) for every word span that duplicates a passage of an earlier document.

    An oversized shard is split into a grid that pairs each of its automata with each of its lanes of excerpts.
    """
    total_words = passages.select(F.sum("words")).first()[0] or 0
    shard = pmod(
        xxhash64("anchor"),
        max(get_shuffle_partitions(passages), 2 * total_words // automaton_words),
    )
    passages = passages.withColumn("shard", shard)
    excerpts = excerpts.withColumn("shard", shard)
    passage_sizes = passages.selectExpr("shard", "words AS held", "0L AS scanned")
    grid_size_aggs = exprs(
        f"1 + sum(held) DIV {automaton_words} AS automata",
        f"1 + sum(scanned) DIV {lane_words} AS lanes",
    )
    grid_sizes = (
        passage_sizes.union(excerpts.selectExpr("shard", "0L", "words"))
        .groupBy("shard")
        .agg(*grid_size_aggs)
    )
    oversized_shards = checkpoint_to_scratch(
        grid_sizes.filter("automata > 1 OR lanes > 1")
    )

    def assign_grid_cells(
        df: DataFrame, salt_col: str, automaton_sql: str, lane_sql: str
    ) -> DataFrame:
        with_grid_size = lookup_join(df, oversized_shards, ["shard"], salt_col).fillna(
            {"automata": 1, "lanes": 1}
        )
        return with_grid_size.selectExpr(
            "* EXCEPT (anchor, automata, lanes)",
            f"{automaton_sql} AS automaton",
            f"{lane_sql} AS lane",
        )

    replicate_across = "explode(sequence(0L, {} - 1))".format
    grid_passages = assign_grid_cells(
        passages, "text", "pmod(xxhash64(text), automata)", replicate_across("lanes")
    )
    grid_excerpts = assign_grid_cells(
        excerpts,
        "doc_id",
        replicate_across("automata"),
        "pmod(xxhash64(doc_id, start), lanes)",
    )
    cell_keys = ("shard", "automaton", "lane")
    cogrouped = grid_passages.groupBy(*cell_keys).cogroup(
        grid_excerpts.groupBy(*cell_keys)
    )
    return cogrouped.applyInArrow(
        _scan, "doc_id long, version long, start long, end long"
    )


class PassageAutomaton:
    """A word-level Aho-Corasick automaton that encodes each distinct passage word as one character."""

    def __init__(self, passages: list[bytes], first_docs: list[int]):
        word_lists = [passage.split() for passage in passages]
        vocabulary = {word for words in word_lists for word in words}
        self._letters = {
            word: chr(code_point) for code_point, word in enumerate(vocabulary, 1)
        }
        self._automaton = ahocorasick.Automaton()
        for words, first_doc in zip(word_lists, first_docs):
            self._automaton.add_word(self._spell(words), (len(words), first_doc))
        self._automaton.make_automaton()

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat("\0")))

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return all passage matches in the text as sorted (start, end, first_doc) tuples, using word offsets."""
        matches = (
            self._automaton.iter(self._spell(text.split())) if self._letters else ()
        )
        return sorted(
            (last + 1 - length, last + 1, first_doc)
            for last, (length, first_doc) in matches
        )


def _scan(passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    automaton = PassageAutomaton(
        as_bytes(passages["text"]), passages["first_doc"].to_pylist()
    )
    texts = as_bytes(excerpts["text"])
    matches = {text: automaton.find(text) for text in set(texts)}
    spans = []
    for text, doc_id, version, offset in zip(
        texts, *(excerpts[name].to_pylist() for name in ("doc_id", "version", "start"))
    ):
        prev_end = -1
        for start, end, first_doc in matches[text]:
            if first_doc < doc_id and end > prev_end:
                if start > prev_end:
                    spans.append([doc_id, version, offset + start, 0])
                spans[-1][-1], prev_end = offset + end, end
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 4).T),
        ["doc_id", "version", "start", "end"],
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, span_lists in batches:
        spans = _lists_to_matrices(span_lists)
        for chunk in chunk_bounds(texts):
            text, n_words, n_removed = zip(
                *map(_cut, as_bytes(texts[chunk]), spans[chunk])
            )
            yield make_struct_array(
                text=pa.array(text, pa.string()),
                n_words=pa.array(n_words),
                n_removed=pa.array(n_removed),
            )


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes | None, int, int]:
    """Remove word spans and return the remaining text (None if unchanged) with total and removed word counts."""
    if not len(spans):
        return None, len(text.split()), 0
    data = np.frombuffer(text, np.uint8)
    is_whitespace = _IS_WHITESPACE[data]
    word_starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(word_starts) + 1) for bounds in spans.T
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    remaining = data[
        np.repeat(
            np.append(True, keep_mask),
            np.diff(word_starts, prepend=0, append=len(data)),
        )
    ].tobytes()
    return (
        remaining if keep_mask[-1] else remaining.rstrip(),
        len(word_starts),
        int(np.count_nonzero(~keep_mask)),
    )
