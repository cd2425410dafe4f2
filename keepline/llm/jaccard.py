"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Given a global sort order, two sets with an overlap of at least o shingles share at least m shingles in their
prefixes of length size - o + m. A longer prefix costs more index lookups but leaves fewer pairs to verify, so
m is chosen per document to minimize the estimated cost. The steps are:

1. Set exact duplicates aside, then use hash-ordered prefixes to prune documents that overlap too little with
   the rest of the corpus. This eliminates most documents.
2. Sort the remaining shingles by ascending document frequency, dropping those that occur in only one document.
3. Group documents that share a prefix shingle into bounded tiles (`neighbourhoods`), where `PrefixIndex`
   filters and verifies candidate pairs.

No step introduces false negatives, provided that the 64-bit shingle hashes of two documents don't collide.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from keepline.llm.batches import (
    sanitize_text,
    make_batch_udf,
    get_offsets,
    make_struct_array,
)
from keepline.llm.duplicates import (
    fetch_rows,
    text_digest,
    fetch_texts,
    with_connected_components,
    with_canonical_ids,
)
from keepline.llm.neighbourhoods import Groups, spanning_links
from keepline.llm.numerics import concat_ranges
from keepline.llm.tables import (
    hint_hash_join_if_fits,
    repartition_if_small,
    run_with_scratch_cleanup,
    checkpoint_to_scratch,
)
from keepline.llm.words import as_bytes, hash_ngrams, hash_words

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 2**18

# Candidate values for m, the number of prefix matches required. One is chosen per document.
MATCH_CHOICES = np.array([1, 2, 4, 8, 16, 32])

# The initial screening requires one prefix match per this many shingles of a document's minimum overlap.
SCREEN_DIVISOR = 8


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    words = text.lower().split()
    hashes = np.sort(hash_ngrams(hash_words(words), min(width, len(words))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


class PrefixIndex:
    """An inverted index over the prefixes of one tile, whose rows must be sorted by ascending size.

    Each row probes only for smaller rows, so indexed prefixes can be shorter than probe prefixes. Each entry
    stores the minimum match count whose prefix includes it, so a single index supports every match count.
    """

    def __init__(self, tile: pa.Table, percent: int):
        shingle_lists = tile["shingles"].combine_chunks()
        self._percent = percent
        self._sizes = tile["size"].to_numpy()
        self._shared = np.diff(get_offsets(shingle_lists))
        self._starts = np.cumsum(self._shared) - self._shared
        unique_shingles, self._shingles = np.unique(
            shingle_lists.flatten().to_numpy(), return_inverse=True
        )
        self._marked = np.zeros(len(unique_shingles), bool)

        max_matches = MATCH_CHOICES[-1]
        base_lengths = self._shared + (-2 * percent * self._sizes) // (100 + percent)
        lengths = np.clip(base_lengths + max_matches, 0, self._shared)
        positions = concat_ranges(self._starts, lengths)
        rows = np.repeat(np.arange(len(tile)), lengths)
        entries = self._shingles[positions] * max_matches + np.maximum(
            positions - (self._starts + base_lengths)[rows], 0
        )
        order = np.argsort(entries)
        self._entries = entries[order]
        self._rows = rows[order]

    def _set(self, row: int) -> np.ndarray:
        return self._shingles[self._starts[row] : self._starts[row] + self._shared[row]]

    def _least_overlap(self, row: int) -> int:
        return -(-self._percent * self._sizes[row] // 100)

    def _lists(self, row: int, matches: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list offset and length for each shingle in the row's prefix at this match count."""
        start_keys = (
            self._set(row)[: self._shared[row] - self._least_overlap(row) + matches]
            * MATCH_CHOICES[-1]
        )
        starts = self._entries.searchsorted(start_keys)
        return starts, self._entries.searchsorted(start_keys + matches) - starts

    def _hits(self, row: int, matches: int) -> np.ndarray:
        return np.bincount(
            self._rows[concat_ranges(*self._lists(row, matches))], minlength=row
        )[:row]

    def _suffices(
        self, overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[row] + self._sizes[candidates] - overlaps
        )

    def choose_matches(self, row: int, hits: np.ndarray) -> int:
        """Return the match count with the lowest estimated cost, given candidate hits in the shortest prefix.

        Hits are assumed to scale with total posting list length. Each candidate projected to reach the match
        count costs one verification.
        """
        choices = MATCH_CHOICES[MATCH_CHOICES <= self._least_overlap(row)]
        lookups = np.array([self._lists(row, matches)[1].sum() for matches in choices])
        verifications = np.count_nonzero(
            np.outer(lookups, hits) >= choices[:, None] * lookups[0], axis=1
        )
        return choices[
            np.argmin(lookups * (choices > 1) + verifications * self._shared[row])
        ]

    def candidates(self, row: int, groups: Groups) -> np.ndarray:
        """Return smaller rows from other groups that pass the prefix filter, by descending hit count."""
        hits = self._hits(row, 1)
        candidates = groups.unsettled(row, np.flatnonzero(hits))
        candidates = candidates[
            self._suffices(
                np.minimum(self._shared[candidates], self._shared[row]), row, candidates
            )
        ]
        if (
            len(candidates)
            and (matches := self.choose_matches(row, hits[candidates])) > 1
        ):
            hits = self._hits(row, matches)
            candidates = candidates[hits[candidates] >= matches]
        return candidates[np.argsort(-hits[candidates], kind="stable")]

    def verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to `row` meets the threshold."""
        lengths = self._shared[candidates]
        self._marked[self._set(row)] = True
        is_common = self._marked[
            self._shingles[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marked[self._set(row)] = False
        overlaps = np.add.reduceat(
            is_common, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        return candidates[self._suffices(overlaps, row, candidates)]


def _join_tile(tile: pa.Table, groups: Groups, percent: int) -> None:
    """Verify and link candidates in growing batches, since a row's first link often makes the rest redundant."""
    index = PrefixIndex(tile, percent)
    for row in range(1, len(tile)):
        pending = index.candidates(row, groups)
        batch_size = 1
        while len(pending):
            groups.link(row, index.verified(row, pending[:batch_size]))
            pending = groups.unsettled(row, pending[batch_size:])
            batch_size = batch_size * 8


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster (doc_id, text) rows linked by at least `percent` % Jaccard similarity, ignoring other columns.

    Returns doc_id, the text's `digest`, n_shingles, and component_id (the minimum id in the connected component).
    Only A-Z are lowercased. A text with fewer than `width` words is a single shingle. Null or blank texts have no
    shingles and match nothing. Rows are deduplicated by id, keeping the text with the smallest digest. Rows with
    a null id collapse into one row with a null component. Empty input produces empty output.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")

    def build_clusters() -> DataFrame:
        screened = run_with_scratch_cleanup(
            docs.sparkSession, partial(_screen_candidates, docs, percent, width)
        )
        ranked = run_with_scratch_cleanup(
            docs.sparkSession, partial(_rank_shingles, docs, screened, percent, width)
        )
        join_tile = partial(_join_tile, percent=percent)
        links = spanning_links(
            _build_postings(ranked, percent), ranked, join_tile, block_shingles
        )
        return with_connected_components(screened, "doc_id", links).select(
            "doc_id", "digest", "n_shingles", "component_id"
        )

    return run_with_scratch_cleanup(docs.sparkSession, build_clusters)


def keep_one_per_group(
    docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate to one unmodified row per cluster, keeping the lowest id. Rows with a null id pass through."""
    representatives = cluster_near_duplicates(docs, percent, width).filter(
        "doc_id = component_id"
    )
    return fetch_rows(docs, representatives).union(docs.filter("doc_id IS NULL"))


def _ceil_div_sql(numerator: str, denominator: int) -> str:
    return f"(({numerator} + {denominator - 1}) DIV {denominator})"


def _profile_batch(texts: pa.Array, percent: int, width: int) -> pa.Array:
    shingle_sets = [hash_shingles(text, width) for text in as_bytes(texts)]
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    min_overlaps = -(-percent * sizes // 100)
    lengths = sizes - min_overlaps - (-min_overlaps // SCREEN_DIVISOR)
    prefixes = pa.array(
        [shingles[:length] for shingles, length in zip(shingle_sets, lengths)],
        pa.list_(pa.int64()),
    )
    return make_struct_array(
        n_shingles=pa.array(sizes), length=pa.array(lengths), prefix=prefixes
    )


def _screen_candidates(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Return digest, n_shingles, original and `may_link` (enough prefix shingles are shared) per document.

    Counting the unshared shingles avoids a shingle-level join, since each belongs to exactly one document.
    """
    profile_fn = partial(_profile_batch, percent=percent, width=width)
    profile_udf = make_batch_udf(
        "n_shingles long, length long, prefix array<long>", lambda: profile_fn
    )
    profiled_docs = repartition_if_small(docs).select(
        col("doc_id").cast("long"),
        text_digest("text").alias("digest"),
        profile_udf(sanitize_text("text")).alias("profile"),
    )
    profiles = checkpoint_to_scratch(
        profiled_docs.select("doc_id", "digest", "profile.*")
    )

    by_shingle = profiles.select("doc_id", explode("prefix").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter("n = 1")
    singleton_counts = singletons.groupBy("doc_id").agg(count("*").alias("lone"))
    min_profile = F.min(struct("digest", "n_shingles", "length")).alias("chosen")
    deduped = (
        profiles.groupBy("doc_id")
        .agg(min_profile, count("*").alias("n"))
        .select("doc_id", "n", "chosen.*")
    )

    min_candidate_size = _ceil_div_sql(f"{percent} * n_shingles", 100)
    min_matches = _ceil_div_sql(
        _ceil_div_sql(f"{percent} * {min_candidate_size}", 100), SCREEN_DIVISOR
    )
    may_link = f"n_shingles > 0 AND (n > 1 OR length - coalesce(lone, 0) >= {min_matches}) AS may_link"
    flagged = checkpoint_to_scratch(
        deduped.join(singleton_counts, "doc_id", "left").selectExpr(
            "doc_id", "digest", "n_shingles", may_link
        )
    )
    return with_canonical_ids(flagged, "doc_id").withColumn(
        "original", expr("IF(n_shingles > 0, original, doc_id)")
    )


def _rank_shingles(
    docs: DataFrame, screened: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return doc_id, size and shared shingles (rarest first) for canonical documents that share enough to match."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_shingles(text, width) for text in as_bytes(texts)],
            pa.list_(pa.int64()),
        )

    texts = fetch_texts(docs, screened.filter("may_link AND doc_id = original"))
    shingle_sets = checkpoint_to_scratch(
        texts.select(
            "doc_id",
            make_batch_udf("array<long>", lambda: shingle_batch)("text").alias(
                "shingles"
            ),
        )
    )
    exploded = shingle_sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    # Materialize the counts so Spark can split join partitions that are skewed by hot shingles.
    shared_counts = checkpoint_to_scratch(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    ranked = (
        exploded.join(hint_hash_join_if_fits(shared_counts), "shingle")
        .groupBy("doc_id", "size")
        .agg(sorted_shingles)
    )
    return ranked.filter(f"100L * size(shingles) >= {percent} * size")


def _build_postings(ranked: DataFrame, percent: int) -> DataFrame:
    """Build blocking keys from each shingle in the shortest prefix and the size class of a pair's larger document.

    Only a document that could be the smaller of a pair is eligible as leader. The one with the lowest fraction
    of unshared shingles is preferred.
    """
    probe_length = f"size(shingles) - {_ceil_div_sql(f'{percent} * size', 100)} + 1"
    index_length = (
        f"size(shingles) - {_ceil_div_sql(f'{2 * percent} * size', 100 + percent)} + 1"
    )
    prefixes = ranked.selectExpr(
        "doc_id",
        "size",
        "size(shingles) AS weight",
        f"{index_length} AS indexed",
        f"slice(shingles, 1, int({probe_length})) AS prefix",
    ).selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)")
    size_classes = f"sequence(floor(log2(size)), floor(log2(IF(place < indexed, size * 100 DIV {percent}, size))))"
    return prefixes.selectExpr("*", f"explode({size_classes}) AS class").selectExpr(
        "doc_id",
        "xxhash64(shingle, class) AS key",
        "weight",
        "IF(place < indexed, 1 - weight / size, NULL) AS rank",
    )
