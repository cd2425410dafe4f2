"""Edit-distance fingerprints based on shared random walks (Chakraborty, Goldenberg and Koucky, STOC 2016).

A walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and the character decides whether it advances. An edit desynchronizes the walks over two texts,
but they soon resynchronize, so a small edit distance gives a small Hamming distance between the outputs.

A fingerprint samples the outputs of several walks. Each slot takes the step of its walk with the minimum hash,
so texts of any length tend to sample the same steps, and every part of a text is equally likely to be sampled.
LSH bands of slots generate candidate pairs, which are verified by exact edit distance (Zhang and Zhang,
KDD 2017).

Walks over a whole text stop resynchronizing once the edit count nears the square root of its length, whereas the
edit threshold grows linearly with the length. Clustering therefore also uses MinHash bands of character shingles
(Dahlgaard, Knudsen and Thorup, FOCS 2017). An edit changes only the shingles that contain it, so the probability
of sharing such a band depends on the edit rate rather than the edit count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from keepline.llm.batches import (
    sanitize_text,
    make_batch_udf,
    make_binary_array,
    code_points,
)
from keepline.llm.duplicates import (
    text_digest,
    fetch_texts,
    with_connected_components,
    with_canonical_ids,
)
from keepline.llm.neighbourhoods import Groups, spanning_links
from keepline.llm.numerics import mix64
from keepline.llm.tables import (
    hint_hash_join_if_fits,
    repartition_if_small,
    run_with_scratch_cleanup,
    checkpoint_to_scratch,
)
from keepline.operators.sizing import in_small_tasks

WALKS, SLOTS_PER_WALK, SLOTS_PER_BAND = 6, 24, 8
SLOTS = WALKS * SLOTS_PER_WALK
MAX_EDIT_SHARE = 0.1
BLOCK_CHARS = 2**20

# With 10% of characters edited at random, a given band matches 3% of the time, and at least one about 98%.
STRETCH_CHARS = 7
STRETCHES_PER_BAND = 3
STRETCH_BANDS = 128

# Shingles match only within roughly the same eighth of their texts, and bands only between texts of similar length.
# Edits barely change position or length, and common words would otherwise make unrelated texts collide.
_PARTS = 8
_LEAST_PART_CHARS = 32
_LOG_LENGTH_STEP = 0.5

# Approximate task size: the number of band keys to count and join, or characters of text to sort.
KEYS_PER_TASK, CHARS_PER_TASK = 2**19, 2**24

# Walks are vectorized across texts, so large chunks amortize the per-step overhead.
CHUNK_BYTES = 2**26
STEPS_AT_ONCE = 128
COLUMNS_AT_ONCE = 256
_HISTOGRAM_BINS = 256


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a stream of odd 16-bit character hashes, zero-terminated per text, and each text's start offset."""
    stream = np.zeros(texts.nbytes + len(texts), np.uint16)
    starts = []
    offset = 0
    for text in texts:
        codes = code_points(text.as_py())
        stream[offset : offset + len(codes)] = codes * np.uint32(0x9E3779B1) >> 16 | 1
        starts.append(offset)
        offset += len(codes) + 1
    return stream, np.array(starts)


def _sampled_steps(seed: int) -> Iterator[tuple[int, int]]:
    """Yield, in step order, each (step, slot) where a slot gets a new minimum hash. The gaps are sampled directly."""
    rng = np.random.default_rng(seed)
    next_steps = np.zeros(SLOTS)
    while True:
        slot = int(next_steps.argmin())
        yield int(next_steps[slot]), slot
        next_steps[slot] = (next_steps[slot] + 1) // (1 - rng.random())


def fingerprint_batch(texts: pa.Array, seed: int = 0) -> pa.Array:
    """Fingerprint each text by walking it to its end. A walk never advances past the zero terminator."""
    stream, starts = _symbols(texts)
    samples = np.zeros((SLOTS, len(texts)), np.uint64)
    active_rows = np.arange(len(texts))
    positions = np.tile(starts, (WALKS, 1))
    sample_schedule = _sampled_steps(seed)
    step, (sample_step, slot) = 0, next(sample_schedule)
    while len(active_rows):
        counters = np.arange(
            step * WALKS, (step + STEPS_AT_ONCE) * WALKS, dtype=np.uint64
        ) + np.uint64(seed << 48)
        for multipliers in (mix64(counters).astype(np.uint16) | 1).reshape(
            STEPS_AT_ONCE, WALKS, 1
        ):
            symbols = stream.take(positions)
            while sample_step == step:
                emitted = symbols[slot // SLOTS_PER_WALK]
                samples[slot, active_rows[emitted > 0]] = emitted[
                    emitted > 0
                ] + np.uint64((step * SLOTS + slot) << 16)
                sample_step, slot = next(sample_schedule)
            symbols *= multipliers
            symbols >>= 15
            positions += symbols
            step += 1
        is_active = stream.take(positions).any(axis=0)
        active_rows = active_rows[is_active]
        positions = positions.compress(is_active, axis=1)
    return make_binary_array(
        mix64(samples.T).astype(np.uint8).ravel(), np.arange(len(texts) + 1) * SLOTS
    )


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Return a `SLOTS`-byte fingerprint that depends only on the full text and the seed. Null is treated as empty."""
    return make_batch_udf(
        "binary", lambda: partial(fingerprint_batch, seed=seed), CHUNK_BYTES
    )(sanitize_text(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching fingerprint slots: 1 for identical texts and about 0.05 for unrelated ones."""
    slots = sequence(lit(1), lit(SLOTS))
    return (
        size(
            F.filter(
                slots,
                lambda slot: substring(first, slot, 1) == substring(second, slot, 1),
            )
        )
        / SLOTS
    )


def _hash_shingles(codes: np.ndarray) -> np.ndarray:
    """Hash every character shingle of a text, including the partial shingles at both ends."""
    weights = mix64(np.arange(1, STRETCH_CHARS + 1, dtype=np.uint64))
    return mix64(np.convolve(np.append(codes + np.uint64(1), np.uint64(0)), weights))


def shingle_band_keys(codes: np.ndarray) -> np.ndarray:
    """Return `STRETCH_BANDS` LSH keys for an array of code points. Texts with a low edit rate tend to share some."""
    hashes = _hash_shingles(codes)
    num_slots = STRETCHES_PER_BAND * STRETCH_BANDS
    position_scale = (_PARTS << 48) // (len(hashes) + _PARTS * _LEAST_PART_CHARS)
    hashes += (hashes >> 16) + np.arange(len(hashes), dtype=np.uint64) * np.uint64(
        position_scale
    ) >> 48

    # Hash the shingles into slots in rounds until no slot is empty. Earlier rounds take precedence.
    empty = np.iinfo(np.uint64).max
    min_hashes = np.full(num_slots, empty, np.uint64)
    rounds_done = 0
    rounds_per_batch = 1 + 7 * num_slots // len(hashes)
    while min_hashes.max() == empty:
        rounds = (
            np.arange(rounds_done, rounds_done + rounds_per_batch, dtype=np.uint64)[
                :, None
            ]
            << 48
        )
        round_hashes = mix64(hashes + rounds)
        np.minimum.at(
            min_hashes,
            ((round_hashes & 0xFFFF) * num_slots >> 16).view(np.int64).ravel(),
            (rounds | round_hashes >> 16).ravel(),
        )
        rounds_done += rounds_per_batch
    length_buckets = (
        math.log(len(hashes)) / _LOG_LENGTH_STEP
        + np.arange(STRETCH_BANDS) / STRETCH_BANDS
    )
    return (
        mix64(min_hashes).reshape(-1, STRETCH_BANDS).sum(axis=0)
        + length_buckets.astype(np.uint64)
    ).view(np.int64)


def band_batch(texts: pa.Array) -> pa.Array:
    """Return the `shingle_band_keys` of each text."""
    return pa.array(
        [shingle_band_keys(code_points(text.as_py())) for text in texts],
        pa.list_(pa.int64()),
    )


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance between two arrays of code points is at most `max_edits`.

    Ukkonen's algorithm takes a number of steps quadratic in the edits and Myers' linear in the length, so the
    former is tried only up to the distance at which it is still cheaper.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    ukkonen_limit = min(max_edits, math.isqrt(len(second)) // 2)
    return (
        _is_within_distance_ukkonen(first, second, ukkonen_limit)
        or ukkonen_limit < max_edits
        and _is_within_distance_myers(first, second, max_edits)
    )


def _is_within_distance_myers(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Fill the edit matrix, storing each column's +1 and -1 vertical deltas as two bit vectors (Myers, 1999).

    Only the rows reachable within `max_edits` are stored, and `top_score` is the value above them. Values never
    decrease along the diagonal that ends in the last cell, so the first one above `max_edits` allows an early exit.
    """
    length_diff = len(first) - len(second)
    rows_above = (max_edits - length_diff) // 2 + 1
    rows_below = (max_edits + length_diff) // 2 + 1
    top = bottom = top_score = vertical_pos = vertical_neg = 0
    for start in range(0, len(second), COLUMNS_AT_ONCE):
        columns = second[start : start + COLUMNS_AT_ONCE].tolist()
        end = start + len(columns)
        dropped_rows = max(start - rows_above, 0) - top
        top_score += _sum_vertical_deltas(vertical_pos, vertical_neg, dropped_rows)
        top += dropped_rows
        retained_rows = bottom - top
        bottom = min(end + rows_below, len(first))
        rows = first[top:bottom]
        mask = (1 << bottom - top) - 1
        vertical_pos = (
            vertical_pos >> dropped_rows | mask >> retained_rows << retained_rows
        )
        vertical_neg = vertical_neg >> dropped_rows
        codes = np.array(list(set(columns)), first.dtype)
        packed = np.packbits(rows == codes[:, None], axis=1, bitorder="little")
        match_masks = {
            code: int.from_bytes(bits.tobytes(), "little")
            for code, bits in zip(codes.tolist(), packed)
        }
        for code in columns:
            match_or_neg = match_masks[code] | vertical_neg
            diagonal_zero = (
                (match_or_neg & vertical_pos) + vertical_pos
            ) ^ vertical_pos | match_or_neg
            horizontal_pos = (
                vertical_neg | (diagonal_zero | vertical_pos) ^ mask
            ) << 1 | 1
            vertical_pos = (
                (vertical_pos & diagonal_zero) << 1
                | (diagonal_zero | horizontal_pos) ^ mask
            ) & mask
            vertical_neg = horizontal_pos & diagonal_zero & mask
        top_score += len(columns)
        if (
            end + length_diff >= 0
            and top_score
            + _sum_vertical_deltas(vertical_pos, vertical_neg, end + length_diff - top)
            > max_edits
        ):
            return False
    return True


def _sum_vertical_deltas(vertical_pos: int, vertical_neg: int, num_rows: int) -> int:
    mask = (1 << num_rows) - 1
    return (vertical_pos & mask).bit_count() - (vertical_neg & mask).bit_count()


def _is_within_distance_ukkonen(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Track the furthest row reached on each diagonal of the edit matrix for each edit count (Ukkonen, 1985)."""
    target_diagonal = len(second) - len(first)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        remaining = max_edits - edits
        for diagonal in range(
            max(-edits, target_diagonal - remaining, -len(first)),
            min(edits, target_diagonal + remaining, len(second)) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            end = min(len(first), len(second) - diagonal)
            stride = 64
            while row < end and first[row] == second[row + diagonal]:
                stop = min(row + stride, end)
                mismatches = first[row:stop] != second[row + diagonal : stop + diagonal]
                row = row + int(mismatches.argmax()) if mismatches.any() else stop
                stride = stride * 8
            furthest[diagonal] = min(row, end)
        if furthest.get(target_diagonal) == len(first):
            return True
    return False


def _edit_distance_lower_bound(
    shingle_hashes: np.ndarray, shingle_bitmap: np.ndarray
) -> int:
    """Return a lower bound on edit distance: each non-overlapping shingle missing from the bitmap needs one edit."""
    missing = np.flatnonzero(~shingle_bitmap[shingle_hashes & len(shingle_bitmap) - 1])
    return np.bincount(missing % STRETCH_CHARS, minlength=1).max()


def _verify_tile_pairs(
    tile: pa.Table, groups: Groups, max_edits: int | None, max_share: float
) -> None:
    """Verify the pairs that share a band, after pruning by length, bigram histogram and shingle lower bound."""
    sizes = tile["size"].to_numpy()
    texts = [code_points(text) for text in tile["text"].to_pylist()]
    fingerprint_bands = np.frombuffer(
        b"".join(tile["fingerprint"].to_pylist()), f"i{SLOTS_PER_BAND}"
    ).reshape(len(tile), -1)
    bands = np.hstack([fingerprint_bands, [shingle_band_keys(text) for text in texts]])
    bigram_counts = np.array(
        [
            np.bincount(
                (t[1:] * 31 + t[:-1]) % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS
            )
            for t in texts
        ]
    )
    get_shingle_hashes = cache(lambda row: _hash_shingles(texts[row]).view(np.int64))
    for row in range(1, len(tile)):
        edit_limit = int(max_share * sizes[row])
        edit_limit = edit_limit if max_edits is None else min(edit_limit, max_edits)
        candidates = groups.unsettled(
            row, np.arange(sizes.searchsorted(sizes[row] - edit_limit), row)
        )
        shared_bands = np.count_nonzero(bands[candidates] == bands[row], axis=1)
        candidates = candidates[
            np.argsort(-shared_bands, kind="stable")[: np.count_nonzero(shared_bands)]
        ]
        candidates = candidates[
            np.abs(bigram_counts[candidates] - bigram_counts[row]).sum(axis=1)
            <= 4 * edit_limit
        ]
        if not len(candidates):
            continue
        shingle_bitmap = np.zeros(8 << len(texts[row]).bit_length(), bool)
        shingle_bitmap[get_shingle_hashes(row) & len(shingle_bitmap) - 1] = True
        while len(candidates):
            candidate = int(candidates[0])
            if _edit_distance_lower_bound(
                get_shingle_hashes(candidate), shingle_bitmap
            ) <= edit_limit and is_within_edit_distance(
                texts[candidate], texts[row], edit_limit
            ):
                groups.link(row, candidates[:1])
            candidates = groups.unsettled(row, candidates[1:])


def _build_postings(payloads: DataFrame) -> DataFrame:
    """Build postings for shared fingerprint and shingle band keys. Most keys are unique; a count drops them cheaply."""
    band_starts = range(1, SLOTS, SLOTS_PER_BAND)
    fingerprint_bands = array(
        *(
            xxhash64(lit(start), substring("fingerprint", start, SLOTS_PER_BAND))
            for start in band_starts
        )
    )
    keys = concat(
        fingerprint_bands, make_batch_udf("array<long>", lambda: band_batch)("text")
    ).alias("keys")
    keyed_docs = checkpoint_to_scratch(
        repartition_if_small(payloads).select("doc_id", "size", keys)
    )
    postings = keyed_docs.selectExpr(
        "doc_id", "explode(keys) AS key", f"size + {_HISTOGRAM_BINS} AS weight"
    )
    shared_keys = checkpoint_to_scratch(
        postings.select("key")
        .repartition("key")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return postings.join(hint_hash_join_if_fits(shared_keys), "key", "semi").withColumn(
        "rank", lit(0)
    )


def _estimate_task_count(doc_sizes: DataFrame) -> int:
    """Estimate the number of tasks needed for the band keys and texts of documents with these sizes."""
    num_docs, num_chars = doc_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_keys = num_docs * (SLOTS // SLOTS_PER_BAND + STRETCH_BANDS)
    return 1 + max(num_keys // KEYS_PER_TASK, num_chars // CHARS_PER_TASK)


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    max_share: float = MAX_EDIT_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Cluster (doc_id, text) rows by edit distance: at most `max_share` of the longer text, and `max_edits` if given.

    Returns doc_id and component_id, the minimum id in the connected component. Every link is verified, and identical
    texts are always linked. Other pairs are missed if they share no band, which is rare at any length until the edits
    approach 10% of the text and are spread throughout it. Null text is treated as empty. Rows with the same id are
    deduplicated to the text with the minimum digest. Rows with a null id produce a single row with a null component.
    Other columns are ignored.
    """

    def job() -> DataFrame:
        features = struct(
            text_digest("text").alias("digest"),
            length(sanitize_text("text")).alias("size"),
            fingerprint("text").alias("fingerprint"),
        )
        doc_features = repartition_if_small(docs).select(
            col("doc_id").cast("long"), features.alias("measured")
        )
        deduplicated = checkpoint_to_scratch(
            doc_features.groupBy("doc_id")
            .agg(F.min("measured").alias("least"))
            .select("doc_id", "least.*")
        )
        with in_small_tasks(docs.sparkSession, _estimate_task_count(deduplicated)):
            canonical_ids = checkpoint_to_scratch(
                with_canonical_ids(deduplicated, "doc_id")
            )
            canonical_docs = canonical_ids.filter("doc_id = original")
            fingerprints = canonical_docs.select("doc_id", "size", "fingerprint")
            payloads = checkpoint_to_scratch(
                fetch_texts(docs, canonical_docs).join(fingerprints, "doc_id")
            )
            postings = run_with_scratch_cleanup(
                docs.sparkSession, partial(_build_postings, payloads)
            )
            verify_tile = partial(
                _verify_tile_pairs, max_edits=max_edits, max_share=max_share
            )
            links = checkpoint_to_scratch(
                spanning_links(postings, payloads, verify_tile, block_chars).filter(
                    "a != b"
                )
            )
        return with_connected_components(canonical_ids, "doc_id", links).select(
            "doc_id", "component_id"
        )

    return run_with_scratch_cleanup(docs.sparkSession, job)
