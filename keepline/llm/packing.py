"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., ICML 2024).

Documents are split only if they exceed the context window. The resulting chunks are hash-partitioned into pools
of bounded size, and each pool is packed independently: longest chunk first, each into the open sequence with the
tightest fit. A pool has far more chunks than distinct lengths, so this is nearly as efficient as global packing.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format training loaders read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from keepline.llm.batches import (
    sanitize_text,
    make_binary_array,
    chunk_bounds,
    get_offsets,
    release_memory,
)
from keepline.llm.tables import repartition_if_small
from keepline.llm.tokens import TokenEncoder

WINDOW = 1024
POOL_PIECES = 2**15
ID_BYTES = 4
ROWS_PER_BATCH = 2048


class OpenWindows:
    """Partially filled windows indexed by remaining capacity, with a segment tree for log-time best-fit lookups.

    Leaf c stores c if some window has exactly that capacity left. Each inner node stores its subtree's maximum.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with the given remaining capacity."""
        self._windows[capacity].append(window_id)
        if len(self._windows[capacity]) == 1:
            self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` tokens and return its id and capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._first_leaf
        window_id = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit(lengths: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Assign chunks to best-fit windows in the given order, yielding the window id and offset of each."""
    open_windows, num_windows = OpenWindows(window), 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {window}"
            )
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_id + 1)
        if capacity > length:
            open_windows.add(window_id, capacity - length)
        yield window_id, window - capacity


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, eos_id: int = 0
) -> DataFrame:
    """Tokenize (doc_id, text), append `eos_id`, and split into window-sized chunks plus a remainder.

    Returns doc_id, start, length, doc_tokens, ids and copy per chunk. Null or empty text yields only the EOS token.
    Each row is treated as a separate document, even if its id is null or duplicated. Other columns are ignored.

    `copy` numbers duplicate rows within a task from 0, acting as a salt so that `assign_to_sequences` spreads them
    across pools. Duplicates are interchangeable, so a retried task produces the same chunks in any read order.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, hash_counts = None, Counter()
        for batch in batches:
            encode = encode or TokenEncoder(tokenizer_json)
            copy_indices = np.fromiter(
                _number_duplicates(batch["row_hash"].to_pylist(), hash_counts), np.int64
            )
            for rows in chunk_bounds(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    copy_indices[rows],
                    encode(batch["text"][rows]),
                    window,
                    eos_id,
                )
            release_memory()

    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    hashed = texts.withColumn("row_hash", xxhash64("doc_id", "text"))
    return hashed.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary, copy long",
    )


def _number_duplicates(row_hashes: list[int], hash_counts: Counter) -> Iterator[int]:
    for row_hash in row_hashes:
        hash_counts[row_hash] += 1
        yield hash_counts[row_hash] - 1


def _build_piece_batch(
    doc_ids: pa.Array,
    copy_indices: np.ndarray,
    token_ids: pa.ListArray,
    window: int,
    eos_id: int,
) -> pa.RecordBatch:
    offsets = get_offsets(token_ids)
    flat_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    binary_ids = make_binary_array(flat_ids, np.append(0, np.cumsum(lengths)))
    fields = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": binary_ids,
        "copy": copy_indices[doc_indices],
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **fields})


def estimate_pool_count(
    docs: DataFrame, window: int = WINDOW, pool_pieces: int = POOL_PIECES
) -> int:
    """Estimate the pools needed for `pool_pieces` chunks each, using byte count as an upper bound on token count."""
    num_docs, total_bytes = docs.select(count("*"), F.sum(octet_length("text"))).first()
    return 1 + (num_docs + (total_bytes or 0) // window) // pool_pieces


def assign_to_sequences(
    chunks: DataFrame, num_pools: int, window: int = WINDOW
) -> DataFrame:
    """Add or replace `sequence_id` and `offset` on chunks with doc_id, start and length.

    Ties on length are broken by doc_id and start, so the result is independent of input order and partitioning.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pool = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([batch["piece"] for batch in batches])
        )
        order = pc.sort_indices(
            pool,
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")],
        )
        assignments = np.array(
            list(best_fit(pool["length"].take(order).to_pylist(), window))
        )
        for batch_start in range(0, len(pool), ROWS_PER_BATCH):
            window_ids, offsets = assignments[
                batch_start : batch_start + ROWS_PER_BATCH
            ].T
            rows = pool.take(order[batch_start : batch_start + ROWS_PER_BATCH])
            assigned = rows.append_column(
                "sequence_id", pa.array(window_ids * num_pools + key[0].as_py())
            )
            yield assigned.append_column("offset", pa.array(offsets))
        del pool
        release_memory()

    pooled = chunks.select(struct("*").alias("piece")).withColumn(
        "pool", pmod(xxhash64("piece"), num_pools)
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, eos_id: int = 0
) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence id and offset. Empty input yields no rows."""
    return assign_to_sequences(
        chunk_documents(docs, tokenizer_path, window, eos_id),
        estimate_pool_count(docs, window),
        window,
    )


def build_sequences(
    assigned_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into sequence_id, n_tokens, piece_lengths (for attention masks) and padded ids.

    A sequence is padded to the window size unless its length is a power of two.
    """
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    pad_count_sql = f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)"
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
    )
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.length AS piece_lengths",
        f"reduce(pieces.ids, X'', (head, ids) -> head || ids) || unhex(repeat('{pad_hex}', int({pad_count_sql}))) AS ids",
    )
