"""Hash functions for words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from keepline.llm.numerics import mix64

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return texts as UTF-8 bytes, whose ASCII-only `split` and `lower` match this module's definition of a word."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit rolling hash of each n-gram of `width` words from the word hashes."""
    num_ngrams = len(word_hashes) - width + 1
    if num_ngrams <= 0 or width == 0:
        return np.empty(0, np.int64)
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), _BASE, np.uint64).cumprod(),
        out=sums[1:],
    )
    return mix64(
        (sums[width:] - sums[:num_ngrams])
        * np.full(num_ngrams, _INVERSE, np.uint64).cumprod()
    ).view(np.int64)
