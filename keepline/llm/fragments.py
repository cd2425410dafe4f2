"""Cached tokenization that encodes each distinct text fragment only once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.batches import get_bytes_and_offsets

ID_LIST_TYPE = pa.list_(pa.int32())

# The cache is cleared once it exceeds this size, which costs time but does not affect results.
MAX_CACHE_SIZE = 2**20


class FragmentEncoder:
    """Splits texts at guaranteed token boundaries, encodes uncached fragments, and concatenates the token ids.

    `find_boundaries` returns a mask of the bytes where a fragment may start. `encode` maps fragments to token ids.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], pa.ListArray],
    ):
        self._may_cut = find_boundaries
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        is_start = np.append(self._may_cut(data), True)
        # Don't split at a text's last byte, since that decision could depend on the next text in the buffer.
        is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        fragments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        dict_encoded = fragments.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(starts, offsets)), token_ids.values
        )

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.ListArray:
        if len(self._fragments) > MAX_CACHE_SIZE:
            self._forget()
        cache_indices = np.array(
            pc.index_in(distinct_fragments, self._fragments).fill_null(-1)
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_fragments = distinct_fragments.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._fragments) + np.arange(
                len(new_fragments)
            )
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_fragments.to_pylist())]
            )
        return self._ids.take(cache_indices)
