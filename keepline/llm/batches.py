"""Helpers for Arrow UDFs that process whole texts in size-bounded batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 2**22


def sanitize_text(column: Column | str) -> Column:
    """Prepare input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each value in a string, binary or list array, plus the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' contiguous bytes, and their offsets into that view."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunk_bounds(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield array slices of about `chunk_size` bytes or list elements each, without splitting a value."""
    if len(values):
        starts = np.flatnonzero(
            np.diff(get_offsets(values)[:-1] // chunk_size, prepend=-1)
        ).tolist()
        yield from map(slice, starts, [*starts[1:], len(values)])


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_batch_udf(
    return_type: str,
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a text or array column.

    `make_processor` runs once per task and returns the function to apply to each chunk.
    """

    @arrow_udf(return_type)
    def process_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for batch in batches:
            for chunk in chunk_bounds(batch, chunk_size):
                processor = processor or make_processor()
                yield processor(batch[chunk])
            release_memory()

    return process_in_chunks


def make_struct_array(**fields: pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
