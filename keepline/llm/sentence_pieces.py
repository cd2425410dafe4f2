"""SentencePiece encoding and decoding for BPE vocabularies (Kudo and Richardson, 2018).

Encoding keeps a priority queue of adjacent symbol pairs, ordered by the score of the merged piece.
The sentencepiece library reads the model file and normalizes the text. It is also the reference implementation:
a sample of every batch is validated against it, and any mismatch fails the job instead of producing wrong ids.

Encoding and decoding are column functions, so they add no shuffle and do not affect other columns.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from keepline.llm.batches import (
    sanitize_text,
    make_batch_udf,
    make_binary_array,
    get_bytes_and_offsets,
    get_offsets,
    make_struct_array,
)
from keepline.llm.fragments import ID_LIST_TYPE, FragmentEncoder

CHECK_EVERY = 8
SPACE_MARK = "▁"

# Sentinel bytes that never occur in UTF-8. When decoding, 0xFF marks control pieces and 0xFE replaces both raw bytes.
_CONTROL, _NEVER_VALID = 0xFF, 0xFE
_UNDECODED = re.compile("[\udc80-\udcfe]")


def merge_symbols(fragment: str, costs: Mapping[str, float]) -> list[str]:
    """Merge characters into pieces, taking the lowest-cost pair first and the leftmost on ties.

    Symbols are identified by their start offset. The heap uses lazy deletion: entries invalidated by a
    neighboring merge are skipped when popped.
    """
    size = len(fragment)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (costs[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := fragment[i : i + 2]) in costs
    ]
    heapq.heapify(heap)
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev_starts[end] = end, 0, left
        if left and (pair := fragment[prev_starts[left] : end]) in costs:
            heapq.heappush(heap, (costs[pair], prev_starts[left], left, end))
        if end < size and (pair := fragment[left : ends[end]]) in costs:
            heapq.heappush(heap, (costs[pair], left, end, ends[end]))
    return [fragment[start:end] for start, end in enumerate(ends) if end]


class PieceCodec:
    """Encodes and decodes the Arrow batches of one task."""

    def __init__(self, model: bytes, check_every: int):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._check_every = check_every
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                value = int(piece[1:-1], 16)
                self._byte_ids[value] = piece_id
                surfaces.append(bytes([min(value, _NEVER_VALID)]))
            elif processor.is_control(piece_id):
                surfaces.append(bytes([_CONTROL]))
            elif processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        # Splitting between two characters is safe if no piece contains the byte pair at their boundary.
        self._parts_bytes = np.ones((256, 256), bool)
        self._parts_bytes[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            bytes([_CONTROL]).join(map(str.encode, self._ids)), np.uint8
        )
        self._parts_bytes[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._encode_texts = FragmentEncoder(self._may_cut, self._encode_fragments)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._parts_bytes[np.roll(data, 1), data]

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        return pa.array(
            [
                self._number(merge_symbols(fragment, self._costs))
                for fragment in fragments
            ],
            ID_LIST_TYPE,
        )

    def _number(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[value] for value in piece.encode())
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, adding BOS and EOS."""
        raw_texts = texts.to_pylist()
        content_ids = self._encode_texts(
            pa.array(map(self._library.normalize, raw_texts), pa.large_string())
        )
        offsets = get_offsets(content_ids)
        special_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(content_ids)
        )
        values = np.insert(
            content_ids.values.to_numpy(), np.repeat(offsets, 2)[1:-1], special_ids
        )
        ids = pa.ListArray.from_arrays(
            pa.array(offsets + 2 * np.arange(len(offsets)), pa.int32()), values
        )
        expected = self._library.encode(
            raw_texts[:: self._check_every], add_bos=True, add_eos=True, num_threads=1
        )
        self._check(ids, pa.array(expected, ID_LIST_TYPE))
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        values, offsets = ids.flatten(), get_offsets(ids)
        offsets -= offsets[0]
        data, starts = get_bytes_and_offsets(self._surfaces.take(values))
        rows = np.split(values.to_numpy(), offsets[1:-1])
        texts = pa.array(
            map(self._text, rows, make_binary_array(data, starts[offsets]).to_pylist()),
            pa.string(),
        )
        expected = [
            self._library.decode(row.tolist()) if len(row) else ""
            for row in rows[:: self._check_every]
        ]
        self._check(texts, pa.array(expected, pa.string()))
        return texts

    def _text(self, ids: np.ndarray, raw_bytes: bytes) -> str:
        text = _UNDECODED.sub(
            "�",
            raw_bytes.decode("utf-8", "surrogateescape").replace(
                chr(0xDC00 + _CONTROL), ""
            ),
        )
        first_piece = next(
            (
                self._library.id_to_piece(n)
                for n in map(int, ids)
                if not self._library.is_control(n)
            ),
            "",
        )
        return (
            text[1:]
            if self._adds_space and first_piece.startswith(SPACE_MARK)
            else text
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode texts and return the packed token ids with their decoded text."""
        ids = self.encode(texts)
        return make_struct_array(
            ids=make_binary_array(
                ids.values.to_numpy().astype("<u4"), get_offsets(ids)
            ),
            text=self.decode(ids),
        )

    def _check(self, results: pa.Array, expected: pa.Array) -> None:
        if not results[:: self._check_every].equals(expected):
            raise ValueError(
                "the sentencepiece library disagrees; the model must be BPE without user-defined symbols"
            )


def _make_codec_udf(
    method: Callable[[PieceCodec, pa.Array], pa.Array],
    result_type: str,
    model_file: str,
    check_every: int,
) -> Callable[[Column], Column]:
    model = Path(model_file).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if (
        not processor.is_byte(processor.piece_to_id("<0x00>"))
        or min(processor.bos_id(), processor.eos_id()) < 0
    ):
        raise ValueError(f"{model_file} needs byte fallback, a begin id and an end id")

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        codec = PieceCodec(model, check_every)
        return lambda values: method(codec, values)

    return make_batch_udf(result_type, make_batch_fn, chunk_size=2**21)


def encode(
    text: Column | str, model_file: str, check_every: int = CHECK_EVERY
) -> Column:
    """Encode text of any length as token ids, adding BOS and EOS. Null is treated as an empty string.

    One row in `check_every`, and at least one per batch, is validated against the library; 1 validates every row.
    """
    return _make_codec_udf(PieceCodec.encode, "array<int>", model_file, check_every)(
        sanitize_text(text)
    )


def decode(
    ids: Column | str, model_file: str, check_every: int = CHECK_EVERY
) -> Column:
    """Decode an array of token ids to text.

    Control ids and null elements are skipped, and a null array decodes to an empty string. Each byte
    piece that isn't part of a UTF-8 character becomes U+FFFD. An id outside the vocabulary raises an error.
    """
    non_null_ids = coalesce(array_compact(ids), array()).cast("array<int>")
    return _make_codec_udf(PieceCodec.decode, "string", model_file, check_every)(
        non_null_ids
    )


def round_trip(
    text: Column | str, model_file: str, check_every: int = CHECK_EVERY
) -> Column:
    """Encode and decode in one pass, returning a struct of `ids` (little-endian 32-bit integers) and `text`."""
    return _make_codec_udf(
        PieceCodec.round_trip, "ids binary, text string", model_file, check_every
    )(sanitize_text(text))
