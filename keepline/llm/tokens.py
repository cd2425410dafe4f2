"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keepline.llm.fragments import ID_LIST_TYPE, FragmentEncoder

FRAGMENTS_PER_CALL = 1024

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())
_WHITESPACE = _byte_mask(b" \t\n\r")
_STARTS_NON_WHITESPACE = (np.arange(256) > ord(" ")) & ~_byte_mask(
    _UNICODE_SPACE_LEAD_BYTES
)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level pre-tokenizer starts a new word regardless of wider context."""
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    ends_word = (
        _LETTER[prev_bytes] & (_PUNCTUATION | _WHITESPACE)[data]
        | _PUNCTUATION[prev_bytes] & _WHITESPACE[data]
    )
    return ends_word | (data == ord(" ")) & _STARTS_NON_WHITESPACE[next_bytes]


class TokenEncoder:
    """Encodes the Arrow batches of one task, without BOS/EOS tokens, padding or truncation.

    Byte-level vocabularies encode words independently, so each distinct word is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        needs_context = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._by_words = (
            splits_words
            and not (pre_tokenizer["add_prefix_space"] or needs_context)
            and tokenizer.normalizer is None
        )
        self._encode_by_words = FragmentEncoder(self._may_cut, self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_words:
            return self._encode_by_words(texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts not in or next to an added token, as those are extracted before splitting."""
        starts = _find_word_starts(data)
        text = data.tobytes()
        for token in (token for token in self._added if token in text):
            for match in re.finditer(b"(?=%s)" % re.escape(token), text):
                starts[max(match.start() - 1, 0) : match.start() + len(token) + 1] = (
                    False
                )
        return starts

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        chunks = []
        for start in range(0, len(words), FRAGMENTS_PER_CALL):
            batch = words[start : start + FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                np.array(encoding.word_ids), np.arange(len(batch) + 1)
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(encoding.ids, pa.int32())
                )
            )
        return pa.concat_arrays(chunks)
