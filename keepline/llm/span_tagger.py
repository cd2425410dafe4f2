"""A character-level BiLSTM-CRF span tagger (Lample et al., 2016) for texts of any length.

Texts are scored in overlapping windows, in batches of about a thousand. Each character takes its scores from the
window in which it has a full margin of context on both sides. The CRF is then decoded over the whole text,
so spans can cross window boundaries. Decoding stays cheap because the path is fixed wherever the "outside"
tag is provably optimal, and only the segments in between need Viterbi decoding.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from keepline.llm import crf
from keepline.llm.batches import code_points
from keepline.llm.personal_patterns import Span, generate_format_variants
from keepline.llm.recurrent import BiLstm, adam, stack_directions

# The window batch size avoids a power of two, since rows of that length cause cache conflict misses.
STRIDE, MARGIN, WINDOWS_AT_ONCE = 256, 32, 1008
EMBEDDING, HIDDEN = 6, 10
STEPS = 300
BATCH = 48
EXAMPLE_CHARS = 64
LEARNING_RATE = 0.04

# The vocabulary is ASCII, plus one symbol for other letters and one for everything else. Newline is used for padding.
_OTHER_LETTER = 128
_OTHER = 129
_SYMBOLS = 130
_PADDING = ord("\n")

# Bounding the transitions lets the emission scores alone determine the path on ordinary text.
_TRANSITION_BOUND = 1.0


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to symbol id."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    non_ascii_symbols = np.where(
        np.char.isalpha(codes.view("<U1")), _OTHER_LETTER, _OTHER
    )
    return np.where(codes < 128, codes, non_ascii_symbols).astype(np.uint8)


@dataclass(frozen=True)
class SpanTagger:
    """BiLSTM-CRF with BIO tags: tag 2k + 1 begins a span of `kinds[k]` and tag 2k + 2 continues it."""

    kinds: tuple[str, ...]
    embeddings: np.ndarray
    network: BiLstm
    transitions: np.ndarray

    def tag(self, texts: Sequence[str], symbol_table: np.ndarray) -> list[list[Span]]:
        """Return the spans in each text's highest-scoring tag sequence."""
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // STRIDE)
        offsets = np.append(0, np.cumsum(window_counts * STRIDE + MARGIN))
        stream = np.full(offsets[-1] + STRIDE + MARGIN, _PADDING, np.uint8)
        for text, offset in zip(texts, offsets + MARGIN):
            stream[offset : offset + len(text)] = symbol_table.take(code_points(text))
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        window_starts = (
            np.arange(len(text_ids))
            - (np.cumsum(window_counts) - window_counts)[text_ids]
        ) * STRIDE

        spans: list[list[Span]] = [[] for _ in texts]
        if len(text_ids):
            window, step, scores = map(
                np.concatenate,
                zip(*self._doubtful(stream, offsets[text_ids] + window_starts)),
            )
            is_text = window_starts[window] + step < lengths[text_ids[window]]
            char_text_ids = text_ids[window][is_text]
            positions = (window_starts[window] + step)[is_text]
            for text, span in self._decode(char_text_ids, positions, scores[is_text]):
                spans[text].append(span)
        return spans

    def _doubtful(
        self, stream: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window index, offset past the margin, and scores of each character that may be in a span."""
        windows = np.lib.stride_tricks.sliding_window_view(stream, STRIDE + 2 * MARGIN)
        score_buffer = np.empty(
            (STRIDE, 2, len(self.transitions), min(len(starts), WINDOWS_AT_ONCE)),
            np.float32,
        )
        for batch_offset in range(0, len(starts), WINDOWS_AT_ONCE):
            batch_starts = starts[batch_offset : batch_offset + WINDOWS_AT_ONCE]
            symbols = np.ascontiguousarray(
                stack_directions(windows[batch_starts].T)[:-MARGIN]
            )
            steps = (
                self.embeddings.take(step, axis=0).swapaxes(1, 2) for step in symbols
            )
            direction_scores = score_buffer[..., : len(batch_starts)]
            for position, state in enumerate(
                self.network.sweep(steps, len(batch_starts)), -MARGIN
            ):
                if position >= 0:
                    np.matmul(
                        self.network.readout, state, out=direction_scores[position]
                    )
            scores = direction_scores[:, 0]
            for forward, backward in zip(scores, direction_scores[::-1, 1]):
                forward += backward
            window, position = np.nonzero(
                crf.find_ambiguous_positions(scores, self.transitions).T
            )
            yield window + batch_offset, position, scores[position, :, window]

    def _decode(
        self, text_ids: np.ndarray, positions: np.ndarray, scores: np.ndarray
    ) -> Iterator[tuple[int, Span]]:
        is_segment_start = (np.diff(text_ids, prepend=-1) != 0) | (
            np.diff(positions, prepend=-2) != 1
        )
        tags = crf.viterbi_decode(
            scores, np.flatnonzero(is_segment_start), self.transitions
        ).astype(int)
        kinds = (tags - 1) // 2
        bounds = np.flatnonzero(
            np.append(
                is_segment_start | (tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0),
                True,
            )
        )
        is_span = tags[bounds[:-1]] > 0
        for start, end in zip(bounds[:-1][is_span], bounds[1:][is_span]):
            yield text_ids[start], Span(
                self.kinds[kinds[start]],
                int(positions[start]),
                int(positions[end - 1]) + 1,
            )


class _TrainingSampler:
    """Samples training sequences from labelled excerpts.

    Half are random crops of the excerpts. The rest are augmented: known spans are spliced into unrelated text,
    in a random format variant and with random digits, so that the tagger learns formats rather than values.
    """

    def __init__(
        self,
        excerpts: Sequence[tuple[str, list[Span]]],
        kinds: Sequence[str],
        random: np.random.Generator,
    ):
        self._random = random
        self._symbols = build_symbol_table()
        self._kinds = kinds
        self._excerpts = [self._tagged(text, spans) for text, spans in excerpts]
        self._plain = [tagged for tagged in self._excerpts if not tagged[1].any()] or [
            self._tagged("", [])
        ]
        values = [
            (span.kind, text[span.start : span.end])
            for text, spans in excerpts
            for span in spans
        ]
        self._spellings = [
            [
                self._between_spaces(kind, variant)
                for variant in (value, *generate_format_variants(kind, value))
            ]
            for kind, value in values
        ]

    def _between_spaces(self, kind: str, variant: str) -> np.ndarray:
        return self._tagged(f" {variant} ", [Span(kind, 1, len(variant) + 1)])

    def _tagged(self, text: str, spans: list[Span]) -> np.ndarray:
        tags = np.zeros(len(text), np.uint8)
        for kind, start, end in spans:
            tags[start:end] = 2 * self._kinds.index(kind) + 2
            tags[start] -= 1
        return np.stack([self._symbols[code_points(text)], tags])

    def _any(self, options: Sequence):
        return options[self._random.integers(len(options))]

    def _cut(self, tagged: np.ndarray, size: int) -> np.ndarray:
        start = self._random.integers(max(tagged.shape[1] - size, 0) + 1)
        return tagged[:, start : start + size]

    def _spliced(self) -> np.ndarray:
        prefix = self._cut(
            self._any(self._plain), self._random.integers(EXAMPLE_CHARS // 3)
        )
        second_span = (
            self._any(self._any(self._spellings))[:, 1:]
            if self._random.random() < 0.3
            else prefix[:, :0]
        )
        suffix = self._cut(self._any(self._plain), EXAMPLE_CHARS)
        return np.hstack(
            [prefix, self._any(self._any(self._spellings)), second_span, suffix]
        )[:, :EXAMPLE_CHARS]

    def batch(self) -> np.ndarray:
        """Sample a batch of symbols and tags, each of shape (step, sequence)."""
        batch = np.zeros((2, EXAMPLE_CHARS, BATCH), np.uint8)
        batch[0] = _PADDING
        for i in range(BATCH):
            example = (
                self._spliced()
                if i % 2
                else self._cut(self._any(self._excerpts), EXAMPLE_CHARS)
            )
            batch[:, : example.shape[1], i] = example
        augmented = batch[0, :, 1::2]
        is_digit = (augmented >= ord("0")) & (augmented <= ord("9"))
        augmented[is_digit] = self._random.integers(
            ord("0"), ord("9") + 1, np.count_nonzero(is_digit)
        )
        return batch


def fit(
    excerpts: Sequence[tuple[str, list[Span]]], steps: int = STEPS, seed: int = 0
) -> SpanTagger:
    """Train a tagger on short texts with labelled spans. At least one span is required."""
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({span.kind for _, spans in excerpts for span in spans}))
    sampler = _TrainingSampler(excerpts, kinds, rng)
    tag_count = 2 * len(kinds) + 1

    # Digits share one initial embedding and letters another, which helps the model generalize to rare characters.
    char_classes = [
        ord("0") if c.isdigit() else ord("a") if c.isalpha() else ord(c)
        for c in map(chr, range(128))
    ]
    embeddings = rng.normal(0, 1, (_SYMBOLS, EMBEDDING)).astype(np.float32)[
        [*char_classes, ord("a"), _OTHER]
    ]
    embeddings[:, 0] = 1
    network = BiLstm.untrained(EMBEDDING, HIDDEN, tag_count, rng)
    transitions = np.zeros((tag_count, tag_count), np.float32)

    def compute_batch_gradients() -> tuple[np.ndarray, ...]:
        symbols, tags = sampler.batch()
        np.clip(transitions, -_TRANSITION_BOUND, _TRANSITION_BOUND, out=transitions)
        grad_transitions = np.empty_like(transitions)

        def loss_gradient(scores: np.ndarray) -> np.ndarray:
            grad_scores, grad_transitions[:] = crf.compute_gradients(
                scores, tags, transitions
            )
            return grad_scores

        grad_gates, grad_readout, grad_inputs = network.differentiate(
            embeddings[symbols].swapaxes(1, 2), loss_gradient
        )
        columns = [
            np.bincount(symbols.ravel(), column.ravel(), _SYMBOLS)
            for column in grad_inputs.swapaxes(0, 1)
        ]
        return np.column_stack(columns), grad_gates, grad_readout, grad_transitions

    adam(
        [embeddings, network.gates, network.readout, transitions],
        compute_batch_gradients,
        steps,
        LEARNING_RATE,
    )
    return SpanTagger(kinds, embeddings, network, transitions)
