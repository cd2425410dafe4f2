"""Detect and redact personal data (PII) using regex patterns supplemented by a trained character-level tagger.

The tagger trains on labelled spans of any kind. If no labels are available, `with_pattern_labels` generates them,
and the tagger then detects what the patterns miss: alternative formats and values with no clear delimiter.
A neural network can't compute checksums, so its spans of the standard kinds are validated like pattern matches.

`find` and `redact` are column functions. They scan every text in full and add no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, col

from keepline.llm import span_tagger
from keepline.llm.batches import sanitize_text, make_batch_udf
from keepline.llm.personal_patterns import KINDS, Span, is_plausible, pattern_spans
from keepline.llm.span_tagger import SpanTagger
from keepline.llm.tables import collect_training_sample

MAX_TRAINING_DOCS = 10_000

# Training sample limits: maximum spans per document, maximum span length, and context on each side of a span.
SPANS_PER_DOC = 8
LONGEST_SPAN = 200
CONTEXT_CHARS = 40

# Sample one in this many documents without spans as a negative example.
PLAIN_DOC_EVERY = 8

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"
_DIGIT = re.compile("[0-9]")
_LONG_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){9}")


def with_pattern_labels(docs: DataFrame) -> DataFrame:
    """Return doc_id, text and a `spans` column of valid regex matches."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(pattern_spans, texts.to_pylist()), _SPANS_TYPE)

    return docs.select(
        "doc_id",
        "text",
        make_batch_udf(_SPANS_DDL, lambda: label_batch)(sanitize_text("text")).alias(
            "spans"
        ),
    )


def train(
    labelled_docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, seed: int = 0
) -> SpanTagger | None:
    """Train a tagger on at most `max_docs` rows of (doc_id, text, spans), sampled by a hash of the id.

    `spans` is an array of (kind, start, end). Null, empty and out-of-bounds spans are ignored.
    Returns None if no usable spans remain.
    """
    excerpts_udf = arrow_udf(
        _excerpt_batch, f"array<struct<text: string, spans: {_SPANS_DDL}>>"
    )
    excerpts_col = excerpts_udf(
        sanitize_text("text"), array_compact(col("spans").cast(_SPANS_DDL))
    ).alias("excerpts")
    sample = collect_training_sample(labelled_docs, "doc_id", max_docs, excerpts_col)[
        "excerpts"
    ].to_pylist()
    examples = [
        (excerpt["text"], [Span(**span) for span in excerpt["spans"]])
        for row in sample
        for excerpt in row
    ]
    return (
        span_tagger.fit(examples, seed=seed)
        if any(spans for _, spans in examples)
        else None
    )


def _excerpt_batch(texts: pa.Array, labels: pa.Array) -> pa.Array:
    excerpts = []
    for text, spans in zip(texts.to_pylist(), labels.to_pylist()):
        non_null_spans = [
            Span(**span) for span in spans or () if None not in span.values()
        ]
        excerpts.append(
            list(
                _excerpts(
                    text,
                    [
                        span
                        for span in non_null_spans
                        if 0 <= span.start < span.end <= len(text)
                    ],
                )
            )
        )
    return pa.array(
        excerpts, pa.list_(pa.struct([("text", pa.string()), ("spans", _SPANS_TYPE)]))
    )


def _excerpts(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """Yield training excerpts around sampled spans, the first digit and a random position.

    Excerpts with an unlabelled long number are skipped. Only a checksum or digit count distinguishes such a
    number from a valid one, so including it would train the tagger to miss valid numbers.
    """
    rng = np.random.default_rng(len(text))
    short_spans = [span for span in spans if span.end - span.start <= LONGEST_SPAN]
    ranges = [
        short_spans[index][1:]
        for index in rng.permutation(len(short_spans))[:SPANS_PER_DOC]
    ]
    if digit := _DIGIT.search(text):
        ranges.append(digit.span())
    if text and (spans or rng.integers(PLAIN_DOC_EVERY) == 0):
        ranges.append((int(rng.integers(len(text))),) * 2)
    for start, end in ranges:
        start, end = max(start - CONTEXT_CHARS, 0), min(end + CONTEXT_CHARS, len(text))
        overlapping = (span for span in spans if span.start < end and span.end > start)
        clipped = [
            Span(span.kind, max(span.start, start) - start, min(span.end, end) - start)
            for span in overlapping
        ]
        number_starts = (
            match.start() for match in _LONG_NUMBER.finditer(text[start:end])
        )
        if all(
            any(span.start <= pos < span.end for span in clipped)
            for pos in number_starts
        ):
            yield text[start:end], clipped


def _span_sort_key(found: tuple[str, int, int, bool]) -> tuple:
    kind, start, end, _ = found
    return start, KINDS.index(kind) if kind in KINDS else len(KINDS), kind, end


def _merge_with_pattern_spans(
    text: str, tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    regex_spans = pattern_spans(text)
    is_covered = np.zeros(len(text) if tagged else 0, bool)
    for _, start, end in regex_spans:
        is_covered[start:end] = True
    extra_spans = [
        span
        for span in tagged
        if not is_covered[span.start : span.end].any() and is_plausible(text, span)
    ]
    return sorted(
        [(*span, False) for span in regex_spans]
        + [(*span, True) for span in extra_spans],
        key=_span_sort_key,
    )


def _make_span_finder(
    tagger: SpanTagger | None,
) -> Callable[[list[str]], list[list[tuple[str, int, int, bool]]]]:
    symbols = span_tagger.build_symbol_table()
    return lambda texts: list(
        map(
            _merge_with_pattern_spans,
            texts,
            tagger.tag(texts, symbols) if tagger else [[]] * len(texts),
        )
    )


def find(text: Column | str, tagger: SpanTagger | None) -> Column:
    """Return PII spans as an array of (kind, start, end, tagged), sorted by start and then by `KINDS` order.

    Offsets are in code points. All valid pattern matches are included. The tagger adds spans that overlap none
    of them, with `tagged` set to true. Null or empty text has no spans.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        find_spans = _make_span_finder(tagger)
        result_type = pa.list_(pa.struct([*_SPAN_FIELDS, ("tagged", pa.bool_())]))
        return lambda texts: pa.array(find_spans(texts.to_pylist()), result_type)

    find_spans_udf = make_batch_udf(
        "array<struct<kind: string, start: long, end: long, tagged: boolean>>",
        make_batch_fn,
    )
    return find_spans_udf(sanitize_text(text))


def redact(text: Column | str, tagger: SpanTagger | None) -> Column:
    """Replace each span detected by `find` with a placeholder such as `<EMAIL>`.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is unchanged.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        find_spans = _make_span_finder(tagger)

        def mask_batch(texts: pa.Array) -> pa.Array:
            text_list = texts.to_pylist()
            return pa.array(
                map(_mask_spans, text_list, find_spans(text_list)), pa.string()
            )

        return mask_batch

    return coalesce(make_batch_udf("string", make_batch_fn)(sanitize_text(text)), text)


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str | None:
    parts, prev_end = [], 0
    for kind, start, end, _ in spans:
        if start >= prev_end:
            parts += [text[prev_end:start], f"<{kind.upper()}>"]
        prev_end = max(prev_end, end)
    return "".join(parts) + text[prev_end:] if spans else None
