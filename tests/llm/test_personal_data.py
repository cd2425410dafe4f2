"""Tests for the PII patterns and span tagger. All addresses, numbers and keys are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import personal_data, span_tagger
from keepline.llm.personal_patterns import Span, is_valid, pattern_spans
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_rows

TEXT_FRAGMENTS = [
    *"@@..-+_ (é",
    "a",
    "b.c",
    "1",
    "007",
    "255",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 0100",
]


class PiiTextGenerator(TextGenerator):
    def digits(self, count):
        return "".join(self.choices("0123456789", k=count))

    def value(self, kind):
        if kind == "email":
            return f"{self.words(1)[0]}.{self.digits(2)}@{self.words(1)[0]}.example"
        if kind == "ip":
            return ".".join(str(self.randrange(256)) for _ in range(4))
        if kind == "card":
            return next(
                number
                for number in iter(lambda: self.digits(16), None)
                if is_valid("card", number)
            )
        return f"+1 ({self.digits(3)}) 555-{self.digits(4)}"

    def planted(self, kind, value):
        prefix = self.prose(self.randrange(5, 120))
        return f"{prefix} {value} {self.prose(20)}", (
            kind,
            len(prefix) + 1,
            len(prefix) + 1 + len(value),
        )


@settings(deadline=None, derandomize=True, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert sorted(pattern_spans(text)) == sorted(brute_force.find_pii_spans(text))


def test_scans_long_character_runs_in_linear_time():
    assert not pattern_spans(
        "a" * 10**6 + " @ " + "1" * 10**6 + " " + "0" * 5000 + "1000.1.1.1"
    )


@pytest.fixture(scope="module")
def tagger(spark):
    generator = PiiTextGenerator(14)
    texts = [
        generator.planted(kind, generator.value(kind))[0]
        for kind in ("email", "ip", "card", "phone") * 40
    ]
    texts += [
        f"{generator.prose(9, 'south')} version {n}.{n % 7}, {generator.prose(9)}"
        for n in range(60)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    return personal_data.train(
        personal_data.with_pattern_labels(
            make_documents_df(spark, rows, spans=["x"] * len(rows))
        )
    )


def detect_pii_spans(spark, texts, tagger):
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        personal_data.find("text", tagger).alias("spans")
    )
    return [
        [tuple(span.values()) for span in row["spans"]]
        for row in collect_rows(spans_df)
    ]


def test_tagger_alone_detects_unseen_values_across_window_boundaries(tagger):
    generator = PiiTextGenerator(15)
    texts, spans = zip(
        *(
            generator.planted(kind, generator.value(kind))
            for kind in ("email", "ip", "card", "phone") * 100
        )
    )
    is_detected = [
        predicted == [span]
        for predicted, span in zip(
            tagger.tag(texts, span_tagger.build_symbol_table()), spans
        )
    ]
    stride = span_tagger.STRIDE
    boundary_results = [
        detected
        for detected, (_, start, end) in zip(is_detected, spans)
        if start // stride < end // stride
    ]
    assert sum(is_detected) >= 0.95 * len(spans)
    assert len(boundary_results) > 10 and sum(boundary_results) >= 0.9 * len(
        boundary_results
    )


def test_tagger_detects_formats_missed_by_patterns(spark, tagger):
    generator = PiiTextGenerator(16)
    cases = [
        generator.planted("phone", generator.value("phone")[3:]) for _ in range(20)
    ]
    cases += [
        generator.planted("email", generator.value("email").replace("@", " [at] "))
        for _ in range(20)
    ]
    detected_spans = detect_pii_spans(spark, [text for text, _ in cases], tagger)
    assert (
        sum(spans == [(*span, True)] for spans, (_, span) in zip(detected_spans, cases))
        >= 34
    )


def test_redact_leaves_clean_and_edge_case_texts_unchanged(spark, tagger):
    hard_negatives = [
        "order 4111111111111112 of 12",
        "at 300.1.2.3 or version 2.0.",
        "call +1 55",
    ]
    texts = [*EDGE_CASE_TEXTS, *hard_negatives, TextGenerator(17).prose(50_000)]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert [
        text
        for (text,) in docs_df.select(personal_data.redact("text", tagger)).collect()
    ] == texts


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark):
    text = "🏫 4111111111111111@x.example, 10.0.0.1"
    assert detect_pii_spans(spark, [text], None) == [
        [("email", 2, 28, False), ("card", 2, 18, False), ("ip", 30, 38, False)]
    ]
    assert (
        make_documents_df(spark, {1: text})
        .select(personal_data.redact("text", None))
        .first()[0]
        == "🏫 <EMAIL>, <IP>"
    )


def test_tagger_learns_custom_entity_type():
    generator = PiiTextGenerator(18)
    cases = [generator.planted("key", f"KEY-{generator.digits(6)}") for _ in range(60)]
    excerpts = [
        (text[start - 20 : end + 20], [Span(kind, 20, 30)])
        for text, (kind, start, end) in cases[:40]
    ]
    tagger = span_tagger.fit(
        excerpts + [(generator.prose(12), []) for _ in range(40)], steps=80
    )
    assert tagger.tag(
        [text for text, _ in cases[40:]], span_tagger.build_symbol_table()
    ) == [[s] for _, s in cases[40:]]


def test_train_returns_none_without_valid_spans(spark):
    invalid_spans_expr = "array(NULL, struct('ip', 5, 99), struct('ip', 2, 2), struct(NULL, 0, 1)) AS spans"
    assert (
        personal_data.train(
            make_documents_df(spark, {1: "short", 2: None}).selectExpr(
                "*", invalid_spans_expr
            )
        )
        is None
    )
