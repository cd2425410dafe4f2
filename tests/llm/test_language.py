"""Tests for language detection accuracy on held-out texts and for confidence score calibration."""

import numpy as np
import pytest

from keepline.llm import language
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    make_documents_df,
)
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def identify(spark):
    generator = TextGenerator(7)
    labels = [*SYLLABLES] * 60
    rows = [
        *enumerate(generator.prose(60, label) for label in labels),
        (None, generator.prose(9)),
        (500, None),
        (501, "abc"),
    ]
    model = language.train(
        make_documents_df(
            spark, rows + rows[:9], lang=[*labels, "north", "ghost", None, *labels[:9]]
        )
    )
    assert model.languages == ("east", "north", "south")

    def predict(texts):
        docs = make_documents_df(spark, enumerate(texts), score=["x"] * len(texts))
        return collect_rows(
            docs.select(language.detect_language("text", model).alias("answer")).select(
                "answer.*"
            )
        )

    return predict


def test_classifies_held_out_texts_regardless_of_case_and_length(identify):
    generator = TextGenerator(8)
    labels = [*SYLLABLES] * 40
    texts = [
        generator.prose(50_000 if n == 0 else 8, label)
        for n, label in enumerate(labels)
    ]
    predictions = identify(
        [text.upper() if n % 2 else text for n, text in enumerate(texts)]
    )
    assert [(pred["lang_pred"], pred["rejected"]) for pred in predictions] == [
        (label, False) for label in labels
    ]


def test_prediction_uses_full_text_not_just_prefix(identify):
    generator = TextGenerator(9)
    assert (
        identify([generator.prose(3000, "north") + generator.prose(9000, "south")])[0][
            "lang_pred"
        ]
        == "south"
    )


def test_scores_are_calibrated_for_short_texts(identify):
    generator = TextGenerator(10)
    labels = [*SYLLABLES] * 300
    predictions = identify(
        [generator.words(1, label)[0][: generator.randint(1, 3)] for label in labels]
    )
    is_correct = np.array(
        [pred["lang_pred"] == label for pred, label in zip(predictions, labels)]
    )
    is_rejected = np.array([pred["rejected"] for pred in predictions])
    assert (
        abs(np.mean([pred["score"] for pred in predictions]) - is_correct.mean()) < 0.1
    )
    assert is_correct[~is_rejected].mean() >= is_correct.mean()


def test_rejects_texts_without_letters_or_in_unknown_script(identify):
    predictions = dict(
        zip([*EDGE_CASE_TEXTS, "שלום"], identify([*EDGE_CASE_TEXTS, "שלום"]))
    )
    undetermined = {
        text
        for text, pred in predictions.items()
        if tuple(pred.values()) == ("und", 0, True)
    }
    assert undetermined == {None, "", " \t\n\v\f\r", "12345 67890 !!!"}
    assert (
        predictions["שלום"]["rejected"]
        and predictions["שלום"]["lang_pred"] in SYLLABLES
    )
    assert all(0 <= pred["score"] <= 1 for pred in predictions.values())


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, {1: "some text"}).selectExpr("*", "NULL AS lang")
    assert docs.select(language.detect_language("text", language.train(docs))).first()[
        0
    ] == ("und", 0, True)
