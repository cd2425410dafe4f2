"""Tests for ranking unseen documents from pairwise preferences and filtering at an exact quantile."""

import pyarrow as pa
import pytest

from keepline.llm import quality
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support.compare import collect_rows

GRADES = [n % 3 for n in range(240)]
TRAIN_SIZE = 180


@pytest.fixture(scope="module")
def measured(spark):
    """Compute statistics for clean (grade 2), partly noisy (grade 1) and mostly noisy (grade 0) texts, plus edge cases."""
    generator = TextGenerator(11)

    def make_text(grade):
        return " ".join(
            word + "#$%" * (generator.random() < 0.4 * (2 - grade))
            for word in generator.words(150)
        )

    rows = [
        *enumerate(
            [*map(make_text, GRADES), *EDGE_CASE_TEXTS, generator.prose(100_000)]
        ),
        (None, "x"),
        (243, "x"),
    ]
    return quality.compute_statistics(
        make_documents_df(spark, rows, statistics=["x"] * len(rows))
    )


@pytest.fixture(scope="module")
def grades(spark):
    doc_ids = [*range(TRAIN_SIZE), 0, None, 200, 9999]
    labels = [*GRADES[:TRAIN_SIZE], 0, 1, None, 2]
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "grade": labels}))


@pytest.fixture(scope="module")
def preferences(grades):
    return quality.preferences_from_grades(grades)


@pytest.fixture(scope="module")
def ranked(measured, grades, preferences):
    return collect_rows(
        quality.score_documents(
            measured,
            quality.calibrate(quality.fit(measured, preferences), measured, grades),
            0.3,
        )
    )


def test_pairs_prefer_higher_grade_and_scale_linearly_with_document_count(preferences):
    grade_by_id = dict(enumerate(GRADES)) | {9999: 2}
    pairs = preferences.collect()
    assert all(grade_by_id[winner] > grade_by_id[loser] for winner, loser in pairs)
    assert len(pairs) == (TRAIN_SIZE + 1) * quality.PAIRS_PER_DOC


def test_ranks_and_scores_unseen_documents_by_grade(ranked):
    held_out_rows = sorted(
        (row for row in ranked if row["doc_id"] in range(TRAIN_SIZE, 240)),
        key=lambda row: row["strength"],
    )
    assert [GRADES[row["doc_id"]] for row in held_out_rows] == sorted(
        GRADES[TRAIN_SIZE:]
    )
    assert all(
        (row["score"] > 0.5) == (GRADES[row["doc_id"]] > 0) for row in held_out_rows
    )


def test_scores_all_rows_and_applies_exact_quantile_threshold(ranked):
    threshold = sorted(row["strength"] for row in ranked)[int(0.3 * len(ranked))]
    assert len(ranked) == len(GRADES) + len(EDGE_CASE_TEXTS) + 3
    assert all(
        0 <= row["score"] <= 1 and row["kept"] == (row["strength"] >= threshold)
        for row in ranked
    )


def test_all_documents_tie_and_are_kept_without_preferences(measured, preferences):
    scored_df = quality.score_documents(
        measured, quality.fit(measured, preferences.limit(0)), 0.5
    )
    assert scored_df.select("strength", "score", "kept").distinct().collect() == [
        (0, 0.5, True)
    ]
