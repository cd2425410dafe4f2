"""Score document quality from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and one document is preferred to another with
probability sigmoid(difference of strengths). The weights are therefore fitted by logistic regression on the feature
differences of preference pairs. Documents at or above a strength quantile are then retained.

The texts are scanned once, by `compute_statistics`. All later steps use only the per-document statistics.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, tanh, xxhash64

from keepline.llm.batches import sanitize_text, make_batch_udf
from keepline.llm.numerics import fit_logistic
from keepline.llm.tables import (
    repartition_if_small,
    checkpoint_to_scratch,
    collect_training_sample,
)

MAX_LABELLED_DOCS = 20_000
MAX_PAIRS = 30_000
PAIRS_PER_DOC = 8

# Each statistic gets a piecewise-linear encoding with knots at these quantiles, allowing non-monotonic effects.
KNOT_QUANTILES = (0, 0.02, 0.06, 0.15, 0.5, 0.85, 0.94, 0.98, 1)
RIDGE_PER_PAIR = 1e-4

# Strengths are bounded and rounded, so their exact histogram stays small regardless of corpus size.
STRENGTH_DECIMALS = 3

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "sentence_marks": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_lines",
    "finished_lines",
)


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(lengths.sum() / n_words),
        np.count_nonzero(lengths <= 3) / n_words,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]


def _compute_statistics_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_text_statistics, texts.cast(pa.binary()).to_pylist()),
        pa.list_(pa.float32()),
    )


def _to_feature_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        statistics.combine_chunks()
        if isinstance(statistics, pa.ChunkedArray)
        else statistics
    )
    return combined.flatten().to_numpy().astype(float).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """A Bradley-Terry model over piecewise-linear features.

    Feature i rises from 0 to 1 as statistic `sources[i]` goes from `lows[i]` to `highs[i]`.
    """

    sources: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the piecewise-linear features for each row of statistics."""
        return np.clip(
            (statistics[:, self.sources] - self.lows) / (self.highs - self.lows), 0, 1
        )

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength for each row of statistics."""
        return np.round(self.features(statistics) @ self.weights, STRENGTH_DECIMALS)


def compute_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id and the `STATISTICS` of the full text for every row. Null text is treated as empty."""
    statistics = make_batch_udf("array<float>", lambda: _compute_statistics_batch)(
        sanitize_text("text")
    )
    return checkpoint_to_scratch(
        repartition_if_small(docs).select("doc_id", statistics.alias("statistics"))
    )


def preferences_from_grades(
    grades: DataFrame, max_docs: int = MAX_LABELLED_DOCS, seed: int = 0
) -> DataFrame:
    """Build (winner, loser) pairs from at most `max_docs` rows of (doc_id, grade); the higher grade wins.

    Each document is paired with a few random documents that have a different grade. Ties and nulls yield no pairs.
    """
    valid_grades = grades.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    sample = collect_training_sample(valid_grades, "doc_id", max_docs, "grade").sort_by(
        "grade"
    )
    ids = sample["doc_id"].to_numpy()
    grade = sample["grade"].to_numpy()
    tie_starts = np.searchsorted(grade, grade)
    tie_counts = np.searchsorted(grade, grade, "right") - tie_starts
    left_idx = np.repeat(np.flatnonzero(tie_counts < len(ids)), PAIRS_PER_DOC)
    right_idx = np.random.default_rng(seed).integers(len(ids) - tie_counts[left_idx])
    right_idx += tie_counts[left_idx] * (right_idx >= tie_starts[left_idx])
    pairs = pa.table(
        {
            "winner": ids[np.maximum(left_idx, right_idx)],
            "loser": ids[np.minimum(left_idx, right_idx)],
        }
    )
    return grades.sparkSession.createDataFrame(pairs)


def fit(
    doc_stats: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a quality model on at most `max_pairs` distinct (winner, loser) pairs, sampled by hash.

    Pairs with a null or unknown document are ignored. If no pairs remain, all strengths are 0.
    """
    pairs = preferences.select(
        xxhash64("winner", "loser").alias("pair"), "winner", "loser"
    )
    sample = collect_training_sample(
        pairs.dropna(), "pair", max_pairs, "winner", "loser"
    )
    pair_doc_ids = np.stack([sample["winner"].to_numpy(), sample["loser"].to_numpy()])
    ids, statistics = _collect_statistics(doc_stats, np.unique(pair_doc_ids))
    winners, losers = np.searchsorted(
        ids, pair_doc_ids[:, np.isin(pair_doc_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return QualityModel(np.empty(0, int), np.empty(0), np.empty(0), np.empty(0))

    knots = np.quantile(statistics, KNOT_QUANTILES, axis=0)
    segments, sources = np.nonzero(np.diff(knots, axis=0) > 0)
    model = QualityModel(
        sources, knots[segments, sources], knots[segments + 1, sources], np.empty(0)
    )
    features = model.features(statistics)
    weights = fit_logistic(
        features[winners] - features[losers],
        np.ones(len(winners)),
        RIDGE_PER_PAIR * len(winners),
    )
    return replace(model, weights=weights)


def _collect_statistics(
    doc_stats: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a bounded sample of ids in `doc_stats` and return the sorted matching ids and their statistics."""
    sample_ids = doc_stats.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    grouped = doc_stats.join(broadcast(sample_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    rows = (
        grouped.agg(F.min("statistics").alias("statistics")).toArrow().sort_by("doc_id")
    )
    return rows["doc_id"].to_numpy(), _to_feature_matrix(rows["statistics"])


def calibrate(
    model: QualityModel,
    doc_stats: DataFrame,
    grades: DataFrame,
    max_docs: int = MAX_LABELLED_DOCS,
) -> QualityModel:
    """Calibrate scores to the probability of a positive grade, using at most `max_docs` rows of (doc_id, grade).

    Preferences determine only relative strengths. Platt scaling (1999) sets the absolute level and preserves order.
    """
    labels = grades.select(
        col("doc_id").cast("long"), (col("grade") > 0).alias("is_good")
    ).dropna()
    sample = collect_training_sample(labels, "doc_id", max_docs, "is_good").sort_by(
        "doc_id"
    )
    ids, statistics = _collect_statistics(doc_stats, sample["doc_id"].to_numpy())
    is_positive = sample["is_good"].to_numpy()[
        np.isin(sample["doc_id"].to_numpy(), ids)
    ]
    n_positive = np.count_nonzero(is_positive)
    n_negative = np.count_nonzero(~is_positive)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = fit_logistic(
        np.column_stack([model.strengths(statistics), np.ones(len(ids))]), targets, 1e-6
    )
    return replace(model, slope=max(float(slope), 0.0), intercept=float(intercept))


def score_documents(
    doc_stats: DataFrame, model: QualityModel, drop_fraction: float
) -> DataFrame:
    """Return doc_id, strength, score (0 to 1) and kept for every row of `doc_stats`. Empty input yields no rows.

    `kept` is false for the bottom `drop_fraction` of rows by strength, rounded down. Ties at the threshold are kept.
    """
    strength_udf = make_batch_udf(
        "double",
        lambda: lambda rows: pa.array(model.strengths(_to_feature_matrix(rows))),
    )
    strengths = checkpoint_to_scratch(
        doc_stats.select("doc_id", strength_udf(col("statistics")).alias("strength"))
    )
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    cum_counts = np.cumsum(histogram["count"].to_numpy())
    threshold = (
        histogram["strength"]
        .to_numpy()[cum_counts > drop_fraction * cum_counts.max(initial=0)]
        .min(initial=np.inf)
    )
    logit = col("strength") * model.slope + model.intercept
    return strengths.withColumns(
        {
            "score": 0.5 + 0.5 * tanh(logit / 2),
            "kept": col("strength") >= float(threshold),
        }
    )
