"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each letter contributes the hashed character n-grams (n = 1 to 4) around it within its word. A text is
represented by the mean of its subword embeddings. Training runs stochastic gradient descent on a bounded
sample. Prediction is a column function that processes the full text and adds no shuffle.

A mean embedding doesn't reflect text length, so the logits are scaled by a factor that grows with the letter
count, fitted on a holdout set. Scores are therefore calibrated probabilities, and rejecting those below a
threshold bounds the probability that an accepted prediction is wrong.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keepline.llm.batches import (
    sanitize_text,
    make_batch_udf,
    code_points,
    make_struct_array,
)
from keepline.llm.numerics import softmax
from keepline.llm.tables import collect_training_sample

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 10_000
MIN_CONFIDENCE = 0.6

BUCKET_BITS = 17
DIMENSIONS = 16
SUBWORDS_PER_LETTER = 4
BLOCK_CHARS = 2**12

# Number of letters, with their subwords, sampled from across the full text of each training document.
SAMPLED_LETTERS = 128
STEPS = 1500
BATCH_DOCS = 32
BATCH_LETTERS = 12
LEARNING_RATE = 1.0
HOLDOUT_EVERY = 8


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over mean embeddings. The logit scale approaches `sharpness` for long texts."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_letters: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, letter_counts: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language, given mean embeddings and letter counts."""
        scale = (
            self.sharpness
            * letter_counts
            / np.maximum(letter_counts + self.half_letters, 1)
        )
        return softmax(mean_embeddings @ self.weights * scale[:, None])


class _SubwordHasher:
    """Hashes a text's subwords in blocks, producing one row of hash buckets per letter."""

    def __init__(self) -> None:
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._letter_or_zero = codes * np.char.isalpha(codes.view("<U1"))

    def __call__(self, text: str) -> Iterator[np.ndarray]:
        padded = f" {text.lower()}  "
        for start in range(0, len(padded) - 3, BLOCK_CHARS):
            codes = self._letter_or_zero.take(
                code_points(padded[start : start + BLOCK_CHARS + 3])
            )
            prev_letter = codes[:-3]
            letter = codes[1:-2]
            next_letter = codes[2:-1]
            second_next = codes[3:]
            hashes = np.empty((SUBWORDS_PER_LETTER, len(letter)), np.uint32)
            running_hash = 0
            for row, char_codes in zip(
                hashes,
                (letter, prev_letter, next_letter, second_next * (next_letter > 0)),
            ):
                running_hash = np.multiply(
                    running_hash + char_codes + 1, np.uint32(0x9E3779B1), out=row
                )
            yield (hashes.compress(letter > 0, axis=1) >> 32 - BUCKET_BITS).T


def train(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, seed: int = 0
) -> LanguageModel:
    """Train a model on at most `max_docs` (doc_id, text, lang) rows, sampled by a hash of the id.

    Rows with a null language or no letters are ignored. If none remain, the returned model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "doc_id", col("lang").cast("string"), "text"
    )
    features_col = make_batch_udf("array<int>", _make_letter_sampler)(
        sanitize_text("text")
    ).alias("drawn")
    sample = (
        collect_training_sample(labelled, "doc_id", max_docs, "lang", features_col)
        .select(["lang", "drawn"])
        .drop_null()
    )
    languages, targets = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    if not len(languages):
        return LanguageModel((), np.empty(0), np.empty(0))

    features = (
        sample["drawn"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SAMPLED_LETTERS, SUBWORDS_PER_LETTER)
    )
    is_holdout = np.zeros(len(targets), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(targets == language)[HOLDOUT_EVERY - 1 :: HOLDOUT_EVERY]
        ] = True
    params = _fit_weights(
        features[~is_holdout],
        targets[~is_holdout],
        len(languages),
        np.random.default_rng(seed),
    )
    model = LanguageModel(tuple(languages), *params)
    return (
        _calibrate(model, features[is_holdout], targets[is_holdout])
        if is_holdout.any()
        else model
    )


def _make_letter_sampler() -> Callable[[pa.Array], pa.Array]:
    hasher = _SubwordHasher()

    def sample_letters(text: str) -> np.ndarray | None:
        random = np.random.default_rng(len(text))
        reservoir = np.zeros((SAMPLED_LETTERS, SUBWORDS_PER_LETTER), np.int32)
        n_seen = 0
        for block in filter(len, hasher(text)):
            n_seen += len(block)
            indices = random.integers(n_seen, size=SAMPLED_LETTERS)
            reservoir[indices < len(block)] = block[indices[indices < len(block)]]
        return reservoir.ravel() if n_seen else None

    return lambda texts: pa.array(
        [sample_letters(text) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def _fit_weights(
    features: np.ndarray,
    targets: np.ndarray,
    n_classes: int,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD. Embeddings are zero-initialized, so unseen subwords contribute nothing."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_classes)).astype(
        np.float32
    )
    for learning_rate in np.linspace(
        LEARNING_RATE, 0, STEPS, endpoint=False, dtype=np.float32
    ):
        rows = random.integers(len(features), size=BATCH_DOCS)
        letter_indices = random.integers(
            SAMPLED_LETTERS, size=(BATCH_DOCS, BATCH_LETTERS)
        )
        buckets = features[rows[:, None], letter_indices].reshape(BATCH_DOCS, -1)
        mean_embeddings = embeddings[buckets].mean(axis=1)
        errors = softmax(mean_embeddings @ weights)
        errors[np.arange(BATCH_DOCS), targets[rows]] -= 1
        updates = np.repeat(
            learning_rate * errors @ weights.T / buckets.shape[1],
            buckets.shape[1],
            axis=0,
        )
        flat_indices = buckets.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate * mean_embeddings.T @ errors / BATCH_DOCS
    return embeddings, weights


def _calibrate(
    model: LanguageModel, features: np.ndarray, targets: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scale that maximizes the likelihood of holdout samples of varying length."""
    sizes = 2 ** np.arange(SAMPLED_LETTERS.bit_length())
    cumulative_sums = model.embeddings[features].mean(axis=2).cumsum(axis=1)
    mean_embeddings = (cumulative_sums[:, sizes - 1] / sizes[:, None]).reshape(
        -1, DIMENSIONS
    )
    letter_counts = np.tile(sizes, len(features))
    labels = np.repeat(targets, len(sizes))

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(mean_embeddings, letter_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).sum()

    scales = product(2 ** np.arange(-3, 3.1, 0.5), sizes)
    return max(
        (
            LanguageModel(model.languages, model.embeddings, model.weights, *s)
            for s in scales
        ),
        key=log_likelihood,
    )


def detect_language(
    text: Column | str, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Return a struct of `lang_pred`, its probability `score`, and `rejected`, without truncating the text.

    The most probable language is reported even when rejected, with ties broken by code point order. Null texts
    and texts with no letters are rejected as `und` with score 0, as is every text if the model has no languages.
    For a script not seen in training, all languages are equally likely.
    """
    if not model.languages:
        return expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, true AS rejected)"
        )

    def make_detector() -> Callable[[pa.Array], pa.Array]:
        hasher = _SubwordHasher()
        return lambda texts: _detect_language_batch(
            texts, model, hasher, min_confidence
        )

    return make_batch_udf(
        "lang_pred string, score double, rejected boolean", make_detector
    )(sanitize_text(text))


def _detect_language_batch(
    texts: pa.Array, model: LanguageModel, hasher: _SubwordHasher, min_confidence: float
) -> pa.Array:
    embedding_sums = np.zeros((len(texts), DIMENSIONS))
    letter_counts = np.zeros(len(texts))
    ones = np.ones(BLOCK_CHARS * SUBWORDS_PER_LETTER, np.float32)
    for row, text in enumerate(texts.to_pylist()):
        for block in hasher(text):
            embedding_sums[row] += ones[: block.size] @ model.embeddings.take(
                block.ravel("K"), axis=0
            )
            letter_counts[row] += len(block)
    probs = model.probabilities(
        embedding_sums / np.maximum(letter_counts * SUBWORDS_PER_LETTER, 1)[:, None],
        letter_counts,
    )
    predictions = np.where(
        letter_counts > 0,
        np.array(model.languages, object)[probs.argmax(axis=1)],
        UNDETERMINED,
    )
    scores = probs.max(axis=1) * (letter_counts > 0)
    rejected = (scores < min_confidence) | (letter_counts == 0)
    return make_struct_array(
        lang_pred=pa.array(predictions, pa.string()),
        score=pa.array(scores),
        rejected=pa.array(rejected),
    )
