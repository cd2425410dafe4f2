"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001). Tag 0 is "outside"."""

from __future__ import annotations

import numpy as np


def compute_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of tags (step, sequence) with respect to scores
    (step, tag, sequence) and transitions: expected counts from forward-backward minus observed counts.
    """
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    normalizers = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for step in range(len(exp_scores)):
        unnormalized = (
            exp_scores[step] * (exp_transitions.T @ forward[step - 1])
            if step
            else exp_scores[0]
        )
        normalizers[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return forward * backward - observed, expected_transitions - (
        observed[:-1] @ observed[1:].swapaxes(1, 2)
    ).sum(axis=0)


def find_ambiguous_positions(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in scores (step, tag, sequence) where "outside" might not be on the best path.

    At all other positions, its margin is too large for the transitions to and from adjacent tags to overcome.
    """
    max_incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    max_gain = (max_incoming_gain + max_outgoing_gain)[1:, None]
    return np.array(
        [
            (step_scores[1:] + max_gain).max(axis=0) >= step_scores[0]
            for step_scores in scores
        ]
    )


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of segments of scores (position, tag), assuming "outside" before and after each.

    A segment is skipped if, at every position, "outside" leads by more than entering and leaving a span could gain.
    """
    lengths = np.diff(starts, append=len(scores))
    is_ambiguous = (
        scores[:, 1:] + 2 * (transitions.max() - transitions[0, 0]) >= scores[:, :1]
    ).any(axis=1)
    ambiguous_segments = np.flatnonzero(np.logical_or.reduceat(is_ambiguous, starts))
    order = ambiguous_segments[np.argsort(-lengths[ambiguous_segments])]
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = transitions[0] + scores[starts]
    backpointers = np.zeros(scores.shape, np.uint8)
    for step, count in enumerate(active_counts[1:], 1):
        candidate_scores = best_scores[:count, :, None] + transitions
        positions = starts[:count] + step
        backpointers[positions] = candidate_scores.argmax(axis=1)
        best_scores[:count] = candidate_scores.max(axis=1) + scores[positions]

    tags = np.zeros(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = starts[: active_counts[step]] + step
        tags[positions] = current_tags[: len(positions)]
        current_tags[: len(positions)] = backpointers[
            positions, current_tags[: len(positions)]
        ]
    return tags
