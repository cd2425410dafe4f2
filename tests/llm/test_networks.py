"""Check analytic gradients against finite differences and Viterbi decoding against exhaustive search."""

from itertools import product

import numpy as np
import pytest

from keepline.llm import crf
from keepline.llm.recurrent import BiLstm


def slope(loss_fn, weights, direction, step):
    weights += step * direction
    loss_plus = loss_fn()
    weights -= 2 * step * direction
    loss_minus = loss_fn()
    weights += step * direction
    return (loss_plus - loss_minus) / (2 * step)


def path_score(scores, transitions, path):
    return (
        scores[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(3, 4, 2, rng)
    inputs = rng.normal(size=(6, 3, 5)).astype(np.float32)
    grad_output = rng.normal(size=(6, 2, 5))
    gradients = network.differentiate(inputs, lambda _: grad_output)
    for weights, gradient in zip((network.gates, network.readout, inputs), gradients):
        direction = rng.normal(size=weights.shape)
        numerical_grad = slope(
            lambda: (network.scores(inputs) * grad_output).sum(),
            weights,
            direction,
            1e-3,
        )
        assert (gradient * direction).sum() == pytest.approx(numerical_grad, rel=0.01)


def test_padding_does_not_change_scores():
    rng = np.random.default_rng(1)
    network = BiLstm.untrained(3, 4, 2, rng)
    inputs = rng.normal(size=(6, 3, 2)).astype(np.float32)
    assert np.allclose(
        network.scores(np.concatenate([inputs, 0 * inputs]))[:6], network.scores(inputs)
    )


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    tags = np.array([0, 2, 2, 1])

    def compute_loss():
        path_scores = [
            path_score(scores, transitions, np.array(path))
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(scores, transitions, tags)

    grad_scores, grad_transitions = crf.compute_gradients(
        scores[:, :, None], tags[:, None], transitions
    )
    for weights, gradient in (
        (scores, grad_scores[:, :, 0]),
        (transitions, grad_transitions),
    ):
        direction = rng.normal(size=weights.shape)
        assert (gradient * direction).sum() == pytest.approx(
            slope(compute_loss, weights, direction, 1e-5)
        )


@pytest.mark.parametrize("seed", range(10))
def test_decoding_only_ambiguous_positions_finds_best_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(7, 3)) * 3 + [3, 0, 0]
    transitions = rng.normal(size=(3, 3))
    padded_scores = np.pad(scores, ((1, 1), (0, 0)))
    best_path = max(
        product(range(3), repeat=7),
        key=lambda path: path_score(padded_scores, transitions, np.pad(path, 1)),
    )

    positions = np.flatnonzero(
        crf.find_ambiguous_positions(scores[:, :, None], transitions)
    )
    tags = np.zeros(7, int)
    tags[positions] = crf.viterbi_decode(
        scores[positions],
        np.flatnonzero(np.diff(positions, prepend=-2) > 1),
        transitions,
    )
    assert tuple(tags) == best_path
