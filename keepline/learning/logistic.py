"""L2-regularized (ridge) logistic regression using Newton's method, for models with few features.

Each iteration is a single aggregation over the examples. It converges to full precision in well under ten
iterations, whereas a quasi-Newton solver needs dozens of passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from keepline.functions.sql import literal

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the error after a step this small is negligible.
CONVERGENCE_TOLERANCE = 1e-6


def _margin(weights: Sequence[float]) -> str:
    *coefs, intercept = weights
    return " + ".join(
        [
            *(f"{literal(coef)} * features[{i}]" for i, coef in enumerate(coefs)),
            literal(intercept),
        ]
    )


def probability(weights: Sequence[float]) -> str:
    """Build the expression for the predicted probability from fitted weights and the `features` array."""
    return f"1 / (1 + exp(-({_margin(weights)})))"


def fit(
    examples: DataFrame, num_features: int, l2_penalty: float, positive_rate: float
) -> np.ndarray:
    """Minimize the mean log loss plus `l2_penalty` times the sum of squared coefficients.

    `examples` has `num_features` doubles in `features`, a boolean `label`, and a frequency weight in `count`.
    Both classes must be present. Returns the coefficients followed by the intercept.
    """
    ridge = np.diag([2 * l2_penalty] * num_features + [0])
    weights = np.append(
        np.zeros(num_features), np.log(positive_rate / (1 - positive_rate))
    )
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples, trial_weights)
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"the logistic regression didn't converge in {MAX_ITERATIONS} steps"
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at the given weights."""
    inputs = [*(f"features[{i}]" for i in range(len(weights) - 1)), "1"]
    upper_indices = np.triu_indices(len(inputs))
    sum_exprs = [
        "sum(loss)",
        *(f"sum(residual * {x})" for x in inputs),
        *(f"sum(variance * {inputs[i]} * {inputs[j]})" for i, j in zip(*upper_indices)),
    ]
    total_count, totals = (
        examples.selectExpr("*", f"{_margin(weights)} AS margin")
        .selectExpr(
            "features",
            "count",
            "count * (greatest(IF(label, -margin, margin), 0) + log1p(exp(-abs(margin)))) AS loss",
            "count * (1 / (1 + exp(-margin)) - CAST(label AS double)) AS residual",
            "count / (2 + 2 * cosh(margin)) AS variance",
        )
        .selectExpr("sum(count)", f"array({', '.join(sum_exprs)})")
        .first()
    )
    (loss,), gradient, upper_values = np.split(
        np.array(totals) / total_count, [1, 1 + len(inputs)]
    )
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_values
    return loss, gradient, hessian
