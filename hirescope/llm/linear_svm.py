"""Fit a linear support vector machine on a bounded sample and calibrate its margins into probabilities."""

from collections.abc import Sequence

import numpy as np

_MAX_EPOCHS = 60
_TOLERANCE = 0.01
_NEWTON_STEPS = 50


def fit_linear_svm(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights, with the bias last, that minimise ||w||^2 / 2 + ``cost`` * sum(max(0, 1 - y (w.x + bias))).

    Example i is a sparse vector with ``values[i]`` at the distinct ``indices[i]``, and a label y of +1 or -1. Dual
    coordinate descent (Hsieh et al., ICML 2008) updates one example's dual variable at a time, until no projected
    gradient exceeds the tolerance.
    """
    weights = np.zeros(num_features + 1)
    alphas = np.zeros(len(labels))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)).tolist():
            row_indices, row, label, old_alpha = (
                indices[i],
                values[i],
                labels[i],
                alphas[i],
            )
            gradient = label * (weights.take(row_indices) @ row + weights[-1]) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                alphas[i] = new_alpha
                weights[row_indices] += (new_alpha - old_alpha) * label * row
                weights[-1] += (new_alpha - old_alpha) * label
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, prior_slope: float
) -> tuple[float, float]:
    """Fit the ``sigmoid`` slope and intercept that map held-out margins to positive-class probabilities.

    A weak prior shrinks them towards ``prior_slope`` and 0, which are the values returned when ``margins`` is empty.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([prior_slope, 0.0])

    def loss(params: np.ndarray) -> float:
        log_odds = inputs @ params
        return (
            np.logaddexp(0, log_odds).sum()
            - log_odds[is_positive].sum()
            + (params - prior) @ (params - prior) / 2
        )

    params = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - is_positive) + params - prior
        step = np.linalg.solve(
            (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(2), gradient
        )
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return max(float(params[0]), 0.0), float(params[1])
