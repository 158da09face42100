"""Sparse logistic regression, fitted by coordinate descent on a bounded training sample."""

from collections.abc import Sequence

import numpy as np

# The row indices and values of a feature's nonzero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_SWEEPS = 100
_TOLERANCE = 0.01
_MAX_STEP = 1.0


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert a log-odds margin, which may be infinite, to a probability."""
    return (1 + np.tanh(margin / 2)) / 2


def compute_margins(
    columns: Sequence[SparseColumn], intercept: float, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute the log-odds of each row under a fitted model."""
    margin = np.full(n_rows, intercept)
    for feature in np.flatnonzero(weights):
        rows, values = columns[feature]
        margin[rows] += weights[feature] * values
    return margin


def fit(
    columns: Sequence[SparseColumn], target: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularized logistic regression and return its intercept and weights.

    ``target`` holds 0, 1, or NaN to exclude a row. Each weight's L1 penalty is ``penalty`` times
    the norm of its column. Features that predict the target no better than chance therefore get a
    weight of exactly 0, so their noise cannot accumulate over a very long text. A target with no
    positives or no negatives gives a constant model.
    """
    is_labelled = ~np.isnan(target)
    positive_rate = target[is_labelled].mean() if is_labelled.any() else 0.0
    if positive_rate in (0.0, 1.0):
        return (np.inf if positive_rate else -np.inf), np.zeros(len(columns))
    train_columns = [
        (rows[is_labelled[rows]], values[is_labelled[rows]]) for rows, values in columns
    ]
    l1_penalties = [
        0.0,
        *(penalty * np.linalg.norm(values) for _, values in train_columns),
    ]
    train_columns.insert(0, (np.flatnonzero(is_labelled), np.ones(is_labelled.sum())))
    weights = np.zeros(len(train_columns))
    weights[0] = np.log(positive_rate / (1 - positive_rate))
    margin = np.full(len(target), weights[0])

    def update_weight(feature: int) -> float:
        rows, values = train_columns[feature]
        probs = sigmoid(margin[rows])
        hessian = values**2 @ (probs * (1 - probs)) + 1e-9
        linear_term = weights[feature] * hessian - values @ (probs - target[rows])
        proposed_weight = (
            np.sign(linear_term)
            * max(abs(linear_term) - l1_penalties[feature], 0)
            / hessian
        )
        step = min(max(proposed_weight - weights[feature], -_MAX_STEP), _MAX_STEP)
        weights[feature] += step
        margin[rows] += step * values
        return abs(step)

    # Sweep only the active set (nonzero weights) until it converges, then recheck all features.
    converged = True
    for _ in range(_MAX_SWEEPS):
        features = (
            range(len(train_columns)) if converged else {0, *np.flatnonzero(weights)}
        )
        was_full_sweep = converged
        converged = max(map(update_weight, sorted(features))) < _TOLERANCE
        if was_full_sweep and converged:
            break
    return weights[0], weights[1:]
