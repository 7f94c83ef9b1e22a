"""A linear support vector machine over sparse vectors, small enough to train inside one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def train_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    epochs: int = 5,
) -> np.ndarray:
    """Fit a linear SVM to +1/-1 ``labels`` and return weights calibrated to produce log odds.

    The squared hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(vectors))
    ridge = 0.5 / cost
    hessian_diag = [values @ values + ridge for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(vectors)).tolist():
            indexes, values = vectors[i]
            gradient = (
                labels[i] * (weights.take(indexes) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights[indexes] += step * labels[i] * values
    margins = labels * [weights.take(indexes) @ values for indexes, values in vectors]
    return weights * _platt_slope(margins)


def _platt_slope(margins: np.ndarray) -> float:
    """Grid-search the Platt scaling slope that minimises label-smoothed log loss on signed margins."""
    slopes = np.geomspace(0.5, 8, 17)
    label_smoothing = 1 / (len(margins) + 2)
    log_odds = np.outer(slopes, margins)
    return slopes[
        (np.logaddexp(0, -log_odds) + label_smoothing * log_odds).sum(axis=1).argmin()
    ]
