"""Lasso logistic regression on a sample that fits in memory."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 25
_SWEEPS = 30
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, smoothed to stay finite even for empty input."""
    positives = float(np.sum(labels))
    return float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))


def fit_lasso(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    lowest: float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss with an L1 ``penalty``.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    ``lowest`` is a lower bound on the weights. All weights are zero unless both classes are present.
    """
    n_features = features.shape[1]
    weights = np.append(prior_log_odds(labels), np.zeros(n_features))
    if len(np.unique(labels)) < 2:
        return float(weights[0]), weights[1:]
    design = np.column_stack([np.ones(len(features)), features])
    penalties = np.append(0.0, np.broadcast_to(penalty, n_features))
    lower_bounds = np.append(-np.inf, np.full(n_features, lowest))

    def objective(candidate: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design @ candidate)
        return np.logaddexp(0, -margins).mean() + penalties @ np.abs(candidate)

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) / len(features)
        hessian = (
            (design.T * np.maximum(probs * (1 - probs), 1e-5)) @ design / len(features)
        )
        step = (
            _coordinate_descent(weights, gradient, hessian, penalties, lower_bounds)
            - weights
        )
        prev_loss = objective(weights)
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - objective(weights) < _TOLERANCE * prev_loss:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding one coordinate at a time."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for j in np.tile(np.flatnonzero(hessian.diagonal()), _SWEEPS):
        curvature = hessian[j, j]
        rho = weights[j] * curvature - gradient[j]
        new_weight = max(
            np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / curvature,
            lower_bounds[j],
        )
        if new_weight != weights[j]:
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights
