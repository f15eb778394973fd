"""Penalised logistic regression for a bounded sample of labelled rows."""

import numpy as np

_NEWTON_STEPS = 30
_MAX_SWEEPS = 30
_TOLERANCE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0, ridge: float = 1e-3
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise total log loss plus L1/L2 weight penalties.

    Each Newton step is solved by coordinate descent, where soft thresholding sets weights to exactly
    zero (Friedman, Hastie and Tibshirani, "Regularization paths for generalized linear models via
    coordinate descent", 2010). Label smoothing keeps the result finite for a single class or
    perfectly separable classes. Empty input gives a zero intercept and zero weights.
    """
    n_samples, n_features = features.shape
    targets = (labels * n_samples + 1) / (n_samples + 2)
    design = np.column_stack([np.ones(n_samples), features])
    is_penalised = np.arange(n_features + 1) > 0
    weights = np.zeros(n_features + 1)
    for _ in range(_NEWTON_STEPS if n_samples else 0):
        predicted = sigmoid(design @ weights)
        hessian = (design.T * np.maximum(predicted * (1 - predicted), 1e-4)) @ design
        neg_gradient = design.T @ (targets - predicted)
        prev_weights = weights
        weights = _coordinate_descent(
            prev_weights,
            neg_gradient,
            hessian,
            lasso * is_penalised,
            ridge * is_penalised,
        )
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > lasso)):
            linear_term = neg_gradient[j] + hessian[j, j] * weights[j]
            thresholded = np.sign(linear_term) * max(abs(linear_term) - lasso[j], 0.0)
            new_weight = thresholded / (hessian[j, j] + ridge[j])
            neg_gradient -= hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights
