"""Logistic regression for bounded samples with few features."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 30
_MIN_SCALE = 0.02
_MAX_Z_SCORE = 8.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class LinearModel(NamedTuple):
    """Log-odds as a linear function of the features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


class Scaler(NamedTuple):
    """Standardizes features and clips the z-scores so that no single outlier dominates."""

    centre: np.ndarray
    spread: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )


def fit_scaler(features: np.ndarray) -> Scaler:
    """Fit each column's mean and standard deviation, defaulting to 0 and 1 for empty input."""
    if not len(features):
        return Scaler(np.zeros(features.shape[1]), np.ones(features.shape[1]))
    scale = np.maximum(features.std(0, dtype=np.float64), _MIN_SCALE)
    return Scaler(features.mean(0, dtype=np.float64), scale)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
    prior_weight: float = 0.0,
) -> LinearModel:
    """Fit by Newton's method, with an ``l2_penalty`` that shrinks weights towards ``prior_weight``.

    Regularization guarantees that a solution exists even for separable, single-class or empty data.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior = np.append(np.full(features.shape[1], prior_weight), 0.0)
    ridge = np.append(np.full(features.shape[1], l2_penalty), 0.1)
    coefs = np.zeros(len(prior))
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (sample_weight * (probs - labels)) + ridge * (
            coefs - prior
        )
        weighted_design = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        coefs -= step
        if np.abs(step).max() < 1e-3:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))
