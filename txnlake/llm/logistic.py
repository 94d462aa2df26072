"""Logistic regression on a few features."""

from __future__ import annotations

import numpy as np


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities; the last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method on standardised features; zeros if there is nothing to learn from."""
    if len(labels) == 0:
        return np.zeros(features.shape[1] + 1)
    centre, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - centre) / spread, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        change = np.linalg.solve(curve, x.T @ (labels - p) - ridge * weights)
        weights = weights + change * min(1.0, 2 / (np.abs(change).max() + 1e-9))
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ centre)
