"""Logistic regression on small feature tables."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Coefficients (constant last) of a weighted, lightly penalised fit, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([*[ridge] * (x.shape[1] - 1), 1e-9]) * weights.sum()
    for _ in range(steps):
        p = sigmoid(x @ beta)
        slope = x.T @ (weights * (y - p)) - penalty @ beta
        bend = (x * (weights * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        change = np.linalg.solve(bend, slope)
        beta += change * min(1.0, 5.0 / (np.abs(change).max() + 1e-12))
        if np.abs(change).max() < 1e-8:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
