"""Logistic regression on a few columns, to turn raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit(columns: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights for ``columns`` (rows by columns) and, last, the intercept, by Newton steps.

    Rows of one label only give an intercept that matches them.
    """
    x = np.column_stack([columns, np.ones(len(labels))])
    # Smoothed targets keep separable samples from unbounded weights.
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    y = np.where(labels > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(weights: np.ndarray, columns: list[float]) -> float:
    z = float(np.dot(weights[:-1], columns) + weights[-1])
    return float(1 / (1 + np.exp(-max(-30.0, min(30.0, z)))))
