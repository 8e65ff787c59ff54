"""L2-penalised logistic regression by Newton's method, for the rows of one key."""

from __future__ import annotations

import numpy as np


def solve(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise ``0.5|w|² + c * sum(log loss)``; the intercept is free.

    Steps are halved while they raise the objective, so every step lowers it until none can. With
    labels of one class the intercept has no finite optimum; it ends where the loss is below rounding.
    """
    ones = np.column_stack([np.ones(len(y)), x])
    penalty = np.append(0.0, np.ones(x.shape[1]))

    def cost(w: np.ndarray) -> float:
        return 0.5 * (penalty * w * w).sum() + c * np.logaddexp(0, np.where(y > 0.5, -1, 1) * (ones @ w)).sum()

    w = np.zeros(ones.shape[1])
    now = cost(w)
    while True:
        p = 1 / (1 + np.exp(-np.clip(ones @ w, -700, 700)))
        slope = penalty * w + c * ones.T @ (p - y)
        curve = c * (ones * (p * (1 - p))[:, None]).T @ ones + np.diag(penalty + 1e-12)
        step = np.linalg.solve(curve, slope)
        while (new := cost(w - step)) > now and np.abs(step).max() > 1e-12:
            step /= 2
        if not new < now - 1e-13 * max(1.0, abs(now)):
            return float(w[0]), w[1:]
        w, now = w - step, new


def decide(x: np.ndarray, y: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Log-odds of class 1 for every row."""
    intercept, weights = solve(x[train], y[train])
    return intercept + x @ weights
