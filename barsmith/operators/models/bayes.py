"""Gaussian naive Bayes for the rows of one key."""

from __future__ import annotations

import math

import numpy as np

VAR_SMOOTHING = 1e-9


def decide(x: np.ndarray, y: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Log-odds of class 1 for every row of one key; its one class if the train rows have no other."""
    known, one = x[train], y[train] > 0.5
    if one.all() or not one.any():
        return np.full(len(y), 1.0 if one.all() else -1.0)
    smoothing = VAR_SMOOTHING * (known.var(0).max() if x.shape[1] else 0.0)
    odds = np.full(len(y), math.log(one.mean() / (1 - one.mean())))
    for rows, sign in ((known[one], 1), (known[~one], -1)):
        spread = np.maximum(rows.var(0) + smoothing, 1e-300)
        odds -= sign * (0.5 * np.log(spread).sum() + ((x - rows.mean(0)) ** 2 / (2 * spread)).sum(1))
    return odds
