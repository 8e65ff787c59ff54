"""Gradient-boosted trees per key, with early stopping on later rows.

Predictors are binned once per key; every round grows one tree on the errors that remain, a whole
level at a time from histograms over (node, predictor, bin).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsmith.operators.models.grouped import per_key
from barsmith.operators.models.trees import BINS, binned

DEPTH = 6


def grow_leaves(bins: np.ndarray, pull: np.ndarray, weight: np.ndarray, max_depth: int, damping: float) -> np.ndarray:
    """The leaf number of every row in a tree that splits where ``sum(pull)**2 / sum(weight)`` gains most.

    Rows of weight 0 only follow the tree. ``damping`` is added to each side's weight.
    """
    n, p = bins.shape
    leaf, used = np.zeros(n, np.int64), 1
    rows, node, nodes = np.arange(n), np.zeros(n, np.int64), 1  # those that may still be split
    least = 1e-10 * (pull ** 2).sum()
    known, cells = weight > 0, bins + np.arange(p) * BINS
    smallest = weight[known].min()  # a side without rows counts as one of this weight, which gains nothing
    for _ in range(max_depth if p else 0):
        own = known[rows]
        mine = rows[own]
        cell = cells[mine]
        cell += (node[own] * (p * BINS))[:, None]
        sums = np.empty((nodes, p, BINS), complex)  # a complex sum adds up both
        sums.real, sums.imag = (np.bincount(cell.ravel(), np.repeat(v[mine], p), nodes * p * BINS).reshape(sums.shape)
                                for v in (weight, pull))
        sums.cumsum(2, out=sums)
        left_weight, left = sums.real.copy(), sums.imag.copy()
        total, total_weight = left[:, :1, -1:], left_weight[:, :1, -1:]
        whole = (total ** 2 / (total_weight + damping)).ravel()
        right, right_weight = total - left, total_weight - left_weight
        for side, size in ((left, left_weight), (right, right_weight)):
            np.maximum(size, smallest, out=size)
            size += damping
            side *= side
            side /= size
        left += right
        gain = left.reshape(nodes, -1)
        best = gain.argmax(1)
        split = gain[np.arange(nodes), best] - whole > least
        feature, cut = np.divmod(best, BINS)
        going = split[node]
        leaf[rows[~going]] = used + node[~going]
        used += nodes
        rows, node = rows[going], node[going]
        if not len(rows):
            return leaf
        child = 2 * node + (bins[rows, feature[node]] > cut[node])
        taken = np.bincount(child, minlength=2 * nodes) > 0
        node, nodes = (taken.cumsum() - 1)[child], int(taken.sum())
    leaf[rows] = used + node
    return leaf


def boost(x: np.ndarray, y: np.ndarray, train: np.ndarray, rate: float = 0.1, max_depth: int = DEPTH) -> Iterator[np.ndarray]:
    """Predictions for all rows after each round: the train mean, moved by ``rate`` times the mean error of each leaf."""
    bins, weight = binned(x, train), train.astype(float)
    found = np.full(len(y), y[train].mean())
    while True:
        error = np.where(train, y - found, 0.0)
        leaf = grow_leaves(bins, error, weight, max_depth, 0.0)
        size = np.maximum(np.bincount(leaf, weight), 1)
        found = found + rate * (np.bincount(leaf, error) / size)[leaf]
        yield found


def boost_odds(x: np.ndarray, y: np.ndarray, train: np.ndarray, rate: float = 0.1,
               max_depth: int = DEPTH) -> Iterator[np.ndarray]:
    """Log-odds of class 1 for all rows after each round, from the train share of the class on.

    A leaf takes a damped Newton step. Its curvature counts as at least ``rate / 4`` a row, which keeps
    the step within the range where the log loss of the leaf's train rows can only fall.
    """
    bins = binned(x, train)
    share = np.clip(y[train].mean(), 1e-6, 1 - 1e-6)
    odds = np.full(len(y), np.log(share / (1 - share)))
    while True:
        p = 1 / (1 + np.exp(-odds))
        error = np.where(train, y - p, 0.0)
        curve = np.where(train, np.maximum(p * (1 - p), 1e-12), 0.0)
        leaf = grow_leaves(bins, error, curve, max_depth, 1.0)
        below = np.maximum(np.bincount(leaf, curve) + 1, rate / 4 * np.bincount(leaf, train))
        odds = odds + rate * (np.bincount(leaf, error) / below)[leaf]
        yield odds


def after(rounds: int, steps: Iterator[np.ndarray]) -> np.ndarray:
    """The predictions after a number of rounds."""
    for _ in range(rounds - 1):
        next(steps)
    return next(steps)


def training_curve(rows: DataFrame, keys: Sequence[str] = ("symbol",), rounds: int = 100, patience: int = 15,
                   rate: float = 0.1, max_depth: int = DEPTH) -> DataFrame:
    """Mean squared errors after each boosting round on rows to fit and later rows to validate.

    ``rows`` has ts, features, label and ``split``: 'train' rows are fitted, 'validation' rows tell
    when to stop, which is ``patience`` rounds after the least validation error, or at ``rounds``.
    ``best`` marks the round to keep, the earliest of equals. Keys without either part give no rows.
    """
    def curve(x, y, train, part):
        later = (part["split"] == "validation").to_numpy()
        losses: list[tuple[float, float]] = []
        best = 0
        if later.any():
            for found in boost(x, y, train, rate, max_depth):
                losses.append((float(((y - found)[train] ** 2).mean()), float(((y - found)[later] ** 2).mean())))
                if losses[-1][1] < losses[best][1]:
                    best = len(losses) - 1
                if len(losses) == rounds or len(losses) - 1 - best == patience:
                    break
        return pd.DataFrame({"iteration": np.arange(1, len(losses) + 1), "train_loss": [a for a, _ in losses],
                             "validation_loss": [b for _, b in losses], "best": np.arange(len(losses)) == best})

    return per_key(rows, keys, "iteration int, train_loss double, validation_loss double, best boolean", [], curve)
