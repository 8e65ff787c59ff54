"""Decision trees and bootstrapped forests per key, and the predictors they rely on.

The Gini impurity of 0/1 labels is twice their variance, so splits that reduce the squared error
serve regression and classification alike; a class is 1 where the mean exceeds one half.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.models.grouped import per_key

C = F.col
BINS = 64
SEED = 42


def binned(x: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Each value as the number of train quantiles below it; a split lies at a quantile."""
    cuts = np.quantile(x[train], np.arange(1, BINS) / BINS, axis=0, method="lower")
    columns = [np.searchsorted(np.unique(cuts[:, j]), x[:, j]) for j in range(x.shape[1])]
    return np.stack(columns, 1) if columns else np.zeros(x.shape, np.int64)


def grow(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int, drawn: int,
         rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The mean label of every row's leaf, and the squared error that each predictor's splits remove.

    Grows all nodes of a level at once, from running sums over the rows in order of node and bin. A node's
    rows take the same places in the order of every predictor, so gains are worked out for whole columns.
    ``weight`` says how often a row is learned from; each node chooses among ``drawn`` random predictors.
    """
    n, p = bins.shape
    node, nodes, gains = np.zeros(n, np.int64), 1, np.zeros(p)
    centred = weight * (y - np.average(y, weights=weight))
    least = 1e-10 * (centred ** 2).sum()
    own = np.flatnonzero(weight)
    m, sums = len(own), weight[own] + 1j * centred[own]  # a complex sum adds up both
    shift = m.bit_length()
    kind = np.min_scalar_type(m * BINS << shift).type  # there are at most as many nodes as rows
    # Node, bin and row in one number: sorting it is faster than sorting positions by two keys.
    places = (bins[own].T.astype(kind) << kind(shift)) + np.arange(m, dtype=kind)
    flat, line = bins.ravel(), np.arange(n) * p
    ordered, running = np.empty((p, m), complex), np.zeros((p, m + 1), complex)
    left, right, gain, size = np.empty((4, p, m))
    for _ in range(max_depth if p else 0):
        of = node[own]
        sizes = np.bincount(of, minlength=nodes)
        end = sizes.cumsum()
        first, at = end - sizes, np.repeat(np.arange(nodes), sizes)
        key = places + (of * BINS << shift).astype(kind)
        key.sort(1)
        np.take(sums, (key & kind((1 << shift) - 1)).astype(np.intp), out=ordered, mode="clip")
        ordered.cumsum(1, out=running[:, 1:])
        key >>= kind(shift)
        whole = running[0, end] - running[0, first]
        count, total = whole.real.copy(), whole.imag.copy()
        np.take(running[:, first].imag, at, axis=1, out=left, mode="clip")
        np.subtract(running[:, 1:].imag, left, out=left)
        np.subtract(total[at], left, out=right)
        np.subtract(running[:, 1:].real, running[0, first].real[at], out=size)
        np.multiply(left, left, out=gain)
        gain /= size
        after = count[at]
        after[end - 1] += 1  # nothing lies right of a node's last row, where the gain is 0
        np.subtract(after, size, out=size)
        right *= right
        right /= size
        gain += right
        gain -= (total ** 2 / count)[at]
        gain.ravel()[:-1] *= (key.ravel()[1:] != key.ravel()[:-1]).astype(float)  # no split lies within a bin
        if drawn < p:
            gain *= (rng.random((p, nodes)).argsort(0) < drawn).astype(float).take(at, axis=1)
        most = np.maximum.reduceat(gain.max(0), first)
        split = most > least
        if not split.any():
            break
        found = np.flatnonzero(gain == np.where(split, most, np.inf)[at])[::-1]  # the first of equals is set last
        best = np.zeros(nodes, np.int64)
        best[at[found % m]] = found
        feature, cut = best // m, np.where(split, key.ravel()[best] % BINS, BINS)
        np.add.at(gains, feature[split], most[split])
        child = 2 * node + (flat[line + feature[node]] > cut[node])
        taken = np.bincount(child, minlength=2 * nodes) > 0
        node, nodes = (taken.cumsum() - 1)[child], int(taken.sum())
    return (np.bincount(node, weight * y) / np.bincount(node, weight))[node], gains


def forest(x: np.ndarray, y: np.ndarray, train: np.ndarray, n_trees: int, max_depth: int,
           root_subset: bool) -> tuple[np.ndarray, np.ndarray]:
    """Mean prediction of ``n_trees`` trees for every row, and their summed gains by predictor.

    A single tree learns from all train rows, those of a forest from bootstrap samples.
    """
    rng, bins, own = np.random.default_rng(SEED), binned(x, train), np.flatnonzero(train)
    drawn = max(1, int(x.shape[1] ** 0.5)) if root_subset else x.shape[1]
    prediction, gains = np.zeros(len(y)), np.zeros(x.shape[1])
    for _ in range(n_trees):
        sample = own if n_trees == 1 else rng.choice(own, len(own))
        value, gain = grow(bins, y, np.bincount(sample, minlength=len(y)).astype(float), max_depth, drawn, rng)
        prediction, gains = prediction + value, gains + gain
    return prediction / n_trees, gains


def importances(rows: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each predictor's share of the squared error that all splits of a key's trees remove.

    ``rows`` has ts, split, features, label, feature_names, and the settings ``n_trees`` and
    ``max_depth``, equal within a key. Shares sum to 1 per key; where no
    split helps, as with constant labels, all predictors have the same.
    """
    def model(x, y, train, part):
        _, gains = forest(x, y, train, int(part["n_trees"][0]), int(part["max_depth"][0]), False)
        share = gains / gains.sum() if gains.sum() > 0 else np.full(len(gains), 1 / max(1, len(gains)))
        return pd.DataFrame({"feature": list(part["feature_names"][0]), "importance": share})

    return per_key(rows, keys, "feature string, importance double", ["feature_names", "n_trees", "max_depth"], model)


def top_importances(shares: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most important predictors per symbol, ranked from 1, ties by name."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(C("importance").desc(), "feature"))
    return shares.withColumn("rank", rank.cast("int")).where(C("rank") <= k)
