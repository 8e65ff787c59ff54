"""Support-vector regression and classification with a Gaussian kernel, for the rows of one key.

Both problems are one: over the train rows' weights ``a``, which sum to 0 and lie between bounds,
minimise ``a'Ka / 2 - z'a + epsilon * |a|_1``. For classes z is -1 or 1, epsilon is 0 and a weight has
the sign of its class; for regression z is the standardised label.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes of kernel columns kept while a key is solved.
CACHE = 256 << 20
TOLERANCE = 1e-3


def kernel_width(x: np.ndarray) -> float:
    """``1 / (p * variance of all predictor values)``, 1 / p where they don't vary."""
    spread = x.var() if x.size else 0.0
    return 1.0 / (max(1, x.shape[1]) * (spread if spread > 0 else 1.0))


def kernel(x: np.ndarray, known: np.ndarray, gamma: float) -> np.ndarray:
    """``exp(-gamma * |x - known|**2)`` for each row of ``x`` and of ``known``."""
    apart = (x ** 2).sum(1)[:, None] + (known ** 2).sum(1) - 2 * x @ known.T
    return np.exp(-gamma * np.maximum(apart, 0))


def solve(x: np.ndarray, z: np.ndarray, low: np.ndarray, high: np.ndarray, epsilon: float, gamma: float,
          tolerance: float = TOLERANCE) -> tuple[np.ndarray, float]:
    """Weights and intercept at which no pair of weights gains more than ``tolerance``.

    Each step moves weight from one row to another: to the row that gains most, from the row with
    which the pair gains most. Steps end at bounds and at 0, where the cost has a kink.
    """
    size, doubled = (x ** 2).sum(1), 2 * x

    @lru_cache(max(2, CACHE // (8 * len(z))))
    def column(i: int) -> np.ndarray:
        return np.exp(-gamma * np.maximum(size + size[i] - doubled @ x[i], 0))

    a, rest = np.zeros(len(z)), z.astype(float).copy()
    # What the L1 cost adds when a weight rises or falls; infinite at its bound. A step changes two of each.
    rising, falling = np.where(a < high, epsilon, np.inf), np.where(a > low, epsilon, np.inf)
    while True:
        more, less = rising - rest, falling + rest
        i = int(more.argmin())
        if not (np.isfinite(more[i]) and np.isfinite(less.min())):  # one class only
            return a, float(np.sign(z.mean())) if epsilon == 0 else float(z.mean())
        slope = more[i] + less
        if slope.min() > -tolerance:
            return a, float(less.min() - more[i]) / 2
        bend = np.maximum(2 - 2 * column(i), 1e-12)
        gain = np.minimum(slope, 0)
        j = int((gain * gain / bend).argmax())
        step = min(-slope[j] / bend[j], -a[i] if a[i] < 0 else high[i] - a[i], a[j] if a[j] > 0 else a[j] - low[j])
        rest -= step * (column(i) - column(j))
        for k, moved in ((i, a[i] + step), (j, a[j] - step)):
            near = min((low[k], 0.0, high[k]), key=lambda bound: abs(bound - moved))
            a[k] = near if abs(near - moved) < 1e-12 else moved
            rising[k] = np.inf if a[k] >= high[k] else epsilon if a[k] >= 0 else -epsilon
            falling[k] = np.inf if a[k] <= low[k] else -epsilon if a[k] > 0 else epsilon


def decide(x: np.ndarray, y: np.ndarray, train: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """The classifier's decision value for every row; class 1 where it exceeds 0 (hinge loss)."""
    known, z = x[train], np.where(y[train] > 0.5, 1.0, -1.0)
    gamma = kernel_width(known)
    a, shift = solve(known, z, np.minimum(0, penalty * z), np.maximum(0, penalty * z), 0.0, gamma)
    return kernel(x, known[a != 0], gamma) @ a[a != 0] + shift


def regress(x: np.ndarray, y: np.ndarray, train: np.ndarray, penalty: float = 1.0, epsilon: float = 0.1) -> np.ndarray:
    """The prediction for every row; errors up to ``epsilon`` deviations of the label cost nothing."""
    known, mean, spread = x[train], y[train].mean(), y[train].std() or 1.0
    gamma, bound = kernel_width(known), np.full(len(known), penalty)
    a, shift = solve(known, (y[train] - mean) / spread, -bound, bound, epsilon, gamma)
    return (kernel(x, known[a != 0], gamma) @ a[a != 0] + shift) * spread + mean
