"""Least squares with an intercept: ordinary (minimum-norm), ridge, lasso and elastic net.

All are solved from sums over the rows (``row_sums``), which can be added up and kept for later fits.
"""

from __future__ import annotations

import numpy as np


def row_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """[n, sum y, sum x (p), X'y (p), X'X (p*p)]; sums of two sets of rows are the sums of both together."""
    return np.concatenate([[len(y), y.sum()], x.sum(0), x.T @ y, (x.T @ x).ravel()])


def centered(sums: np.ndarray, p: int) -> tuple[float, np.ndarray, float, np.ndarray, np.ndarray]:
    """Row count, means and centered products ``X'X`` and ``X'y`` from ``row_sums``."""
    n, mx, my = sums[0], sums[2:2 + p] / sums[0], sums[1] / sums[0]
    g = sums[2 + 2 * p:].reshape(p, p) - n * np.outer(mx, mx)
    return n, mx, my, (g + g.T) / 2, sums[2 + p:2 + 2 * p] - n * mx * my


def solve_min_norm(g: np.ndarray, c: np.ndarray, rel_tol: float = 1e-12) -> np.ndarray:
    """Minimum-norm solution of ``g w = c`` for a symmetric positive semi-definite ``g``."""
    if g.size == 0:
        return np.zeros(0)
    vals, vecs = np.linalg.eigh(g)
    keep = vals > rel_tol * max(vals.max(), 0.0)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ c))


def solve_elastic_net(g: np.ndarray, c: np.ndarray, n: float, alpha: float, l1_ratio: float) -> np.ndarray:
    """Minimise ``(1/2n)|y - Xw|² + alpha*r*|w|_1 + alpha*(1-r)/2*|w|²`` (centered data), using only
    the Gram matrix ``g`` and ``c = X'y``.

    An active-set search (Lee, Battle, Raina and Ng, 2007): the set's equations are solved for its
    signs, going no further than the cost falls; weights that reach 0 leave. Once the set is solved,
    the weight whose slope exceeds the L1 penalty most joins it. Each step lowers the cost, so no set
    comes twice.
    """
    size = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))  # weights in units of equal columns
    l1 = alpha * l1_ratio * n / size
    h = g / np.outer(size, size) + np.diag(alpha * (1.0 - l1_ratio) * n / size ** 2)
    c = c / size
    w = np.zeros(len(c))

    def cost(w: np.ndarray) -> float:
        return 0.5 * w @ h @ w - c @ w + l1 @ np.abs(w)

    now, enough = 0.0, 1e-9 * max(1e-300, np.abs(c).max(initial=0.0))
    while len(c):
        slope = h @ w - c
        sign = np.sign(w)
        if np.abs(slope + l1 * sign)[w != 0].max(initial=0.0) <= enough:
            gain = np.where(w == 0, np.abs(slope) - l1, 0.0)
            if gain.max() <= enough:
                break
            sign[gain.argmax()] = -np.sign(slope[gain.argmax()])
        on = np.flatnonzero(sign)
        target = np.zeros(len(c))
        target[on] = solve_min_norm(h[np.ix_(on, on)], c[on] - l1[on] * sign[on])
        crossing = on[w[on] * target[on] < 0]
        shares = np.append(w[crossing] / (w[crossing] - target[crossing]), 1.0)
        tries = [w + share * (target - w) for share in shares]
        for i, tried in zip(crossing, tries):
            tried[i] = 0.0
        costs = [cost(tried) for tried in tries]
        best = int(np.argmin(costs))
        if not costs[best] < now - 1e-14 * abs(now):
            break
        w, now = tries[best], costs[best]
    return w / size


def fit_sums(sums: np.ndarray, p: int, method: str, alpha: float = 1.0, l1_ratio: float = 0.5,
             standardise: bool = False) -> tuple[float, np.ndarray]:
    """Intercept and weights of one model from the sums of its rows.

    With ``standardise``, penalties apply to predictors in units of their deviation over these rows,
    and those that don't vary get no weight.
    """
    n, mx, my, g, c = centered(sums, p)
    spread = np.ones(p)
    if standardise:
        spread = np.sqrt(np.maximum(np.diag(g), 0) / n)
        fixed = spread <= 1e-12 * np.sqrt(np.diag(sums[2 + 2 * p:].reshape(p, p)) / n)
        spread[fixed] = np.inf
        g, c = g / np.outer(spread, spread), c / spread
    if method == "ols":
        w = solve_min_norm(g, c)
    elif method == "ridge":
        w = np.linalg.solve(g + alpha * np.eye(p), c)
    elif method in ("lasso", "elastic_net"):
        w = solve_elastic_net(g, c, n, alpha, 1.0 if method == "lasso" else l1_ratio)
    else:
        raise ValueError(f"unknown linear method {method!r}")
    w = w / spread
    return float(my - mx @ w), w


def fit_rows(x: np.ndarray, y: np.ndarray, method: str, alpha: float = 1.0,
             l1_ratio: float = 0.5) -> tuple[float, np.ndarray]:
    """Intercept and weights of one model from its rows; values are shifted first, to keep sums small."""
    intercept, w = fit_sums(row_sums(x - x[0], y - y[0]), x.shape[1], method, alpha, l1_ratio)
    return float(intercept + y[0] - x[0] @ w), w
