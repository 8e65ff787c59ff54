"""Nearest-neighbour prediction for the rows of one key."""

from __future__ import annotations

import numpy as np

#: Rows compared with all train rows of their key at a time.
BLOCK = 64
#: More than a distance from a matrix product can be off, as a share of the rows' squared lengths.
ROUNDING = 1e-12


def nearest_mean(x: np.ndarray, known: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Mean label of the ``k`` rows of ``known`` nearest to each row of ``x``; ties go to earlier rows.

    A matrix product gives all distances up to rounding. Those that may be among the ``k`` least are
    worked out exactly.
    """
    k = min(k, len(known))
    out = np.empty(len(x))
    sizes, doubled = (known ** 2).sum(1), -2.0 * known.T
    largest = sizes.max()
    for lo in range(0, len(x), BLOCK):
        part = x[lo:lo + BLOCK]
        rough = part @ doubled
        rough += sizes  # the squared distance less a part that is the same for all known rows
        limit = np.partition(rough, k - 1, 1)[:, k - 1] + ROUNDING * ((part ** 2).sum(1) + largest)
        row, near = np.nonzero(~(rough > limit[:, None]))
        distance = np.zeros(len(row))
        for a, b in zip(part.T, known.T):
            distance += (a[row] - b[near]) ** 2
        order = np.lexsort((distance, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        nearest, chosen = order[place < k], np.zeros(rough.shape, bool)
        chosen[row[nearest], near[nearest]] = True
        out[lo:lo + BLOCK] = chosen @ labels / k
    return out
