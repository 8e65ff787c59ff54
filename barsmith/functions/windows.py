"""Window specifications over one series per symbol.

Windows count rows (bars), never calendar days: gaps in dates are not filled.
All operators partition by the same key so a feature table costs one exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

KEYS = ("symbol",)
ORDER = "ts"


def series(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def series_desc(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col(order).desc())


def trailing(n: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """The last ``n`` rows ending at the current one."""
    return series(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """All rows up to and including the current one."""
    return series(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return series(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def roll(fn: Callable[[Column], Column], x: Column, n: int,
         keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    """``fn`` over the last ``n`` rows, NULL until the window holds ``n`` non-null values."""
    w = trailing(n, keys, order)
    return F.when(F.count(x).over(w) == n, fn(x).over(w))


def lag(x: Column, k: int = 1, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    return F.lag(x, k).over(series(keys, order))


def lead(x: Column, k: int = 1, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    return F.lead(x, k).over(series(keys, order))


def fill_forward_backward(x: Column, keys: Sequence[str] = KEYS, order: str = ORDER) -> Column:
    """Forward fill, then back fill what is still missing, within each series.

    After a forward fill only the leading run of NULLs remains, and back filling it
    takes the first non-null value of the series, so one running frame and one whole
    frame (each O(n)) replace the quadratic ``rowsBetween(0, unboundedFollowing)``.
    """
    ffill = F.last(x, ignorenulls=True).over(running(keys, order))
    first = F.first(x, ignorenulls=True).over(whole(keys, order))
    return F.coalesce(ffill, first)
