"""Scalar column expressions (no dependence on other rows)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude treated as a real price: e^709, just below the double overflow point.
OVERFLOW_LIMIT = math.exp(709)


def canonical_symbol(col: Column | str) -> Column:
    """Ticker as listed: surrounding white space removed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero divisor instead of raising (ANSI mode)."""
    return F.try_divide(num, den)


def hl_pct(high: Column, low: Column, close: Column) -> Column:
    return div(high - low, close) * 100.0


def co_pct(open_: Column, close: Column) -> Column:
    return div(close - open_, open_) * 100.0


def direction(open_: Column, close: Column) -> Column:
    return F.when(close >= open_, F.lit("up")).otherwise(F.lit("down"))


def day_of_week(ts: Column) -> Column:
    """Monday is 0, Sunday is 6."""
    return F.weekday(ts).cast("int")


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
