"""The basic feature set of one series, computed in the task that uses it.

Equals :func:`barsmith.operators.indicators.basic_features` with close lags. Models read all rows of a
series at once; there, a sum over a window of n bars takes n additions of whole columns, and only bars
are sent to the task, not the many times wider feature rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from barsmith.functions.recurrences import BLOCK
from barsmith.operators import indicators as ind

BAR_VALUES = ["open", "high", "low", "close", "volume"]
EPOCH = dt.date(1970, 1, 1).toordinal()


def _lag(x: np.ndarray, k: int) -> np.ndarray:
    return np.append(np.full(min(k, len(x)), np.nan), x[:max(0, len(x) - k)])


def _div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a / np.where(b == 0, np.nan, b)


def _fold(step: Callable[[np.ndarray, np.ndarray], np.ndarray], x: np.ndarray, n: int) -> np.ndarray:
    """``step`` folded over the last ``n`` values of each row, oldest first; NaN where one is missing."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        m = len(x) - n + 1
        found = x[:m]
        for i in range(1, n):
            found = step(found, x[i:i + m])
        out[n - 1:] = found
    return out


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    return _fold(np.add, x, n) / n


def _deviation(x: np.ndarray, n: int) -> np.ndarray:
    """Sample deviation of the last ``n`` values, without the cancellation of sums of squares."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        m = len(x) - n + 1
        mean, squares = x[:m], np.zeros(m)
        for i in range(1, n):
            apart = x[i:i + m] - mean
            share = apart / (i + 1)
            mean, squares = mean + share, squares + apart * (apart - share)
        out[n - 1:] = np.sqrt(squares / (n - 1))
    return out


def _exponential_mean(x: np.ndarray, span: int) -> np.ndarray:
    """Adjusted exponential mean from the first row, solved in blocks of rows; missing values have no weight."""
    there = ~np.isnan(x)
    decay = np.zeros(-(-len(x) // BLOCK) * BLOCK)
    decay[:len(x)] = np.where(there, np.log(1.0 - 2.0 / (span + 1.0)), 0.0)
    decay = decay.reshape(-1, BLOCK).cumsum(1)
    sums = []
    for d in (np.where(there, x, 0.0), there.astype(float)):
        inner = np.zeros(decay.size)
        inner[:len(x)] = d
        inner = (np.exp(-decay) * inner.reshape(-1, BLOCK)).cumsum(1)
        carry = 0.0
        for k in range(len(inner)):
            inner[k] = np.exp(decay[k]) * (inner[k] + carry)
            carry = inner[k, -1]
        sums.append(inner.ravel()[:len(x)])
    return _div(*sums)


def _filled(x: np.ndarray) -> np.ndarray:
    """Missing values filled forward, then backward."""
    there = ~np.isnan(x)
    if there.all():
        return x
    last = np.maximum.accumulate(np.where(there, np.arange(len(x)), there.argmax()))
    return x[last]


def basic_values(day: np.ndarray, bars: np.ndarray) -> np.ndarray:
    """A column for each of ``indicators.CANDIDATES``; ``day`` counts from 1970, ascending; ``bars`` has ``BAR_VALUES``."""
    if not len(bars):
        return np.zeros((0, len(ind.CANDIDATES)))
    o, h, l, c, volume = bars.T.copy()
    f = dict(zip(BAR_VALUES, (o, h, l, c, volume)))
    f["hl_pct"], f["co_pct"] = _div(h - l, c) * 100.0, _div(c - o, o) * 100.0
    for n in ind.MA_LENGTHS:
        f[f"ma_{n}"] = _mean(c, n)
        f[f"ma_{n}_ratio"] = _div(c, f[f"ma_{n}"])
    for n in ind.EMA_SPANS:
        f[f"ema_{n}"] = _exponential_mean(c, n)
    f["macd"] = f["ema_12"] - f["ema_26"]
    f["macd_signal"] = _exponential_mean(f["macd"], 9)
    f["macd_histogram"] = f["macd"] - f["macd_signal"]
    before = _lag(c, 1)
    move = np.nan_to_num(c - before, nan=0.0)
    gain, loss = _mean(np.maximum(move, 0.0), 14), _mean(np.maximum(-move, 0.0), 14)
    f["rsi"] = _div(100.0 * gain, gain + loss)
    spread = 2.0 * _deviation(c, 20)
    f["bb_middle"] = f["ma_20"]
    f["bb_upper"], f["bb_lower"] = f["bb_middle"] + spread, f["bb_middle"] - spread
    f["bb_width"] = _div(f["bb_upper"] - f["bb_lower"], f["bb_middle"])
    f["bb_position"] = _div(c - f["bb_lower"], f["bb_upper"] - f["bb_lower"])
    f["volatility_10"], f["volatility_30"] = _deviation(c, 10), _deviation(c, 30)
    f["atr"] = _mean(np.fmax(h - l, np.fmax(np.abs(h - before), np.abs(l - before))), 14)
    for n in (14, 30):
        low, high = _fold(np.minimum, l, n), _fold(np.maximum, h, n)
        f[f"price_position_{n}"] = _div(c - low, high - low)
        if n == 14:
            f["williams_r"] = -100.0 * _div(high - c, high - low)
    f["stoch_k"] = 100.0 * f["price_position_14"]
    f["stoch_d"] = _mean(f["stoch_k"], 3)
    for n in ind.MOMENTUM_LENGTHS:
        f[f"momentum_{n}"] = _div(c, _lag(c, n)) - 1.0
    f["volume_ratio"] = _div(volume, _mean(volume, 10))
    date = day.astype("datetime64[D]")
    month = date.astype("datetime64[M]")
    f["day_of_week"], f["month"] = (day + 3) % 7, month.astype(int) % 12 + 1
    f["day_of_month"] = (date - month).astype(int) + 1
    return np.stack([_filled(f[name].astype(float)) for name in ind.CANDIDATES]).T


def lag_values(close: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """Past close, difference and percent change for each lag, in the order of ``selection.lag_columns``."""
    columns = []
    for k in lags:
        past = _lag(close, k)
        columns += [past, close - past, _div(close, past) - 1.0]
    return np.stack(columns).T if columns else np.zeros((len(close), 0))


def table_features(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """:func:`features_of` for a series' bars as an Arrow table."""
    day = table["ts"].cast(pa.int32()).to_numpy()
    order = day.argsort(kind="stable")
    table = table.take(order)
    return table, basic_values(day[order].astype(np.int64), np.stack([table[name].to_numpy() for name in BAR_VALUES], 1))


def features_of(part: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """A series' bars in time order, and their ``basic_values``."""
    day = np.fromiter((date.toordinal() for date in part["ts"]), np.int64, len(part))
    order = day.argsort(kind="stable")
    part = part.iloc[order].reset_index(drop=True)
    return part, basic_values(day[order] - EPOCH, part[BAR_VALUES].to_numpy(float))
