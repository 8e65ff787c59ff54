"""Training rows of many series in one pass: choose each series' predictors, label and split its rows.

A series has at most one row per trading day, so all its rows fit in a task, which also computes its
indicators (:mod:`barsmith.operators.series`). Its settings are columns, equal within the series, so that series with different settings are served together:

``k`` (int, predictors to keep, the close taking one place), ``use_selection`` (by correlation with
the close, else in order), ``lags`` (array of bars back) and ``test_size`` (share of the last rows).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators import indicators as ind
from barsmith.operators import series
from barsmith.operators.by_key import apply_by_key, arrays
from barsmith.operators.selection import TARGET, lag_columns
from barsmith.session import ship_package

ALL_LAGS = (1, 2, 3, 5, 10)
COLUMNS = [*ind.CANDIDATES, *lag_columns(ALL_LAGS)]
CLOSE = COLUMNS.index(TARGET)
SETTINGS = ["k", "use_selection", "lags", "test_size"]
SAMPLES = ("ts date, split string, feature_names string, features array<double>, close double, "
           "targets array<double>")


def correlations(v: np.ndarray) -> np.ndarray:
    """Pearson correlation of each two columns over the rows where both are present; NaN if undefined."""
    there = ~np.isnan(v)
    first = np.where(there.any(0), there.argmax(0), 0)
    v = np.where(there, v - v[first, np.arange(v.shape[1])], 0.0)  # a shift keeps sums small
    n = there.T.astype(float) @ there
    one, two = v.T @ there, (v * v).T @ there  # of the row's column, where the other is present
    spread = two - one * one / np.maximum(n, 1)
    both = spread * spread.T
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (v.T @ v - one * one.T / np.maximum(n, 1)) / np.sqrt(both)
    return np.where((n >= 2) & (spread > 0) & (spread.T > 0), found, np.nan)


def rank_candidates(v: np.ndarray, lags: Sequence[int], threshold: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``COLUMNS`` of a series' candidates, best first, and their scores.

    A candidate goes if it correlates above ``threshold`` with an earlier one. The rest and the lag
    columns are ranked by correlation with the close over the rows that have them all, to 12 digits;
    ties keep their order, undefined scores come last and the close itself scores 1.
    """
    candidates = _candidates(v, lags, threshold)
    rows = v[:, candidates]
    rows = rows[~np.isnan(rows).any(1)]
    score = np.full(len(candidates), np.nan)
    if len(rows):
        score = np.minimum(np.abs(correlations(rows)[candidates.index(CLOSE)]), 1.0)
    score[candidates.index(CLOSE)] = 1.0
    ranked = np.argsort(np.where(np.isnan(score), np.inf, -np.round(score, 12)), kind="stable")
    return np.asarray(candidates)[ranked], score[ranked]


def _candidates(v: np.ndarray, lags: Sequence[int], threshold: float) -> list[int]:
    near = np.triu(np.abs(correlations(v[:, :len(ind.CANDIDATES)])) > threshold, 1).any(0)
    near[CLOSE] = False
    names = [f"close_{kind}_{lag}" for lag in lags for kind in ("lag", "diff", "pct_change")]
    return [*np.flatnonzero(~near).tolist(), *map(COLUMNS.index, names)]


def choose(v: np.ndarray, k: int, use_selection: bool, lags: Sequence[int], threshold: float = 0.95) -> list[int]:
    """Positions in ``COLUMNS`` of the predictors to use, best first; the close itself is none of them.

    They are the first ``k`` of :func:`rank_candidates`, with ``use_selection`` off the first ``k`` in order.
    """
    if not use_selection:
        return [c for c in _candidates(v, lags, threshold) if c != CLOSE][:k]
    return [int(c) for c in rank_candidates(v, lags, threshold)[0][:k] if c != CLOSE]


def choose_lookback(v: np.ndarray, k: int, threshold: float = 0.95, close_first: bool = True) -> list[int]:
    """Positions of the ``k`` candidates to read windows of: the close, then those that correlate most with it.

    Without ``close_first``, earlier candidates that equal the close up to scale come before it.
    """
    found = np.abs(correlations(v[:, :len(ind.CANDIDATES)]))
    near = np.triu(found > threshold, 1).any(0)
    near[CLOSE] = False
    score = np.round(np.where(np.isnan(found[CLOSE]), -1.0, found[CLOSE]), 12)
    score[CLOSE] = 2.0 if close_first else 1.0
    kept = np.flatnonzero(~near)
    return [int(c) for c in kept[np.argsort(-score[kept], kind="stable")][:k]]


def ahead(close: np.ndarray, first: int, horizons: int) -> np.ndarray:
    """For each row the closes ``first`` .. ``first + horizons - 1`` bars later; NaN beyond the last bar."""
    padded = np.append(close, np.full(first + horizons, np.nan))
    return np.lib.stride_tricks.sliding_window_view(padded, horizons)[first:first + len(close)]


def series_samples(bars: DataFrame, keys: Sequence[str] = ("symbol",), keep: Sequence[str] = (),
                   direction: bool = False) -> DataFrame:
    """One row per bar whose chosen predictors are all present, with its time-ordered ``split``.

    ``bars`` has ts, the bars' values, ``SETTINGS``, and the ints ``first`` and ``horizons``: ``targets``
    are the closes from ``first`` bars ahead on. Rows that lack a target have split 'latest', null
    targets and no part in the split. Series without samples have only such rows, or none.

    Columns to ``keep`` are equal within a series and go with its rows. With ``direction``, ``rises`` says
    whether the next bar's close is higher, as 1 or 0, and is null in the last row.
    """
    def sample(key, table):
        table, v = series.table_features(table)
        v = np.hstack([v, series.lag_values(v[:, CLOSE], ALL_LAGS)])
        s = table.select([*SETTINGS, "first", "horizons"]).slice(0, 1).to_pylist()[0]
        chosen = choose(v, int(s["k"]), bool(s["use_selection"]), [int(lag) for lag in s["lags"]])
        targets = ahead(v[:, CLOSE], int(s["first"]), int(s["horizons"]))
        present = ~np.isnan(v[:, [*chosen, CLOSE]]).any(1)
        complete = (~np.isnan(targets).any(1))[present]
        n_train = int(np.floor(complete.sum() * (1.0 - float(s["test_size"]))))
        split = np.where(complete.cumsum() <= n_train, "train", "test")
        more = table.select(keep).slice(0, 1).to_pylist()[0] if keep else {}
        if direction:
            after = ahead(v[:, CLOSE], 1, 1)[present, 0]
            more["rises"] = pa.array(after > v[present, CLOSE], mask=np.isnan(after)).cast(pa.int32())
        return {**more, "ts": table["ts"].combine_chunks().filter(pa.array(present)), "split": np.where(complete, split, "latest"),
                "feature_names": ",".join(COLUMNS[c] for c in chosen), "features": arrays(v[np.ix_(present, chosen)]),
                "close": v[present, CLOSE], "targets": arrays(targets[present], complete)}

    needed = bars.select(*keys, "ts", *series.BAR_VALUES, *dict.fromkeys([*SETTINGS, "first", "horizons", *keep]))
    result = [SAMPLES, *(f"{name} {bars.schema[name].dataType.simpleString()}" for name in keep), *["rises int"] * direction]
    found = apply_by_key(needed, keys, ", ".join(result), sample)
    # One text a row is sent from the task; steps that don't read the names never split it.
    names = F.when(F.col("feature_names") == "", F.array().cast("array<string>")).otherwise(F.split("feature_names", ","))
    return found.withColumn("feature_names", names)


def top_correlated(bars: DataFrame, k: int = 20, lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """(symbol, feature, rank, score): the ``k`` candidates of each symbol that correlate most with its close."""
    ship_package(bars.sparkSession)

    def top(key, part):
        _, v = series.features_of(part)
        v = np.hstack([v, series.lag_values(v[:, CLOSE], ALL_LAGS)])
        found, score = rank_candidates(v, lags)
        return pd.DataFrame({"symbol": key[0], "feature": [COLUMNS[c] for c in found[:k]],
                             "rank": np.arange(1, len(found[:k]) + 1), "score": score[:k]})

    needed = bars.select("symbol", "ts", *series.BAR_VALUES)
    found = needed.groupBy("symbol").applyInPandas(top, "symbol string, feature string, rank int, score double")
    return found.withColumn("score", F.nanvl("score", F.lit(None).cast("double")))


def lookback_rows(bars: DataFrame, k: int = 20) -> DataFrame:
    """(symbol, ts, close, feature_names, row): each bar's values of the features that its symbol's windows hold."""
    ship_package(bars.sparkSession)

    def pick(key, part):
        part, values = series.features_of(part)
        chosen = choose_lookback(values, k, close_first=False)
        return pd.DataFrame({"symbol": key[0], "ts": part["ts"], "close": values[:, CLOSE],
                             "feature_names": [[COLUMNS[c] for c in chosen]] * len(part), "row": list(values[:, chosen])})

    needed = bars.select("symbol", "ts", *series.BAR_VALUES)
    found = needed.groupBy("symbol").applyInPandas(
        pick, "symbol string, ts date, close double, feature_names array<string>, row array<double>")
    return found.withColumn("row", F.transform("row", lambda x: F.nanvl(x, F.lit(None).cast("double"))))


def with_settings(bars: DataFrame, k: int | Column = 20, use_selection: bool | Column = True,
                  lags: Sequence[int] | Column = (1, 2, 3), test_size: float | Column = 0.2,
                  first: int | Column = 0, horizons: int | Column = 1) -> DataFrame:
    """``bars`` with the settings that :func:`series_samples` reads."""
    given = {"k": k, "use_selection": use_selection, "test_size": test_size, "first": first, "horizons": horizons}
    lags = lags if isinstance(lags, Column) else F.array(*[F.lit(int(x)) for x in lags]).cast("array<int>")
    return bars.withColumns({name: v if isinstance(v, Column) else F.lit(v) for name, v in given.items()} | {"lags": lags})


def labelled(samples: DataFrame) -> DataFrame:
    """Samples of one horizon with their target as ``label``."""
    return samples.where("split <> 'latest'").withColumn("label", F.col("targets")[0]).drop("targets")
