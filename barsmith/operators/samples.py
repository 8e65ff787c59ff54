"""Training samples per symbol: the modelling frame, labels, horizon targets and lookback windows.

Rows keep their ``(symbol, ts)`` key; arrays hold a row's predictors, so rows of
different symbols may carry different feature sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import windows as W
from barsmith.functions.scalars import div
from barsmith.operators import indicators as ind
from barsmith.operators import profile, selection
from barsmith.session import ensure_checkpoint_dir

C = F.col
TARGET = "close"


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a frame that several later steps read.

    The rows are written to the session's checkpoint folder (a shared folder on a
    cluster), which also cuts the lineage: later plans start from the written rows, a
    lost executor does not recompute the upstream windows, and planning stays small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def model_frame(bars: DataFrame, lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """The filled basic feature table plus close lag columns, in one partitioning by symbol."""
    df = ind.basic_features(bars)
    cols = {}
    for k in lags:
        prev = W.lag(C(TARGET), k)
        cols[f"close_lag_{k}"] = prev
        cols[f"close_diff_{k}"] = C(TARGET) - prev
        cols[f"close_pct_change_{k}"] = div(C(TARGET), prev) - 1.0
    return df.withColumns(cols) if cols else df


def frame_columns(lags: Sequence[int]) -> list[str]:
    return list(ind.CANDIDATES) + selection.lag_columns(lags)


def kept_features(frame: DataFrame, threshold: float = 0.95) -> DataFrame:
    corr = profile.correlation_matrix(frame)
    return selection.prune_correlated(corr, threshold=threshold)


def direction_labels(bars: DataFrame, n: int = 1) -> DataFrame:
    """1 when the close ``n`` bars ahead is strictly higher, else 0; the last n bars dropped."""
    fut = W.lead(C("close"), n)
    out = bars.select("symbol", "ts", "close", fut.alias("future_close")).where(C("future_close").isNotNull())
    return out.withColumn("label", (C("future_close") > C("close")).cast("int"))


def horizon_targets(bars: DataFrame, horizons: int = 5, first_offset: int = 0) -> DataFrame:
    """One row per bar and horizon h: the close (h - 1 + first_offset) bars ahead."""
    leads = [C("close") if h - 1 + first_offset == 0 else W.lead(C("close"), h - 1 + first_offset)
             for h in range(1, horizons + 1)]
    wide = bars.select("symbol", "ts", F.array(*leads).alias("_t"))
    wide = wide.where(F.forall("_t", lambda x: x.isNotNull()))
    out = wide.select("symbol", "ts", F.posexplode("_t").alias("_h", "target"))
    return out.select("symbol", "ts", (C("_h") + 1).cast("int").alias("horizon"), "target")


def close_lookback_samples(bars: DataFrame, lookback: int = 60) -> DataFrame:
    """The ``lookback`` closes before each bar (oldest first) and the bar's close as label."""
    prior = W.series().rowsBetween(-lookback, -1)
    out = bars.select("symbol", "ts", F.collect_list("close").over(prior).alias("inputs"),
                      C("close").alias("label"))
    return out.where(F.size("inputs") == lookback)


def feature_lookback_samples(rows: DataFrame, lookback: int = 60, horizons: int = 5) -> DataFrame:
    """For each bar: the ``lookback`` rows before it (each an array of the symbol's feature
    values, oldest first) and the closes of the bar and the ``horizons - 1`` bars after it.

    ``rows`` are those of :func:`barsmith.operators.design.lookback_rows`.
    """
    prior = W.series().rowsBetween(-lookback, -1)
    ahead = W.series().rowsBetween(0, horizons - 1)
    out = rows.select("symbol", "ts", "feature_names",
                      F.collect_list("row").over(prior).alias("inputs"),
                      F.collect_list("close").over(ahead).alias("labels"))
    return out.where((F.size("inputs") == lookback) & (F.size("labels") == horizons))
