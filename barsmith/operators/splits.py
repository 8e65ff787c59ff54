"""Time-ordered splits of each symbol's rows. Never random: the first share trains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import windows as W

C = F.col


def train_count(n: Column, test_size: float | Column) -> Column:
    """``floor(n * (1 - test_size))`` in double precision (90 rows at 0.3 give 62)."""
    share = F.lit(float(1.0 - test_size)) if not isinstance(test_size, Column) else F.lit(1.0) - test_size
    return F.floor(n.cast("double") * share).cast("long")


def with_split(df: DataFrame, test_size: float | Column = 0.2, keys: Sequence[str] = ("symbol",),
               order: str = "ts", name: str = "split") -> DataFrame:
    """Number rows per key in ``order`` (``row_number``) and tag them 'train' or 'test'."""
    rn = F.row_number().over(W.series(keys, order))
    n = F.count(F.lit(1)).over(W.whole(keys, order))
    df = df.withColumns({"row_number": rn.cast("int"), "_n": n})
    df = df.withColumn("_n_train", train_count(C("_n"), test_size))
    split = F.when(C("row_number") <= C("_n_train"), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(name, split)


def temporal_split(bars: DataFrame, test_size: float = 0.2) -> DataFrame:
    return with_split(bars, test_size).select("symbol", "ts", "row_number", "split")


def context_split(bars: DataFrame, test_size: float = 0.2, lookback: int = 60) -> DataFrame:
    """Split plus ``context``: the last ``lookback`` train bars and all test bars."""
    df = with_split(bars, test_size)
    context = (C("split") == "test") | (C("row_number") > C("_n_train") - lookback)
    return df.select("symbol", "ts", "split", context.alias("context"))


def validation_split(bars: DataFrame, test_size: float = 0.2, validation_share: float = 0.2) -> DataFrame:
    """'fit', 'validation' or 'test': the train part split again by the same rule."""
    df = with_split(bars, test_size)
    n_fit = train_count(C("_n_train"), validation_share)
    part = (F.when(C("split") == "test", F.lit("test"))
            .when(C("row_number") <= n_fit, F.lit("fit")).otherwise(F.lit("validation")))
    return df.select("symbol", "ts", part.alias("part"))


def last_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's ``n`` latest bars; ``age`` 1 is the latest."""
    age = F.row_number().over(W.series_desc())
    out = bars.withColumn("age", age.cast("int")).where(C("age") <= n)
    return out.select("symbol", "ts", "age", "open", "high", "low", "close", "volume")


def trailing_period_bars(bars: DataFrame, months: int = 3) -> DataFrame:
    """Bars on or after the date ``months`` calendar months before each symbol's latest bar."""
    last = F.max("ts").over(W.whole())
    out = bars.withColumn("_start", F.add_months(last, -int(months))).where(C("ts") >= C("_start"))
    return out.select("symbol", "ts", "open", "high", "low", "close", "volume")
