"""Technical indicators of the basic feature set, as window expressions per symbol.

Every window is partitioned by ``symbol`` and ordered by ``ts``, so Spark shuffles the
bars once and evaluates all indicators in the same partitioning. Columns are added
in dependency layers with ``withColumns``. Divisions by zero give NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import recurrences as rec
from barsmith.functions import scalars as S
from barsmith.functions import windows as W

MA_LENGTHS = (5, 10, 20, 50)
EMA_SPANS = (12, 26)
MOMENTUM_LENGTHS = (5, 10, 20)

# Value columns of the basic feature table, in table order.
BASIC_COLUMNS = [
    "open", "high", "low", "close", "volume", "hl_pct", "co_pct",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_5_ratio", "ma_10_ratio", "ma_20_ratio", "ma_50_ratio",
    "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi",
    "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_position",
    "volatility_10", "volatility_30", "price_position_14", "price_position_30",
    "momentum_5", "momentum_10", "momentum_20", "volume_ma_10", "volume_ratio",
    "stoch_k", "stoch_d", "williams_r", "atr", "day_of_week", "month", "day_of_month",
]
INT_COLUMNS = ("day_of_week", "month", "day_of_month")

# Model candidates: the basic value columns without volume_ma_10, in this order.
CANDIDATES = [c for c in BASIC_COLUMNS if c != "volume_ma_10"]

# Value columns of the smaller custom preset, in table order.
CUSTOM_COLUMNS = [
    "open", "high", "low", "close", "volume", "hl_pct", "co_pct",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_5_ratio", "ma_10_ratio", "ma_20_ratio", "ma_50_ratio",
    "volatility_10", "volatility_30", "price_position_14", "price_position_30",
    "momentum_5", "momentum_10", "momentum_20", "volume_ma_10", "volume_ratio",
    "day_of_week", "month", "day_of_month",
]

C = F.col


def add_bar_shape(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hl_pct": S.hl_pct(C("high"), C("low"), C("close")),
        "co_pct": S.co_pct(C("open"), C("close")),
    })


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "day_of_week": S.day_of_week(C("ts")),
        "month": F.month("ts").cast("int"),
        "day_of_month": F.dayofmonth("ts").cast("int"),
    })


def bar_attributes(bars: DataFrame) -> DataFrame:
    """Range and body in percent, up/down tag and calendar fields of each bar."""
    out = add_calendar(add_bar_shape(bars)).withColumn("direction", S.direction(C("open"), C("close")))
    return out.select("symbol", "ts", "hl_pct", "co_pct", "direction",
                      "day_of_week", "month", "day_of_month")


def add_simple_means(df: DataFrame, lengths: Sequence[int] = MA_LENGTHS) -> DataFrame:
    df = df.withColumns({f"ma_{n}": W.roll(F.avg, C("close"), n) for n in lengths})
    return df.withColumns({f"ma_{n}_ratio": S.div(C("close"), C(f"ma_{n}")) for n in lengths})


def add_adjusted_ema(df: DataFrame, specs: dict[str, tuple[str, int]]) -> DataFrame:
    """Adjusted exponential means from the first row: ``sum(b^i x[-i]) / sum(b^i)``, b = 1-2/(s+1)."""
    scan = {}
    for name, (x, span) in specs.items():
        b = 1.0 - 2.0 / (span + 1.0)
        xc = C(x)
        c = F.when(xc.isNull(), F.lit(1.0)).otherwise(F.lit(b))
        scan[f"_num_{name}"] = (c, F.coalesce(xc, F.lit(0.0)))
        scan[f"_den_{name}"] = (c, F.when(xc.isNull(), F.lit(0.0)).otherwise(F.lit(1.0)))
    df = rec.linear_scan(df, scan)
    df = df.withColumns({n: S.div(C(f"_num_{n}"), C(f"_den_{n}")) for n in specs})
    return df.drop(*[f"_{p}_{n}" for n in specs for p in ("num", "den")])


def add_macd(df: DataFrame) -> DataFrame:
    df = add_adjusted_ema(df, {f"ema_{s}": ("close", s) for s in EMA_SPANS})
    df = df.withColumn("macd", C("ema_12") - C("ema_26"))
    df = add_adjusted_ema(df, {"macd_signal": ("macd", 9)})
    return df.withColumn("macd_histogram", C("macd") - C("macd_signal"))


def add_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    """RSI with simple n-bar means of gains and losses; the first change counts as 0."""
    d = F.coalesce(C("close") - W.lag(C("close")), F.lit(0.0))
    df = df.withColumn("_d", d)
    df = df.withColumns({"_gain": F.greatest(C("_d"), F.lit(0.0)),
                         "_loss": F.greatest(-C("_d"), F.lit(0.0))})
    df = df.withColumns({"_g": W.roll(F.avg, C("_gain"), n), "_l": W.roll(F.avg, C("_loss"), n)})
    df = df.withColumn("rsi", S.div(100.0 * C("_g"), C("_g") + C("_l")))
    return df.drop("_d", "_gain", "_loss", "_g", "_l")


def add_range_position(df: DataFrame, lengths: Sequence[int] = (14, 30)) -> DataFrame:
    cols = {}
    for n in lengths:
        cols[f"_ll_{n}"] = W.roll(F.min, C("low"), n)
        cols[f"_hh_{n}"] = W.roll(F.max, C("high"), n)
    df = df.withColumns(cols)
    df = df.withColumns({
        f"price_position_{n}": S.div(C("close") - C(f"_ll_{n}"), C(f"_hh_{n}") - C(f"_ll_{n}"))
        for n in lengths
    })
    return df


def add_stochastic(df: DataFrame) -> DataFrame:
    """stoch_k, stoch_d and williams_r over 14 bars (needs ``add_range_position``)."""
    df = df.withColumns({
        "stoch_k": 100.0 * C("price_position_14"),
        "williams_r": -100.0 * S.div(C("_hh_14") - C("close"), C("_hh_14") - C("_ll_14")),
    })
    return df.withColumn("stoch_d", W.roll(F.avg, C("stoch_k"), 3))


def true_range() -> Column:
    prev = W.lag(C("close"))
    return F.greatest(C("high") - C("low"), F.abs(C("high") - prev), F.abs(C("low") - prev))


def add_volatility(df: DataFrame) -> DataFrame:
    df = df.withColumns({
        "bb_middle": W.roll(F.avg, C("close"), 20),
        "_sd20": W.roll(F.stddev_samp, C("close"), 20),
        "volatility_10": W.roll(F.stddev_samp, C("close"), 10),
        "volatility_30": W.roll(F.stddev_samp, C("close"), 30),
        "_tr": true_range(),
    })
    df = df.withColumns({
        "bb_upper": C("bb_middle") + 2.0 * C("_sd20"),
        "bb_lower": C("bb_middle") - 2.0 * C("_sd20"),
        "atr": W.roll(F.avg, C("_tr"), 14),
    })
    df = df.withColumns({
        "bb_width": S.div(C("bb_upper") - C("bb_lower"), C("bb_middle")),
        "bb_position": S.div(C("close") - C("bb_lower"), C("bb_upper") - C("bb_lower")),
    })
    return df.drop("_sd20", "_tr")


def add_momentum(df: DataFrame, lengths: Sequence[int] = MOMENTUM_LENGTHS) -> DataFrame:
    df = df.withColumns({
        **{f"momentum_{n}": S.div(C("close"), W.lag(C("close"), n)) - 1.0 for n in lengths},
        "volume_ma_10": W.roll(F.avg, C("volume"), 10),
    })
    return df.withColumn("volume_ratio", S.div(C("volume"), C("volume_ma_10")))


def fill_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward then backward fill of ``columns`` within each symbol."""
    return df.withColumns({c: W.fill_forward_backward(C(c)) for c in columns})


def moving_average_features(bars: DataFrame) -> DataFrame:
    df = add_macd(add_simple_means(bars))
    return df.select("symbol", "ts", *[f"ma_{n}" for n in MA_LENGTHS],
                     *[f"ma_{n}_ratio" for n in MA_LENGTHS],
                     "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram")


def oscillator_features(bars: DataFrame) -> DataFrame:
    df = add_stochastic(add_range_position(add_rsi(bars)))
    return df.select("symbol", "ts", "rsi", "price_position_14", "price_position_30",
                     "stoch_k", "stoch_d", "williams_r")


def volatility_features(bars: DataFrame) -> DataFrame:
    df = add_volatility(bars)
    return df.select("symbol", "ts", "bb_middle", "bb_upper", "bb_lower", "bb_width",
                     "bb_position", "volatility_10", "volatility_30", "atr")


def momentum_features(bars: DataFrame) -> DataFrame:
    df = add_momentum(bars)
    return df.select("symbol", "ts", "momentum_5", "momentum_10", "momentum_20",
                     "volume_ma_10", "volume_ratio")


def basic_features(bars: DataFrame, fill: bool = True) -> DataFrame:
    """Bars plus the 37 derived columns; with ``fill`` each column is filled forward then backward."""
    df = bars.select("symbol", "ts", "open", "high", "low", "close", "volume")
    df = add_calendar(add_bar_shape(df))
    df = add_simple_means(df)
    df = add_macd(df)
    df = add_rsi(df)
    df = add_volatility(df)
    df = add_range_position(df)
    df = add_momentum(df)
    df = add_stochastic(df)
    df = df.select("symbol", "ts", *BASIC_COLUMNS)
    if fill:
        df = fill_columns(df, BASIC_COLUMNS)
    return df


def custom_features(bars: DataFrame, fill: bool = True) -> DataFrame:
    """The 22-column preset over bars with non-zero volume."""
    df = bars.where(C("volume") != 0).select("symbol", "ts", "open", "high", "low", "close", "volume")
    df = add_calendar(add_bar_shape(df))
    df = add_simple_means(df)
    df = df.withColumns({
        "volatility_10": W.roll(F.stddev_samp, C("close"), 10),
        "volatility_30": W.roll(F.stddev_samp, C("close"), 30),
    })
    df = add_range_position(df)
    df = add_momentum(df)
    df = df.select("symbol", "ts", *CUSTOM_COLUMNS)
    if fill:
        df = fill_columns(df, CUSTOM_COLUMNS)
    return df


def lag_features(bars: DataFrame, lags: Sequence[int] = (1, 2, 3), target: str = "close") -> DataFrame:
    """Past closes, differences and percent changes for each lag k."""
    cols = {}
    order = []
    for k in lags:
        prev = W.lag(C(target), k)
        cols[f"close_lag_{k}"] = prev
        cols[f"close_diff_{k}"] = C(target) - prev
        cols[f"close_pct_change_{k}"] = S.div(C(target), prev) - 1.0
        order += [f"close_lag_{k}", f"close_diff_{k}", f"close_pct_change_{k}"]
    return bars.select("symbol", "ts", target).withColumns(cols).select("symbol", "ts", target, *order)


def daily_returns(bars: DataFrame) -> DataFrame:
    """One-bar simple returns of the close, each symbol's first bar dropped."""
    prev = W.lag(C("close"))
    out = bars.select("symbol", "ts", "close").withColumn("_prev", prev)
    return out.where(C("_prev").isNotNull()).select(
        "symbol", "ts", (S.div(C("close"), C("_prev")) - 1.0).alias("ret"))


def symbol_screen(bars: DataFrame) -> DataFrame:
    """Latest close, 20-bar mean, Bollinger position and RSI of every symbol."""
    df = bars.select("symbol", "ts", "open", "high", "low", "close", "volume")
    df = add_rsi(add_volatility(df)).withColumn("ma_20", C("bb_middle"))
    latest = F.max_by(F.struct("ts", "close", "ma_20", "bb_position", "rsi"), C("ts"))
    out = df.groupBy("symbol").agg(latest.alias("_l"))
    return out.select("symbol", "_l.ts", "_l.close", "_l.ma_20", "_l.bb_position", "_l.rsi")
