"""Hand-computed cases for indicators, labels, splits, scalers, selection and metrics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsmith.operators import indicators, samples, scaling, selection, splits
from tests.helpers import bars_from_closes, bars_from_rows, day


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_adjusted_ema_small_series(spark):
    df = indicators.add_adjusted_ema(bars_from_closes(spark, [1, 2, 3]), {"e": ("close", 3)})
    assert col(df, "e") == pytest.approx([1.0, 1.666667, 2.428571], abs=1e-6)


def test_adjusted_ema_long_series_matches_direct_sum(spark):
    closes = [100 + ((i * 37) % 23) - 11 + i * 0.1 for i in range(700)]
    df = indicators.add_adjusted_ema(bars_from_closes(spark, closes), {"e": ("close", 26)})
    got = col(df, "e")
    b = 1 - 2 / 27
    for t in (0, 1, 255, 256, 257, 511, 512, 699):
        num = sum(b ** (t - j) * closes[j] for j in range(t + 1))
        den = sum(b ** (t - j) for j in range(t + 1))
        assert got[t] == pytest.approx(num / den, rel=1e-12)


def test_warm_up_values(spark):
    df = indicators.basic_features(bars_from_closes(spark, range(1, 61)), fill=False)
    ma5 = col(df, "ma_5")
    assert ma5[:4] == [None] * 4 and ma5[4] == pytest.approx(3.0)
    assert col(df, "ma_50")[49] == pytest.approx(25.5)
    rsi = col(df, "rsi")
    assert rsi[12] is None and all(v == pytest.approx(100.0) for v in rsi[13:])


def test_flat_series_gives_nulls_and_zeros(spark):
    df = indicators.basic_features(bars_from_closes(spark, [10.0] * 60), fill=False)
    last = df.orderBy(F.col("ts").desc()).first()
    for c in ("rsi", "stoch_k", "williams_r", "bb_position"):
        assert last[c] is None
    assert last["atr"] == 0.0 and last["bb_width"] == 0.0


def test_short_series_keeps_nulls_after_fill(spark):
    df = indicators.basic_features(bars_from_closes(spark, range(1, 11)))
    assert all(v is None for v in col(df, "ma_50"))
    assert df.na.drop("any").count() == 0


def test_fill_forward_then_backward(spark):
    from barsmith.functions import windows as W
    vals = [None, 2.0, None, 4.0, None]
    rows = [("AAA", day(i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "symbol string, ts date, x double")
    out = df.withColumn("f", W.fill_forward_backward(F.col("x")))
    assert col(out, "f") == [2.0, 2.0, 2.0, 4.0, 4.0]


def test_true_range_first_bar_and_gap(spark):
    df = bars_from_rows(spark, [(10, 11, 9, 10, 1), (14, 15, 14, 14, 1)])
    out = df.withColumn("tr", indicators.true_range())
    assert col(out, "tr") == [2.0, 5.0]


def test_williams_is_stoch_minus_100(spark):
    closes = [50 + 10 * math.sin(i / 3) + i * 0.2 for i in range(80)]
    df = indicators.oscillator_features(bars_from_closes(spark, closes, spread=1.5))
    for r in df.collect():
        if r["stoch_k"] is not None:
            assert r["williams_r"] == pytest.approx(r["stoch_k"] - 100.0, abs=1e-9)


def test_direction_labels(spark):
    df = samples.direction_labels(bars_from_closes(spark, [10, 11, 11, 9]))
    assert col(df, "label") == [1, 0, 0]


def test_horizon_targets_offsets(spark):
    bars = bars_from_closes(spark, [1, 2, 3, 4])
    t0 = samples.horizon_targets(bars, 2, 0).orderBy("ts", "horizon").collect()
    assert [r["target"] for r in t0] == [1, 2, 2, 3, 3, 4]
    t1 = samples.horizon_targets(bars, 2, 1).orderBy("ts", "horizon").collect()
    assert [r["target"] for r in t1] == [2, 3, 3, 4]


def test_close_lookback(spark):
    df = samples.close_lookback_samples(bars_from_closes(spark, [1, 2, 3, 4, 5]), 2)
    assert [(list(r["inputs"]), r["label"]) for r in df.orderBy("ts").collect()] == \
        [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0), ([3.0, 4.0], 5.0)]


def test_split_point_in_double_precision(spark):
    df = splits.temporal_split(bars_from_closes(spark, range(90)), 0.3)
    assert df.where("split = 'train'").count() == 62


def test_interpolated_quartiles_and_robust_scale(spark):
    rows = [("AAA", day(i), "train", ["x"], [v], 0.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    design = spark.createDataFrame(
        rows, "symbol string, ts date, split string, feature_names array<string>, features array<double>, "
              "close double, label double")
    out = scaling.robust_scaled(design)
    assert [r["features"][0] for r in out.orderBy("ts").collect()] == \
        pytest.approx([-0.5, -0.166667, 0.166667, 2.5], abs=1e-6)


def test_symbols_do_not_affect_each_other(spark):
    a = bars_from_closes(spark, [10 + i % 7 for i in range(120)], "AAA", spread=1.0)
    b = bars_from_closes(spark, [50 - i % 5 for i in range(120)], "BBB", spread=2.0)
    alone = indicators.basic_features(a).orderBy("ts").collect()
    together = indicators.basic_features(a.unionByName(b)).where("symbol = 'AAA'").orderBy("ts").collect()
    assert alone == together
