"""Per-symbol scalers fitted with aggregates and applied with a join on ``symbol``.

A fitted scaler is a table ``(symbol, pos, feature, center, scale)``; ``pos`` -1 is
the label. Scales of 0 count as 1. Quantiles are exact and linearly interpolated.
Fitting is one grouped aggregate per symbol over the array positions, so the
design rows are not exploded or shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import windows as W
from barsmith.operators import splits
from barsmith.operators.by_key import apply_by_key, arrays, matrix

C = F.col
LABEL_POS = -1
QUARTILES = (0.25, 0.5, 0.75)


def _width(design: DataFrame) -> int:
    """Largest number of predictors of any symbol (one small aggregate)."""
    row = design.select(F.max(F.size("features")).alias("k")).first()
    return int(row["k"] or 0)


def _safe_scale(s: Column) -> Column:
    return F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)


def _long_table(per: DataFrame, k: int, center: str, scale: str, with_label: bool) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("pos"), F.get(C("feature_names"), i).alias("feature"),
                     C(f"{center}{i}").alias("center"), _safe_scale(C(f"{scale}{i}")).alias("scale"))
            for i in range(k)]
    if with_label:
        rows.append(F.struct(F.lit(LABEL_POS).alias("pos"), F.lit("label").alias("feature"),
                             C(f"{center}L").alias("center"), _safe_scale(C(f"{scale}L")).alias("scale")))
    out = per.select("symbol", F.inline(F.array(*rows)))
    return out.where(C("feature").isNotNull())


def fit_standard(design: DataFrame, k: int | None = None) -> DataFrame:
    """Mean and population deviation of each predictor over the symbol's train rows."""
    k = _width(design) if k is None else k
    train = design.where(C("split") == "train")
    aggs = [F.first("feature_names").alias("feature_names")]
    for i in range(k):
        x = F.get(C("features"), i)
        aggs += [F.avg(x).alias(f"_c{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    per = train.groupBy("symbol").agg(*aggs)
    return _long_table(per, k, "_c", "_s", with_label=False)


def fit_robust(design: DataFrame, fit_on: str = "all", k: int | None = None) -> DataFrame:
    """Median and interquartile range of each predictor and of the label."""
    k = _width(design) if k is None else k
    src = design if fit_on == "all" else design.where(C("split") == "train")
    aggs = [F.first("feature_names").alias("feature_names"),
            F.percentile(C("label"), F.array(*[F.lit(q) for q in QUARTILES])).alias("_qL")]
    aggs += [F.percentile(F.get(C("features"), i), F.array(*[F.lit(q) for q in QUARTILES])).alias(f"_q{i}") for i in range(k)]
    per = src.groupBy("symbol").agg(*aggs)
    per = per.select("symbol", "feature_names",
                     *[C(f"_q{i}")[1].alias(f"_c{i}") for i in list(range(k)) + ["L"]],
                     *[(C(f"_q{i}")[2] - C(f"_q{i}")[0]).alias(f"_s{i}") for i in list(range(k)) + ["L"]])
    return _long_table(per, k, "_c", "_s", with_label=True)


def _arrays(scaler: DataFrame) -> DataFrame:
    feats = scaler.where(C("pos") != LABEL_POS)
    packed = F.array_sort(F.collect_list(F.struct("pos", "center", "scale")))
    per = feats.groupBy("symbol").agg(packed.alias("_s"))
    per = per.select("symbol", F.transform("_s", lambda s: s["center"]).alias("_centers"),
                     F.transform("_s", lambda s: s["scale"]).alias("_scales"))
    lab = scaler.where(C("pos") == LABEL_POS).select(
        "symbol", C("center").alias("label_center"), C("scale").alias("label_scale"))
    return per.join(lab, "symbol", "left")


def apply_scaler(design: DataFrame, scaler: DataFrame, scale_label: bool = False) -> DataFrame:
    """Scale each features element (and optionally the label) with the symbol's fitted values."""
    df = design.join(_arrays(scaler), "symbol")
    scaled = F.zip_with(F.zip_with("features", "_centers", lambda x, c: x - c), "_scales",
                        lambda d, s: d / s)
    df = df.withColumn("features", scaled)
    if scale_label:
        df = df.withColumn("label", (C("label") - C("label_center")) / C("label_scale"))
    return df.drop("_centers", "_scales")


def standard_scaled(design: DataFrame) -> DataFrame:
    """Each symbol's predictors less their mean over its train rows, in units of their population deviation there.

    A symbol's rows are fitted and scaled in one task; symbols without train rows have none.
    """
    def scale(_, table):
        x, train = matrix(table["features"]), table["split"].to_numpy() == "train"
        if not train.any():
            return {"ts": [], "split": [], "features": [], "label": []}
        shifted = x - x[train][0]  # so that equal values have no deviation at all
        spread = shifted[train].std(0)
        scaled = (shifted - shifted[train].mean(0)) / np.where(spread > 0, spread, 1.0)
        return {"ts": table["ts"], "split": table["split"], "features": arrays(scaled), "label": table["label"]}

    return _scaled_by_symbol(design, "", scale)


def robust_scaled(design: DataFrame, fit_on: str = "all") -> DataFrame:
    """Each symbol's predictors and label less their median, in units of their interquartile range.

    A symbol's rows are fitted, all or with ``fit_on`` 'train' those, and scaled in one task.
    """
    def scale(_, table):
        values = np.column_stack([matrix(table["features"]), table["label"].to_numpy()])
        fitted = values if fit_on == "all" else values[table["split"].to_numpy() == "train"]
        if not len(fitted):
            return {"ts": [], "split": [], "features": [], "label": [], "label_center": [], "label_scale": []}
        low, middle, high = _quartiles(fitted)
        spread = np.where(high > low, high - low, 1.0)
        scaled = (values - middle) / spread
        return {"ts": table["ts"], "split": table["split"], "features": arrays(scaled[:, :-1]), "label": scaled[:, -1],
                "label_center": middle[-1], "label_scale": spread[-1]}

    return _scaled_by_symbol(design, ", label_center double, label_scale double", scale)


def _quartiles(values: np.ndarray) -> list[np.ndarray]:
    """Interpolated quartiles of each column, equal to the last bit to those of Spark's ``percentile``."""
    values, found = np.sort(values, axis=0), []
    for at in (len(values) - 1) * np.array(QUARTILES):
        low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
        found.append(np.where(low == high, low, (np.ceil(at) - at) * low + (at - np.floor(at)) * high))
    return found


def _scaled_by_symbol(design: DataFrame, more: str, scale) -> DataFrame:
    rows = design.select("symbol", "ts", "split", "features", C("label").cast("double").alias("label"))
    return apply_by_key(rows, ["symbol"], f"ts date, split string, features array<double>, label double{more}", scale)


def minmax_scaled(bars: DataFrame, fit_on: str = "all", test_size: float = 0.2) -> DataFrame:
    """Each symbol's closes mapped to 0-1 by the least and greatest close of the fitted rows."""
    df = splits.with_split(bars.select("symbol", "ts", "close"), test_size)
    fit = C("close") if fit_on == "all" else F.when(C("split") == "train", C("close"))
    w = W.whole()
    df = df.withColumns({"lo": F.min(fit).over(w), "hi": F.max(fit).over(w)})
    scaled = F.when(C("hi") == C("lo"), F.lit(0.0)).otherwise((C("close") - C("lo")) / (C("hi") - C("lo")))
    return df.select("symbol", "ts", "close", scaled.alias("scaled"), "lo", "hi")


def write_scaler(scaler: DataFrame, path: str) -> None:
    """Persist a fitted scaler table (symbol, pos, feature, center, scale) as Parquet."""
    scaler.select("symbol", "pos", "feature", "center", "scale").write.mode("overwrite").parquet(path)
