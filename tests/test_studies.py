"""Samples, window forecasts, studies and the serving of requests, mostly on made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barsmith.plans import jobs
from tests.helpers import day


def design(spark, n=140, seed=1, symbols=("A", "B")):
    """Made-up samples for the next close; the last row has no label yet."""
    rows, r = [], np.random.default_rng(seed)
    for symbol in symbols:
        x = r.normal(size=(n, 3)).cumsum(0) * [1, 30, 0] + [0, 500, 9]
        y = x @ [2, 0.1, 0] + r.normal(size=n) + 40
        rows += [(symbol, day(i), "latest" if i == n - 1 else "train" if i < 0.8 * (n - 1) - 1 else "test", x[i].tolist(),
                  float(y[i]), None if i == n - 1 else [float(y[i])]) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, ts date, split string, features array<double>, label double, "
                                       "targets array<double>")


def ridge(x, y, alpha=1.0):
    spread = np.where(x.std(0) > 1e-9, x.std(0), np.inf)
    z = (x - x.mean(0)) / spread
    w = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean())) / spread
    return lambda v: y.mean() + (v - x.mean(0)) @ w


def arrays(table, symbol):
    part = table.where(F.col("symbol") == symbol).orderBy("ts").toPandas()
    return np.stack(part.features), part.label.to_numpy(), part


def test_chosen_predictors_are_the_top_correlated_ones(spark, sf_small):
    rows = jobs.design_matrix(spark, sf_small).groupBy("symbol").agg(F.first("feature_names").alias("names")).toPandas()
    ranked = jobs.top_correlated_features(spark, sf_small).where("feature <> 'close'").toPandas().sort_values("rank")
    want = ranked.groupby("symbol").feature.apply(list)
    assert len(rows) and all(list(r.names) == want[r.symbol] for r in rows.itertuples())


def landed(spark):
    """Made-up landings: 150 bars known at first, then 60 more with a restated past."""
    closes = 50 + np.random.default_rng(3).normal(size=210).cumsum() * 0.5
    rows = []
    for fetch, (n, at, shift) in enumerate([(150, dt.datetime(2024, 6, 1), 0.0), (210, dt.datetime(2024, 9, 1), 1.0)]):
        rows += [(fetch, " aaa ", day(i), *[float(closes[i] + shift)] * 4, 100.0 + i % 7, at, at) for i in range(n)]
    return spark.createDataFrame(rows, "fetch_id long, symbol string, ts date, open double, high double, low double, "
                                       "close double, volume double, fetched_at timestamp, landed_at timestamp")
