"""Laws of the fitted models and forecasts on the small sample (no fixed expected output)."""

import json

import numpy as np
import pandas as pd
import pytest

from barsmith.plans import jobs


@pytest.fixture(scope="module")
def small(sf_small):
    return sf_small


def per_symbol(pdf, fn):
    return pdf.groupby("symbol").apply(fn, include_groups=False)


@pytest.mark.parametrize("name", ["linear_regression", "ridge_regression", "lasso_regression", "elastic_net"])
def test_linear_family_beats_the_mean_on_train(spark, small, name):
    p = getattr(jobs, name)(spark, small).toPandas()
    tr = p[p.split == "train"]
    mse = per_symbol(tr, lambda x: ((x.label - x.prediction) ** 2).mean())
    var = per_symbol(tr, lambda x: x.label.var(ddof=0))
    assert (mse <= var * (1 + 1e-9)).all()


def test_logistic_classifier_reaches_the_majority_share(spark, small):
    p = jobs.logistic_classifier(spark, small).toPandas()
    assert ((p.probability > 0.5) == (p.prediction == 1)).all()
    tr = p[p.split == "train"]
    acc = per_symbol(tr, lambda x: (x.label == x.prediction).mean())
    assert (acc >= per_symbol(tr, lambda x: max(x.label.mean(), 1 - x.label.mean())) - 1e-12).all()


def test_gaussian_nb_predicts_binary_with_probabilities(spark, small):
    p = jobs.gaussian_nb(spark, small).toPandas()
    assert set(p.prediction.unique()) <= {0, 1}
    assert ((p.probability >= 0) & (p.probability <= 1)).all()
    assert ((p.probability > 0.5) | (p.prediction == 0)).all()


def test_multi_horizon_models_fit_each_horizon(spark, small):
    p = jobs.multi_horizon_models(spark, small).toPandas()
    tr = p[p.split == "train"]
    g = tr.groupby(["symbol", "horizon"])
    mse = g.apply(lambda x: ((x.label - x.prediction) ** 2).mean(), include_groups=False)
    var = g.apply(lambda x: x.label.var(ddof=0), include_groups=False)
    assert (mse <= var * (1 + 1e-9)).all()


def test_lookback_forecaster_is_no_worse_than_three_times_naive(spark, small):
    p = jobs.lookback_forecaster(spark, small).toPandas()
    assert np.isfinite(p.prediction).all()
    bars = jobs.load_bars(spark, small).toPandas().sort_values(["symbol", "ts"])
    bars["prev"] = bars.groupby("symbol").close.shift(1)
    t = p[p.split == "test"].merge(bars[["symbol", "ts", "prev"]], on=["symbol", "ts"])
    g = t.groupby(["symbol", "horizon"])
    ratio = g.apply(lambda x: np.sqrt(((x.label - x.prediction) ** 2).mean())
                    / max(np.sqrt(((x.label - x.prev) ** 2).mean()), 1e-12), include_groups=False)
    assert (ratio <= 3).all()


def test_window_forecast_dates_follow_the_last_bar(spark, small):
    f = jobs.window_forecast(spark, small).toPandas()
    cal = jobs.forecast_calendar(spark, small).toPandas()
    m = f.merge(cal, on=["symbol", "horizon"])
    assert len(m) == len(f) and (m.forecast_date_x == m.forecast_date_y).all()
    assert np.isfinite(f.predicted).all()


def test_analysis_report_is_json_with_request_settings(spark, small):
    rep = jobs.analysis_report(spark, small).toPandas()
    runs = pd.read_parquet(f"{small}/runs.parquet").drop_duplicates("run_id").set_index("run_id")
    for r in rep.itertuples():
        doc = json.loads(r.report)
        assert doc["stock"] == r.symbol and doc["model"] == r.model
        assert doc["parameters"]["n_features"] == runs.loc[r.run_id, "n_features"]
        assert doc["parameters"]["test_size"] == pytest.approx(runs.loc[r.run_id, "test_size"])
