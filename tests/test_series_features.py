"""Features computed with a series' rows in one task equal those of the window expressions."""

import numpy as np
import pytest

from barsmith.operators import design, indicators, samples, series
from barsmith.plans import jobs
from tests.helpers import bars_from_closes, bars_from_rows


def both(bars):
    """Values by the window expressions and by the task of the series."""
    table = samples.model_frame(bars, design.ALL_LAGS).toPandas().sort_values("ts")
    _, v = series.features_of(bars.toPandas().sample(frac=1, random_state=1))
    return table[design.COLUMNS].to_numpy(float), np.hstack([v, series.lag_values(v[:, design.CLOSE], design.ALL_LAGS)])


@pytest.mark.parametrize("n", [1, 9, 60, 600])
def test_values_equal_the_feature_table(spark, n):
    # Made-up prices, with stretches that don't move and days without trade.
    rows = [(50 + i % 7, 60 + i % 11, 40 - i % 5, 50 + (i * i) % 9, (i // 12 % 2) * i) if i % 90 < 60 else (50, 50, 50, 50, 0)
            for i in range(n)]
    expected, found = both(bars_from_rows(spark, rows))
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-9)


def test_a_flat_series_has_no_oscillators(spark):
    expected, found = both(bars_from_closes(spark, [10.0] * 70))
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-9)
    assert np.isnan(found[:, indicators.CANDIDATES.index("rsi")]).all()


def test_only_bars_are_sent_to_the_models(spark, sf_small):
    for job in (jobs.linear_regression, jobs.top_correlated_features, jobs.window_forecast):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan.split("FlatMapGroupsInPandas")[-1]
