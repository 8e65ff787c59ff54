"""Linear models against closed forms and the conditions of their optimum on made-up data."""

import numpy as np
import pytest

from barsmith.operators.models import linear


def make(n=200, p=4, seed=0):
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, p))
    return x, 3.0 + x @ np.arange(1, p + 1) + r.normal(scale=0.5, size=n)


def test_least_squares_of_collinear_columns_has_the_least_norm():
    x, y = make()
    x = np.column_stack([x, x[:, 0] + x[:, 1]])
    b, w = linear.fit_rows(x, y, "ols")
    ref = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    assert w == pytest.approx(ref, abs=1e-6) and b == pytest.approx(y.mean() - x.mean(0) @ ref, abs=1e-6)


@pytest.mark.parametrize("standardise", [False, True])
def test_ridge_matches_its_closed_form_from_added_sums(standardise):
    x, y = make(seed=1)
    x[:, 2] = x[:, 2] * 50 + 7
    sums = linear.row_sums(x[:80], y[:80]) + linear.row_sums(x[80:], y[80:])
    b, w = linear.fit_sums(sums, 4, "ridge", 2.5, standardise=standardise)
    spread = x.std(0) if standardise else np.ones(4)
    xc = (x - x.mean(0)) / spread
    ref = np.linalg.solve(xc.T @ xc + 2.5 * np.eye(4), xc.T @ (y - y.mean())) / spread
    assert w == pytest.approx(ref, abs=1e-8) and b == pytest.approx(y.mean() - x.mean(0) @ ref)


def test_a_constant_predictor_gets_no_weight():
    x, y = make(seed=2)
    x[:, 1] = 4.2
    for method in ("ridge", "lasso", "elastic_net"):
        assert linear.fit_sums(linear.row_sums(x, y), 4, method, 0.1, standardise=True)[1][1] == 0


@pytest.mark.parametrize("ratio", [1.0, 0.5])
@pytest.mark.parametrize("alpha", [0.001, 0.1, 1.0, 10.0])
def test_lasso_and_elastic_net_meet_the_conditions_of_their_optimum(ratio, alpha):
    for seed in range(5):
        r = np.random.default_rng(seed)
        x = r.normal(size=(300, 3)).cumsum(0) @ r.normal(size=(3, 12)) + 0.05 * r.normal(size=(300, 12))  # nearly collinear
        x = (x - x.mean(0)) / x.std(0)
        y = x[:, 0] - 2 * x[:, 5] + r.normal(size=300)
        b, w = linear.fit_rows(x, y, "elastic_net", alpha, ratio)
        slope = x.T @ (y - b - x @ w) / 300 - alpha * (1 - ratio) * w
        assert (np.abs(slope) <= alpha * ratio + 1e-6).all()
        assert slope[w != 0] == pytest.approx(alpha * ratio * np.sign(w[w != 0]), abs=1e-6)
