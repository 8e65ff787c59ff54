"""Boosting, early stopping, kernel machines and the named models on made-up rows and the small sample."""

import numpy as np
import pytest

from barsmith.operators.models import bayes, boosting, logistic, named, support_vectors
from barsmith.plans import jobs


def wave(n=500, seed=1, p=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    return x, 50 + 5 * np.sin(2 * x[:, 0]) + (x[:, 1] > 0) * 3 + rng.normal(size=n) * 0.3, np.arange(n) < 0.8 * n


def test_boosting_learns_and_its_train_error_never_rises():
    x, y, train = wave()
    steps = boosting.boost(x, y, train)
    errors = [((y - next(steps))[train] ** 2).mean() for _ in range(60)]
    assert errors[0] <= y[train].var() and all(b <= a + 1e-12 for a, b in zip(errors, errors[1:]))
    assert ((y - boosting.after(60, boosting.boost(x, y, train)))[~train] ** 2).mean() < 0.2 * y[~train].var()


@pytest.mark.parametrize("noise", [0.0, 1.0, 9.0])
def test_boosted_log_loss_never_rises(noise):
    x, y, train = wave(seed=2)
    one = (y + np.random.default_rng(0).normal(size=len(y)) * noise > 51).astype(float)
    steps = boosting.boost_odds(x, one, train, rate=0.3)
    losses = [np.logaddexp(0, np.where(one > 0.5, -1, 1) * next(steps))[train].sum() for _ in range(60)]
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))
    odds = boosting.after(100, boosting.boost_odds(x, one, train))
    assert ((odds > 0) == one)[train].mean() >= max(one[train].mean(), 1 - one[train].mean())


def test_leaves_split_where_squared_error_falls_most():
    x, y, train = wave(200, 3, 2)
    bins = boosting.binned(x, train)
    leaf = boosting.grow_leaves(bins, np.where(train, y - y[train].mean(), 0), train.astype(float), 1, 0.0)
    found = sum(((y[train & (leaf == v)] - y[train & (leaf == v)].mean()) ** 2).sum() for v in np.unique(leaf))
    best = min(sum(((part - part.mean()) ** 2).sum() for part in (y[train & side], y[train & ~side]) if len(part))
               for j in range(2) for side in (bins[:, j] <= cut for cut in range(64)))
    assert found == pytest.approx(best)


def brute_hinge(k, z, a, b, penalty):
    return 0.5 * a @ k @ a + penalty * np.maximum(0, 1 - z * (k @ a + b)).sum()


def test_the_classifier_meets_the_conditions_of_its_optimum():
    x, y, _ = wave(150, 4)
    z = np.where(y > 51, 1.0, -1.0)
    gamma = support_vectors.kernel_width(x)
    a, b = support_vectors.solve(x, z, np.minimum(0, z), np.maximum(0, z), 0.0, gamma, 1e-6)
    k = support_vectors.kernel(x, x, gamma)
    margin, size = z * (k @ a + b), np.abs(a)
    assert a.sum() == pytest.approx(0, abs=1e-9) and (a * z >= 0).all() and size.max() <= 1
    assert (margin[size < 1e-9] >= 1 - 1e-4).all() and (margin[size > 1 - 1e-9] <= 1 + 1e-4).all()
    assert margin[(size > 1e-9) & (size < 1 - 1e-9)] == pytest.approx(1, abs=1e-4)
    dual = size.sum() - 0.5 * a @ k @ a  # no primal value lies below the dual one, so equality proves the optimum
    assert brute_hinge(k, z, a, b, 1.0) == pytest.approx(dual, rel=1e-4)


def test_the_regression_meets_the_conditions_of_its_optimum():
    x, y, _ = wave(150, 5)
    z = (y - y.mean()) / y.std()
    gamma, one = support_vectors.kernel_width(x), np.ones(len(z))
    a, b = support_vectors.solve(x, z, -one, one, 0.1, gamma, 1e-6)
    k = support_vectors.kernel(x, x, gamma)
    error = z - k @ a - b
    assert a.sum() == pytest.approx(0, abs=1e-9)
    assert (np.abs(error[a == 0]) <= 0.1 + 1e-4).all()
    assert (np.sign(a[a != 0]) * error[a != 0] >= 0.1 - 1e-4).all()
    primal = 0.5 * a @ k @ a + np.maximum(0, np.abs(error) - 0.1).sum()
    assert primal == pytest.approx(z @ a - 0.1 * np.abs(a).sum() - 0.5 * a @ k @ a, rel=1e-4)


def test_one_class_constant_predictors_and_no_predictors():
    train = np.arange(30) < 20
    settings = named.DEFAULTS | {"n_estimators": 5}
    for x in (np.zeros((30, 2)), np.zeros((30, 0)), np.random.default_rng(0).normal(size=(30, 2))):
        for one in (0.0, 1.0):
            for name, model in named.CLASSIFIERS.items():
                assert ((model(x, np.full(30, one), train, settings) > 0) == one).all(), name
        for name, model in named.REGRESSORS.items():
            assert model(x, np.full(30, 7.0), train, settings) == pytest.approx(np.full(30, 7.0)), name


def test_log_odds_of_logistic_and_bayes_match_their_definitions():
    x, y, train = wave(300, 6)
    one = (y > 51).astype(float)
    b, w = logistic.solve(x[train], one[train])
    p = 1 / (1 + np.exp(-(b + x[train] @ w)))
    assert np.abs(w + x[train].T @ (p - one[train])).max() < 1e-5 and abs((p - one[train]).sum()) < 1e-5
    odds, eps = bayes.decide(x, one, train), 1e-9 * x[train].var(0).max()
    score = []
    for c in (0, 1):
        part = x[train & (one == c)]
        spread = part.var(0) + eps
        score.append(np.log(len(part) / train.sum()) - 0.5 * np.log(2 * np.pi * spread).sum()
                     - ((x - part.mean(0)) ** 2 / (2 * spread)).sum(1))
    assert odds == pytest.approx(score[1] - score[0])


@pytest.mark.parametrize("name", ["boosted_regression", "kernel_regression"])
def test_regressions_beat_a_constant(spark, sf_small, name):
    rows = getattr(jobs, name)(spark, sf_small).toPandas()
    assert np.isfinite(rows.prediction).all() and set(rows.split) == {"train", "test"}
    for _, part in rows[rows.split == "train"].groupby("symbol"):
        assert (part.label - part.prediction).abs().mean() <= (part.label - part.label.median()).abs().mean() + 1e-9


@pytest.mark.parametrize("name,slack", [("boosted_classifier", 0.0), ("kernel_classifier", 0.02)])
def test_classifiers_reach_the_majority(spark, sf_small, name, slack):
    rows = getattr(jobs, name)(spark, sf_small).toPandas()
    for _, part in rows[rows.split == "train"].groupby("symbol"):
        assert (part.label == part.prediction).mean() >= max(part.label.mean(), 1 - part.label.mean()) - slack


def test_training_stops_after_the_best_round(spark, sf_small):
    rows = jobs.training_curve(spark, sf_small).toPandas().sort_values("iteration")
    assert len(rows)
    for _, part in rows.groupby("symbol"):
        assert list(part.iteration) == list(range(1, len(part) + 1)) and part.best.sum() == 1
        assert (part.train_loss.diff().dropna() <= 1e-9).all()
        best = int(part.iteration[part.best].iloc[0])
        assert part.validation_loss.min() == part.validation_loss[part.best].iloc[0]
        assert len(part) == min(100, best + 15)
