"""Trees, forests and neighbours on made-up rows and their laws on the small sample."""

import numpy as np
import pytest

from barsmith.operators.models import neighbours, trees
from barsmith.plans import jobs


def test_a_tree_finds_planted_steps_and_predicts_leaf_means():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3))
    y = np.where(x[:, 1] > np.median(x[:480, 1]), 10.0, 0.0) + np.where(x[:, 2] > np.median(x[:480, 2]), 3.0, 0.0)
    train = np.arange(600) < 480
    found, gains = trees.forest(x, y, train, 1, 2, False)
    assert np.abs(found - y).mean() < 0.1
    assert gains.argmax() == 1 and gains[0] < 0.01 * gains.sum()
    for value in np.unique(found):
        assert value == pytest.approx(y[train & (found == value)].mean())
    assert len(np.unique(found)) <= 4


def test_constant_labels_and_missing_predictors_give_the_mean():
    train = np.ones(20, bool)
    for x, y in ((np.random.default_rng(0).normal(size=(20, 2)), np.full(20, 7.0)), (np.zeros((20, 0)), np.arange(20.0))):
        found, gains = trees.forest(x, y, train, 1, 5, False)
        assert found == pytest.approx(np.full(20, y.mean())) and gains.sum() == 0


def test_neighbours_match_a_full_sort_with_ties_to_earlier_rows():
    rng = np.random.default_rng(2)
    known, x, labels = rng.integers(0, 4, (300, 2)).astype(float), rng.integers(0, 4, (700, 2)).astype(float), rng.normal(size=300)
    expected = [labels[np.argsort(((known - row) ** 2).sum(1), kind="stable")[:5]].mean() for row in x]
    assert neighbours.nearest_mean(x, known, labels, 5) == pytest.approx(expected)
    assert neighbours.nearest_mean(x[:2], known[:3], labels[:3], 5) == pytest.approx([labels[:3].mean()] * 2)


@pytest.mark.parametrize("name", ["tree_regression", "forest_regression"])
def test_regressions_beat_the_mean_and_stay_in_range(spark, sf_small, name):
    rows = getattr(jobs, name)(spark, sf_small).toPandas()
    for _, part in rows.groupby("symbol"):
        train = part[part.split == "train"]
        assert ((train.label - train.prediction) ** 2).mean() <= train.label.var(ddof=0) + 1e-12
        assert part.prediction.between(train.label.min() - 1e-9, train.label.max() + 1e-9).all()


@pytest.mark.parametrize("name", ["tree_classifier", "forest_classifier"])
def test_classifiers_reach_the_majority(spark, sf_small, name):
    rows = getattr(jobs, name)(spark, sf_small).toPandas()
    assert set(rows.prediction) <= {0, 1}
    for _, part in rows[rows.split == "train"].groupby("symbol"):
        assert (part.label == part.prediction).mean() >= max(part.label.mean(), 1 - part.label.mean())


def test_importances_are_ranked_shares(spark, sf_small):
    rows = jobs.feature_importance(spark, sf_small).toPandas()
    assert (rows.is_best == (rows["rank"] == 1)).all()
    for _, part in rows.sort_values("rank").groupby("symbol"):
        assert part.importance.is_monotonic_decreasing and 0 < part.importance.sum() <= 1 + 1e-9
        assert list(part["rank"]) == list(range(1, len(part) + 1)) and len(part) <= 15


def test_every_split_is_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    bins, y, weight = rng.integers(0, 6, (40, 3)), rng.normal(size=40), rng.integers(0, 3, 40).astype(float)

    def error(rows):
        return (weight[rows] * (y[rows] - np.average(y[rows], weights=weight[rows])) ** 2).sum()

    cuts = [bins[:, j] > c for j in range(3) for c in range(5)]
    least = min(error(right) + error(~right) for right in cuts if weight[right].any() and weight[~right].any())
    value, gains = trees.grow(bins, y, weight, 1, 3, rng)
    assert np.isclose((weight * (y - value) ** 2).sum(), least)
    assert np.isclose(gains.sum(), error(np.full(40, True)) - least)


def test_deep_trees_split_every_node_where_its_error_falls_most():
    rng = np.random.default_rng(4)
    bins, y, weight = rng.integers(0, 20, (90, 4)), rng.normal(size=90), rng.integers(0, 3, 90).astype(float)

    def error(rows):
        return (weight[rows] * (y[rows] - np.average(y[rows], weights=weight[rows])) ** 2).sum()

    def leaves(rows, depth):
        cuts = [(rows & (bins[:, j] > c), rows & (bins[:, j] <= c)) for j in range(4) for c in range(19)]
        cuts = [sides for sides in cuts if all(weight[side].any() for side in sides)]
        if not depth or not cuts:
            return [rows]
        return [leaf for side in min(cuts, key=lambda sides: sum(map(error, sides))) for leaf in leaves(side, depth - 1)]

    expected = np.zeros(90)
    for leaf in leaves(np.full(90, True), 3):
        expected[leaf] = np.average(y[leaf], weights=weight[leaf])
    assert trees.grow(bins, y, weight, 3, 4, rng)[0] == pytest.approx(expected)
