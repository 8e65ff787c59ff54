"""Every model that a request can name, fitted and applied to the rows of one key at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.models import bayes, boosting, linear, logistic, support_vectors, trees
from barsmith.operators.models.grouped import per_key
from barsmith.operators.models.neighbours import nearest_mean

#: Settings of a model and their values where a request leaves them open.
DEFAULTS = {"alpha": 1.0, "l1_ratio": 0.5, "n_estimators": 100, "max_depth": 10, "learning_rate": 0.1, "n_neighbors": 5}
PREDICTIONS = "model string, ts date, split string, label double, prediction double"


def _linear(method: str):
    def model(x, y, train, s):
        intercept, weights = linear.fit_rows(x[train], y[train], method, s["alpha"], s["l1_ratio"])
        return intercept + x @ weights
    return model


def _forest(root_subset: bool, single: bool = False):
    def model(x, y, train, s):
        return trees.forest(x, y, train, 1 if single else int(s["n_estimators"]), int(s["max_depth"]), root_subset)[0]
    return model


def _neighbours(x, y, train, s):
    return nearest_mean(x, x[train], y[train], int(s["n_neighbors"]))


#: Functions (x, y, train, settings) that predict the label of every row.
REGRESSORS = {
    "Linear Regression": _linear("ols"),
    "Ridge Regression": _linear("ridge"),
    "Lasso Regression": _linear("lasso"),
    "ElasticNet": _linear("elastic_net"),
    "Decision Tree": _forest(False, single=True),
    "Random Forest": _forest(False),
    "XGBoost": lambda x, y, train, s: boosting.after(int(s["n_estimators"]), boosting.boost(x, y, train, s["learning_rate"])),
    "SVR": lambda x, y, train, s: support_vectors.regress(x, y, train),
    "KNN": _neighbours,
}
#: Functions (x, y, train, settings) whose value for a row exceeds 0 where its class is 1.
CLASSIFIERS = {
    "Logistic Regression": lambda x, y, train, s: logistic.decide(x, y, train),
    "Decision Tree": lambda *a: _forest(False, single=True)(*a) - 0.5,
    "Random Forest": lambda *a: _forest(True)(*a) - 0.5,
    "XGBoost": lambda x, y, train, s: boosting.after(int(s["n_estimators"]), boosting.boost_odds(x, y, train, s["learning_rate"])),
    "SVM": lambda x, y, train, s: support_vectors.decide(x, y, train),
    "KNN": lambda *a: _neighbours(*a) - 0.5,
    "Gaussian Naive Bayes": lambda x, y, train, s: bayes.decide(x, y, train),
}


def predict_named(rows: DataFrame, keys: Sequence[str] = ("symbol",), standardise: bool = False) -> DataFrame:
    """Fit the models that each key names on its train rows and predict all its rows.

    ``rows`` has ts, split, features and label, and equal within a key: ``task`` ('Regression' or
    'Classification'), ``models`` (array of names) and the settings in ``DEFAULTS``, null where left
    open. Returns one row per key, model and row; classes are 0 and 1. A model whose equations
    can't be solved for a key has null predictions there and doesn't affect other keys.
    """
    def fit(x, y, train, part):
        known = REGRESSORS if part["task"][0] == "Regression" else CLASSIFIERS
        given = {name: part[name][0] for name in DEFAULTS}
        settings = {name: DEFAULTS[name] if pd.isna(value) else value for name, value in given.items()}
        found = []
        for name in part["models"][0]:
            try:
                value = known[name](x, y, train, settings)
            except np.linalg.LinAlgError:
                value = np.full(len(y), np.nan)
            if known is CLASSIFIERS:
                value = np.where(np.isnan(value), np.nan, value > 0)
            found.append(pd.DataFrame({"model": name, "ts": part["ts"], "split": part["split"], "label": y,
                                       "prediction": value}))
        return pd.concat(found, ignore_index=True)

    predicted = per_key(rows, keys, PREDICTIONS, ["task", "models", *DEFAULTS], fit, standardise)
    return predicted.withColumn("prediction", F.nanvl("prediction", F.lit(None).cast("double")))


def predict_probability(rows: DataFrame, decide: Callable[..., np.ndarray]) -> DataFrame:
    """Each symbol's rows with the probability of class 1; ``decide`` (x, y, train) gives its log-odds."""
    def fit(x, y, train, part):
        odds = decide(x, y, train)
        return pd.DataFrame({"ts": part["ts"], "split": part["split"], "label": y.astype(int),
                             "probability": 1 / (1 + np.exp(-np.clip(odds, -700, 700))), "prediction": (odds > 0).astype(int)})

    return per_key(rows, ("symbol",), "ts date, split string, label int, probability double, prediction int", [], fit,
                   standardise=True)


def with_models(rows: DataFrame, task: str, models: Sequence[str], **settings: float) -> DataFrame:
    """``rows`` with the columns that :func:`predict_named` reads, the same for all keys."""
    return rows.withColumns({
        "task": F.lit(task), "models": F.array(*[F.lit(m) for m in models]),
        **{name: F.lit(settings.get(name)).cast("double") for name in DEFAULTS}})
