"""Models that need all rows of one key at a time.

A key is one series, which has at most one row per trading day, so its rows always fit in a task
and the number of keys alone grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.operators.by_key import apply_by_key, matrix


def standardised(x: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Predictors less their mean over the train rows, in units of their deviation there; 0 counts as 1."""
    spread = x[train].std(0)
    return (x - x[train].mean(0)) / np.where(spread > 0, spread, 1.0)


def per_key(rows: DataFrame, keys: Sequence[str], result: str, columns: Sequence[str],
            model: Callable[..., pd.DataFrame], standardise: bool = False) -> DataFrame:
    """``model(x, y, train, part)`` of each key's rows, with the key's columns in front.

    ``x`` holds the predictors of the rows in time order, ``y`` their labels and ``train`` marks
    those to learn from; ``part`` has ts and split beside, and of the ``columns``, which are equal within
    a key, one value each. With ``standardise``, ``x`` is in units
    of the train rows' deviations. Keys without train rows give no rows.
    """
    names = [field.split()[0] for field in result.split(", ")]

    def apply(key, table):
        order = table["ts"].cast(pa.int32()).to_numpy().argsort(kind="stable")
        part = {name: pd.Series(table[name].to_numpy()[order]) for name in ("ts", "split")}
        train = (part["split"] == "train").to_numpy()
        if not train.any():
            return {name: [] for name in names}
        x, y = matrix(table["features"])[order], table["label"].to_numpy()[order].astype(float)
        part |= {name: table[name].slice(0, 1).to_pylist() for name in columns}
        return model(standardised(x, train) if standardise else x, y, train, part)

    needed = dict.fromkeys([*keys, "ts", "split", "features", "label", *columns])
    # Fitting takes long for few bytes; a fixed number of partitions is not merged for being small.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return apply_by_key(rows.select(*needed).repartition(partitions, *keys), keys, result, apply)
