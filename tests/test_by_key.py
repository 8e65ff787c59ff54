import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from barsmith.operators import scaling
from barsmith.operators.models import neighbours, support_vectors
from tests.helpers import day

DESIGN = "symbol string, ts date, split string, feature_names array<string>, features array<double>, close double, label double"


def _design(spark):
    rows = [("AAA", day(i), "train" if i < 3 else "test", ["x", "same"], [float(v), 0.1], 0.0, float(v))
            for i, v in enumerate([1, 2, 3, 10])]
    return spark.createDataFrame(rows + [("NEW", day(0), "test", ["x", "same"], [1.0, 0.1], 0.0, 1.0)], DESIGN)


def test_rows_are_scaled_in_one_task_per_symbol(spark):
    found = scaling.standard_scaled(_design(spark))
    rows = found.orderBy("ts").collect()
    assert [r["symbol"] for r in rows] == ["AAA"] * 4  # nothing to fit for the other
    assert np.array([r["features"] for r in rows]) == pytest.approx(
        np.array([[-1.224745, 0], [0, 0], [1.224745, 0], [9.797959, 0]]), abs=1e-6)
    for scaled in (found, scaling.robust_scaled(_design(spark))):
        plan = scaled._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan


def test_neighbours_of_long_series_need_little_memory():
    x = np.random.default_rng(3).integers(0, 9, (3000, 4)) + 1e4  # many ties, far from 0
    tracemalloc.start()
    found = neighbours.nearest_mean(x[:300], x, np.arange(3000.0), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    nearest = [np.argsort(((x - row) ** 2).sum(1), kind="stable")[:5].mean() for row in x[:300]]
    assert found == pytest.approx(nearest) and peak < 10e6


def test_kernel_columns_reuse_the_lengths_of_rows(monkeypatch):
    calls, kernel = [], support_vectors.kernel
    monkeypatch.setattr(support_vectors, "kernel", lambda *a: calls.append(1) or kernel(*a))
    x = np.random.default_rng(5).normal(size=(80, 3))
    y = (x[:, 0] > 0).astype(float)
    assert ((support_vectors.decide(x, y, np.ones(80, bool)) > 0) == y).mean() > 0.9 and len(calls) == 1


def test_freed_arrays_are_reused_by_later_steps():
    code = """
import resource, numpy as np
from barsmith.operators.by_key import keep_freed_memory
keep_freed_memory()
faults = []
for _ in range(200):
    [np.ones(40_000) for _ in range(10)]
    faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
print(faults[-1] - faults[20])
"""
    root = Path(__file__).resolve().parent.parent
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 1000
