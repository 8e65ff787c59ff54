"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("landed_bars", "payloads", "symbols", "runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(_plain(v)))
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(s)
    return out


def _plain(v):
    out = []
    for x in v:
        if isinstance(x, (list, np.ndarray)):
            out.append(tuple(_plain(x)))
        else:
            out.append(x.item() if hasattr(x, "item") else x)
    return out


def _close(a, b, rtol: float, atol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, int, np.floating, np.integer)) and isinstance(b, (float, int, np.floating, np.integer)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if hasattr(a, "date") and hasattr(b, "date"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str],
                   rtol: float = 1e-7, atol: float = 1e-7, columns: list[str] | None = None) -> list[str]:
    """Return a list of mismatch descriptions (empty when the frames agree)."""
    a = _normalise(spark_pdf)
    b = _normalise(duck_pdf)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    cols = columns or [c for c in a.columns if c not in keys]
    missing = [c for c in cols if c not in b.columns]
    if missing:
        return problems + [f"columns missing in duckdb: {missing}"]
    if keys:
        a = a.sort_values(keys).reset_index(drop=True)
        b = b.sort_values(keys).reset_index(drop=True)
        ka = a[keys].astype(str).agg("|".join, axis=1)
        kb = b[keys].astype(str).agg("|".join, axis=1)
        if not ka.equals(kb):
            only_a = set(ka) - set(kb)
            only_b = set(kb) - set(ka)
            problems.append(f"keys differ: {len(only_a)} only in spark (e.g. {sorted(only_a)[:3]}), "
                            f"{len(only_b)} only in duckdb (e.g. {sorted(only_b)[:3]})")
            return problems
    for c in cols:
        bad = [i for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())) if not _close(x, y, rtol, atol)]
        if bad:
            i = bad[0]
            key = {k: a[k].iloc[i] for k in keys}
            problems.append(f"{c}: {len(bad)} rows differ, first at {key}: spark {a[c].iloc[i]!r} vs duckdb {b[c].iloc[i]!r}")
    return problems
