"""Every query with a DuckDB statement matches it on the small sample and the odd tables."""

import pytest

from tests.compare import compare_frames, duck
from tests.oracle_cases import CASES

ODD_CASES = {"ingest_landed_bars", "ingest_rejects", "ingest_daily_payloads", "payload_status",
             "merge_bar_sources", "validate_runs", "validate_series", "basic_feature_table",
             "missing_counts", "oscillator_indicators", "trend_indicators", "bar_versions", "backfill_plan"}


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, sf_small, name, job, sql, keys):
    got = job(spark, sf_small).toPandas()
    want = duck(sf_small).execute(sql).df()
    assert compare_frames(got, want, keys) == []


@pytest.mark.parametrize("name,job,sql,keys", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[c[0] for c in CASES if c[0] in ODD_CASES])
def test_matches_statement_on_odd_rows(spark, odd_dir, name, job, sql, keys):
    got = job(spark, odd_dir).toPandas()
    want = duck(odd_dir).execute(sql).df()
    assert compare_frames(got, want, keys) == []
