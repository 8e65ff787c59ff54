"""Plan shape: the feature table shuffles the bars once and stays in the JVM."""

import re

from barsmith.plans import jobs
from barsmith.sources import landed
from barsmith.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_has_one_exchange_after_the_bars(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(jobs.basic_feature_table(spark, sf_small))
        extended = physical(jobs.oscillator_indicators(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange reduces landed rows per (symbol, ts), one partitions bars by symbol.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", extended)) == 2
    assert "Python" not in extended


def test_a_bar_filter_reaches_the_scan(spark, sf_small):
    plan = physical(jobs.load_bars(spark, sf_small).where("ts >= date'2020-01-01'"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts,2020-01-01\)", plan)


def test_selection_and_forecasts_store_no_rows_between_steps(spark, sf_small):
    for job in (jobs.top_correlated_features, jobs.feature_lookback_samples, jobs.window_forecast):
        plan = physical(job(spark, sf_small))
        assert "FileScan" in plan and "ExistingRDD" not in plan


def test_tasks_follow_the_number_of_landed_rows(spark, sf_small, monkeypatch):
    rows = read_table(spark, sf_small, "landed_bars")
    monkeypatch.setattr(landed, "MOST_ROWS", 100)
    bars = landed.bars_by_symbol(rows)
    assert bars.rdd.getNumPartitions() == -(-rows.count() // 100)


def test_classifiers_get_their_labels_without_a_join(spark, sf_small):
    plan = physical(jobs.tree_classifier(spark, sf_small))
    assert "FlatMapGroupsInArrow" in plan and "Join" not in plan
