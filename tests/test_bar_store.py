"""The stored bar table against one reduction of all landed rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barsmith.sources import bar_store, landed
from barsmith.sources.tables import read_table


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return read_table(spark, odd_dir, "landed_bars")


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """A table that took in later fetches first, and some rows twice."""
    path = str(tmp_path_factory.mktemp("bars"))
    for part in (1, 0, 1):
        bar_store.store_landed(rows.where(F.pmod(F.coalesce("fetch_id", F.lit(0)), F.lit(2)) == part), path)
    return path


def test_loads_in_any_order_give_the_bars_of_all_rows(spark, rows, folder):
    assert same(landed.ingest_landed_bars(rows), bar_store.read_bars(spark, folder))
    assert same(landed.ingest_rejects(rows).drop("copies"), spark.read.parquet(f"{folder}/rejects"))


def test_a_repeated_load_adds_nothing(spark, rows, folder):
    before = [spark.read.parquet(f"{folder}/{t}").count() for t in ("bars", "rejects")]
    bar_store.store_landed(rows, folder)
    assert before == [spark.read.parquet(f"{folder}/{t}").count() for t in ("bars", "rejects")]


def test_reads_skip_other_symbols_and_years(spark, rows, folder):
    bars = landed.ingest_landed_bars(rows)
    symbol, last = bars.groupBy("symbol").agg(F.max("ts")).orderBy("symbol").first()
    since = date(last.year, 1, 1)
    some = bar_store.read_bars(spark, folder, symbols=[f" {symbol.lower()} "], since=since, until=last)
    assert some.count() > 0 and same(bars.where((F.col("symbol") == symbol) & (F.col("ts") >= F.lit(since))), some)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(symbol,{symbol})" in plan and "year#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_compaction_keeps_the_bars_even_after_a_stop(spark, rows, folder):
    bars = landed.ingest_landed_bars(rows)
    bar_store._append(bars.where("volume % 2 = 0"), folder, 1)  # as a stopped compaction leaves it
    assert same(bars, bar_store.read_bars(spark, folder))
    bar_store.compact(spark, folder)
    bar_store.compact(spark, folder)
    assert same(bars, bar_store.read_bars(spark, folder))
    assert spark.read.parquet(f"{folder}/bars").where("generation = 2").count() == bars.count()
