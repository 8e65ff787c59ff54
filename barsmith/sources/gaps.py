"""Which trading days each listed symbol lacks, and the smallest fetch that fills them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.scalars import canonical_symbol

C = F.col
#: Bars that a compact fetch returns.
COMPACT = 100


def backfill_plan(symbols: DataFrame, bars: DataFrame, compact: int = COMPACT) -> DataFrame:
    """Compare each symbol's bars with the trading days of its exchange while it was listed.

    A day on which any symbol of an exchange has a bar is a trading day there. Calendars and a
    symbol's days are arrays, at most one entry per day, so symbols and days are never paired in rows.
    ``fetch`` is 'none', 'compact' if the missing days are among the last ``compact`` expected ones,
    else 'full'. Returns one row per row of ``symbols``; symbols without bars lack all their days.
    """
    listed = symbols.select("symbol", "exchange", "listed_on", "delisted_on", canonical_symbol("symbol").alias("_key"))
    days = bars.groupBy(C("symbol").alias("_key")).agg(F.collect_set("ts").alias("_days"))
    open_days = listed.select("_key", "exchange").distinct().join(
        bars.select(C("symbol").alias("_key"), "ts").distinct(), "_key").groupBy("exchange", "ts").agg(F.lit(1).alias("_"))
    calendar = open_days.groupBy("exchange").agg(F.array_sort(F.collect_list("ts")).alias("_calendar"))

    none = F.array().cast("array<date>")
    held = (F.coalesce(C("listed_on"), F.lit("0001-01-01").cast("date")), C("delisted_on"))
    df = listed.join(calendar, "exchange", "left").join(days, "_key", "left")
    df = df.withColumn("_expected", F.filter(
        F.coalesce("_calendar", none), lambda d: (d >= held[0]) & (held[1].isNull() | (d < held[1]))))
    df = df.withColumn("_missing", F.array_except("_expected", F.coalesce("_days", none)))
    recent = F.element_at("_expected", -F.least(F.size("_expected"), F.lit(compact)))
    first = F.array_min("_missing")
    fetch = (F.when(F.size("_missing") == 0, "none").when(first >= recent, "compact").otherwise("full"))
    return df.select("symbol", "exchange", F.size("_expected").cast("long").alias("expected_days"),
                     F.size("_missing").cast("long").alias("missing_days"), first.alias("first_missing"),
                     F.array_max("_missing").alias("last_missing"), fetch.alias("fetch"))
