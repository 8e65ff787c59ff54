"""Ingest of landed vendor rows into one clean daily bar table.

A vendor fetch returns a symbol's history up to the fetch day, so the same
``(symbol, ts)`` lands many times. The bar table keeps, per key, the valid row of
the latest fetch. The winner is the maximum of one total order
``(fetched_at, fetch_id, open, high, low, close, volume)``, so the reduction is a
plain ``max`` aggregate: it is partially aggregated before the shuffle (a hot
symbol is collapsed map-side), it does not depend on row order or batching, and
merging a rerun into an existing table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.scalars import OVERFLOW_LIMIT, canonical_symbol

VALUES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "ts"] + VALUES

#: Landed rows behind the bars of one task: at most, and at least while there are cores to spare.
MOST_ROWS, LEAST_ROWS = 250_000, 20_000

# Quarantine reasons in the order the rules are checked.
REJECT_RULES = [
    "missing_ts",
    "missing_value",
    "nan_value",
    "non_positive_price",
    "overflow",
    "negative_volume",
    "high_below_low",
]


def reject_reason(ts: str = "ts") -> Column:
    """Name of the first validity rule a bar breaks, or NULL for a valid bar."""
    c = {v: F.col(v) for v in VALUES}
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for v in VALUES:
        any_null = any_null | c[v].isNull()
        any_nan = any_nan | F.isnan(c[v])
    non_pos = F.lit(False)
    overflow = F.lit(False)
    for v in PRICES:
        non_pos = non_pos | (c[v] <= 0)
        overflow = overflow | (c[v] >= F.lit(OVERFLOW_LIMIT))
    return (
        F.when(F.col(ts).isNull(), F.lit("missing_ts"))
        .when(any_null, F.lit("missing_value"))
        .when(any_nan, F.lit("nan_value"))
        .when(non_pos, F.lit("non_positive_price"))
        .when(overflow, F.lit("overflow"))
        .when(c["volume"] < 0, F.lit("negative_volume"))
        .when(c["low"] > c["high"], F.lit("high_below_low"))
    )


def canonicalize(landed: DataFrame) -> DataFrame:
    return landed.withColumn("symbol", canonical_symbol("symbol"))


def valid_landed_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that pass every validity rule, with canonical symbols."""
    return canonicalize(landed).where(reject_reason().isNull())


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, ties broken by ``values``.

    Expressed as ``max(struct(order..., values...))`` so Spark aggregates partially
    on the map side before shuffling on the key.
    """
    packed = F.struct(*[F.col(c) for c in order + values]).alias("_w")
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])


def ingest_landed_bars(landed: DataFrame) -> DataFrame:
    """Clean bar table: per (symbol, ts) the valid row of the latest fetch.

    Columns: symbol, ts, open, high, low, close, volume, fetch_id, fetched_at.
    """
    valid = valid_landed_rows(landed).select("symbol", "ts", *VALUES, "fetch_id", "fetched_at")
    best = latest_per_key(valid, ["symbol", "ts"], ["fetched_at", "fetch_id"], VALUES)
    return best.select(*BAR_COLUMNS, "fetch_id", "fetched_at")


def bars_from_landed(landed: DataFrame) -> DataFrame:
    """The bar table reduced to the columns the analytics read."""
    return ingest_landed_bars(landed).select(*BAR_COLUMNS)


def bars_by_symbol(landed: DataFrame) -> DataFrame:
    """The bar table dealt by symbol into tasks of like size, however many rows have landed.

    Indicators make rows many times wider than bars. Partitions merged or sized by the bytes of the
    bars would therefore outgrow a task's memory, so their number follows the row count.
    """
    rows, cores = landed.count(), landed.sparkSession.sparkContext.defaultParallelism
    tasks = max(2, -(-rows // MOST_ROWS), min(cores, rows // LEAST_ROWS))
    return bars_from_landed(landed).repartition(tasks, "symbol")


def ingest_rejects(landed: DataFrame) -> DataFrame:
    """Quarantine: each distinct invalid landed row with its first broken rule and copy count."""
    cols = ["fetch_id", "symbol", "ts", *VALUES, "fetched_at", "landed_at"]
    flagged = canonicalize(landed).withColumn("reason", reject_reason())
    bad = flagged.where(F.col("reason").isNotNull())
    return (bad.groupBy(*cols, "reason")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(*cols, "reason", "copies"))


def merge_into(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` bars into ``existing`` bars (same columns): the later fetch wins.

    Because the winner is a maximum, merging is commutative and idempotent: replaying a
    batch or resuming after a stop yields the same table.
    """
    both = existing.unionByName(incoming)
    best = latest_per_key(both, ["symbol", "ts"], ["fetched_at", "fetch_id"], VALUES)
    return best.select(*BAR_COLUMNS, "fetch_id", "fetched_at")
