"""A bar table that stays on disk and takes in new landed rows load by load.

Loads only append: a load adds the bars that are new, or of a later fetch than the stored one, and its
rejected rows. The stored row of a key that counts is the greatest by fetch, so a load may be repeated,
stopped midway or arrive late without changing the result. ``compact`` rewrites the bars that count as
a new generation, which later reads start from. Files are laid out by year and sorted by symbol, so a
read for some symbols or years skips the others. One process writes at a time; reads need not wait.

Folders: ``bars`` (by ``generation`` and ``year``), ``rejects``, ``generations`` (finished ones).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.scalars import canonical_symbol
from barsmith.sources import landed
from barsmith.sources.landed import BAR_COLUMNS, VALUES, latest_per_key
from barsmith.sources.tables import read_written

BARS = ("symbol string, ts date, open double, high double, low double, close double, volume double, "
        "fetch_id long, fetched_at timestamp, generation int, year int")
KEY = ["symbol", "ts"]


def _generation(spark: SparkSession, folder: str) -> int:
    return read_written(spark, f"{folder}/generations", "generation int").agg(F.max("generation")).first()[0] or 0


def _append(bars: DataFrame, folder: str, generation: int) -> None:
    """Write bars with one file a year and task, sorted by symbol."""
    dated = bars.withColumn("generation", F.lit(generation)).withColumn("year", F.year("ts"))
    dated.repartitionByRange("year", "symbol").sortWithinPartitions("generation", "year", "symbol", "ts").write.mode(
        "append").partitionBy("generation", "year").parquet(f"{folder}/bars")


def read_bars(spark: SparkSession, folder: str, symbols: Iterable[str] | None = None, since: date | None = None,
              until: date | None = None) -> DataFrame:
    """The current bars with ``fetch_id`` and ``fetched_at``; of some symbols or days (both ends included) only, if given."""
    rows = read_written(spark, f"{folder}/bars", BARS).where(F.col("generation") >= _generation(spark, folder))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin([canonical_symbol(F.lit(s)) for s in symbols]))
    if since is not None:
        rows = rows.where((F.col("year") >= since.year) & (F.col("ts") >= F.lit(since)))
    if until is not None:
        rows = rows.where((F.col("year") <= until.year) & (F.col("ts") <= F.lit(until)))
    return latest_per_key(rows, KEY, ["fetched_at", "fetch_id"], VALUES).select(*BAR_COLUMNS, "fetch_id", "fetched_at")


def store_landed(rows: DataFrame, folder: str) -> None:
    """Take landed rows into the bar table at ``folder``: valid ones as bars, the others as rejects with their reason.

    Rejects already stored are not stored again. Nothing is written where nothing is new.
    """
    spark = rows.sparkSession
    new = landed.ingest_landed_bars(rows)
    # Stored rows of the same keys; a bar that does not beat them is no news.
    old = read_bars(spark, folder)
    order = ["fetched_at", "fetch_id", *VALUES]
    stored = old.select(*KEY, F.struct(*order).alias("stored"))
    news = new.join(stored, KEY, "left").where(F.col("stored").isNull() | (F.struct(*order) > F.col("stored")))
    _append(news.select(new.columns), folder, _generation(spark, folder))

    bad = landed.ingest_rejects(rows).drop("copies")
    known = read_written(spark, f"{folder}/rejects", bad.schema)
    bad.exceptAll(known).write.mode("append").parquet(f"{folder}/rejects")


def compact(spark: SparkSession, folder: str) -> None:
    """Rewrite the bars that count as a new generation; earlier ones are no longer read and may be deleted.

    If it is stopped midway, reads stay right, and it can be called again.
    """
    generation = _generation(spark, folder) + 1
    _append(read_bars(spark, folder), folder, generation)
    spark.range(1).select(F.lit(generation).alias("generation")).write.mode("append").parquet(f"{folder}/generations")
