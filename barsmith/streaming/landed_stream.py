"""Structured Streaming ingest of ``landed_bars``.

``start_bar_stream`` keeps a bar table current as landed rows arrive. Each micro-batch
quarantines its invalid rows, reduces its valid rows to the best row per
(symbol, ts) and appends those candidates to a *changes* table. The bar table is the
latest candidate per key over all changes: the rule is a maximum over a total order,
so late rows are always applied, an older fetch never replaces a newer one, and a
replayed batch (after a restart from the checkpoint) changes nothing.

``start_latest_close_stream`` is a streaming aggregate: per symbol it keeps the newest row
and the set of days seen, and emits the symbol's latest close as batches arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources import landed
from barsmith.sources.tables import LANDED_BARS, table_path

C = F.col
BAR_TABLE_COLUMNS = landed.BAR_COLUMNS + ["fetch_id", "fetched_at"]


def read_landed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream (new files of the landed table are picked up as they land)."""
    reader = spark.readStream.schema(LANDED_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, "landed_bars")
    if os.path.isdir(path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files named like it.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _ingest_batch(out_dir: str):
    changes = os.path.join(out_dir, "changes")
    rejects = os.path.join(out_dir, "rejects")

    def run(batch: DataFrame, batch_id: int) -> None:
        flagged = landed.canonicalize(batch).withColumn("reason", landed.reject_reason())
        bad = flagged.where(C("reason").isNotNull())
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(rejects)
        valid = flagged.where(C("reason").isNull()).drop("reason")
        best = landed.ingest_landed_bars(valid.unionByName(valid.limit(0)))
        best.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes)

    return run


def start_bar_stream(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Start the bar-table stream writing under ``out_dir`` (changes, rejects, checkpoint)."""
    stream = read_landed_stream(spark, data_dir, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_ingest_batch(out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bar_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current bar table: the latest candidate per (symbol, ts) over all changes."""
    changes = spark.read.parquet(os.path.join(out_dir, "changes")).drop("batch_id")
    return landed.merge_into(changes.limit(0), changes)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects"))


# Latest close per symbol --------------------------------------------------------------------

def start_latest_close_stream(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Start the latest-close stream; each batch appends the updated symbols to ``out_dir``/latest."""
    stream = read_landed_stream(spark, data_dir, max_files_per_trigger)
    valid = landed.canonicalize(stream).where(landed.reject_reason().isNull())
    newest = F.max(F.struct("ts", F.unix_micros("fetched_at").alias("fetched_us"), "fetch_id", *landed.VALUES))
    latest = valid.groupBy("symbol").agg(newest.alias("_n"), F.size(F.collect_set("ts")).cast("long").alias("n_bars")).select(
        "symbol", C("_n.ts").alias("last_ts"), C("_n.close").alias("close"), C("_n.volume").alias("volume"), "n_bars")
    target = os.path.join(out_dir, "latest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(target)

    writer = (latest.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_close(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each symbol's row from the latest batch that updated it."""
    rows = spark.read.parquet(os.path.join(out_dir, "latest"))
    best = rows.groupBy("symbol").agg(F.max_by(F.struct("last_ts", "close", "volume", "n_bars"),
                                               C("batch_id")).alias("_r"))
    return best.select("symbol", "_r.last_ts", "_r.close", "_r.volume", "_r.n_bars")
