"""The latest-close stream keeps its counts over a stop and runs without Python workers."""

import os
import tempfile

from pyspark.sql import functions as F

from barsmith.sources import landed
from barsmith.sources.tables import read_table
from barsmith.streaming import landed_stream


def test_stream_resumes_from_its_checkpoint(spark, sf_small):
    work = tempfile.mkdtemp(prefix="latest-test-")
    table, out = os.path.join(work, "in", "landed_bars.parquet"), os.path.join(work, "out")
    rows = read_table(spark, sf_small, "landed_bars")
    for part in (0, 1):
        rows.where(F.col("fetch_id") % 2 == part).coalesce(1).write.mode("append").parquet(table)
        landed_stream.start_latest_close_stream(spark, os.path.join(work, "in"), out).awaitTermination()
    got = {r.symbol: (r.last_ts, r.close, r.n_bars) for r in landed_stream.latest_close(spark, out).collect()}
    bars = landed.ingest_landed_bars(rows).groupBy("symbol").agg(
        F.max_by(F.struct("ts", "close"), "ts").alias("last"), F.count("*").alias("n"))
    assert got == {r.symbol: (r.last.ts, r.last.close, r.n) for r in bars.collect()}
