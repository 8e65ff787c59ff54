"""The streamed bar table equals the batch ingest, with out-of-order and replayed files."""

import os
import tempfile

from barsmith.sources import landed
from barsmith.sources.tables import read_table
from barsmith.streaming import landed_stream


def test_stream_in_arrival_order_equals_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "in")
    rows = read_table(spark, sf_small, "landed_bars")
    # Land the rows as several files in landed_at order, so older fetches may arrive later.
    ordered = rows.orderBy("landed_at").repartitionByRange(4, "landed_at")
    ordered.write.parquet(os.path.join(landing, "landed_bars.parquet"))
    out = os.path.join(work, "out")
    q = landed_stream.start_bar_stream(spark, landing, out, max_files_per_trigger=1)
    q.awaitTermination()
    streamed = landed_stream.bar_table(spark, out)
    batch = landed.ingest_landed_bars(rows)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A replay of every batch (as after a lost commit) changes nothing.
    for i, f in enumerate(sorted(os.listdir(os.path.join(landing, "landed_bars.parquet")))):
        if f.endswith(".parquet"):
            spark.read.parquet(os.path.join(landing, "landed_bars.parquet", f)).transform(
                lambda b: landed.ingest_landed_bars(landed.valid_landed_rows(b).unionByName(
                    landed.valid_landed_rows(b).limit(0)))).withColumn("batch_id", b_id(i)).write.mode(
                "append").parquet(os.path.join(out, "changes"))
    again = landed_stream.bar_table(spark, out)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def b_id(i):
    from pyspark.sql import functions as F
    return F.lit(1000 + i).cast("long")
