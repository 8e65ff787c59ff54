"""Contiguous shards of nearly equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored


def balanced_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents, in id order, into ``n_shards`` contiguous shards of nearly equal bytes.

    Rows are range-partitioned by id. Each partition's byte total and row count make a table of
    one row per partition, whose prefix sums give every partition its global start; a running sum
    inside the partition gives every row its global byte position, and the shard is cut where
    that position (the row's middle) passes a multiple of total / ``n_shards``. Shards so differ
    by at most one document's size. No text is shuffled.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus one separator; a null text
    has no bytes), ``text_crc32``, ``shard`` and ``slot``, the gapless position within the shard.
    Null ids come first; rows that repeat an id are ordered by size and checksum. With fewer rows
    than shards some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    # The partition number is stored with the rows, so that a recomputed task can't change it.
    rows = stored(sized.repartitionByRange("doc", "size", "text_crc32")
                  .withColumn("part", F.spark_partition_id()), "sized")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_start"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row_start"),
        F.sum("bytes").over(everything).alias("total"))

    inside = Window.partitionBy("part").orderBy("doc", "size", "text_crc32")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns({"upto": F.sum("size").over(upto), "nth": F.row_number().over(inside)}).join(
        starts, "part")
    middle = F.col("byte_start") + F.col("upto") - F.col("size") / 2
    placed = placed.select(
        "doc", "size", "text_crc32", "part", (F.col("row_start") + F.col("nth") - 1).alias("row"),
        F.least(F.floor(middle * n_shards / F.col("total")), F.lit(n_shards - 1)).cast("int").alias("shard"))
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
