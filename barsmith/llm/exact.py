"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: Surviving groups are marked in a table of at most this many buckets, the only thing broadcast.
BUCKETS = 1 << 18


def squeezed(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, prefix_chars: int = 64, id_col: str = "doc_id",
                     text_col: str = "text", digests: bool = False) -> DataFrame:
    """Find documents whose texts are equal up to white space; the smallest id of a group stays.

    Documents are grouped by length; where a length repeats, by a hash of the first
    ``prefix_chars`` characters; and only where that repeats too is the whole text hashed
    (SHA-256). The surviving groups reach the last pass as marked buckets, at most ``BUCKETS``
    rows, so texts are never shuffled; a bucket that is marked for another group only costs a
    hash that finds no partner.

    Returns one row per input row: the id, ``keep_id``, ``group_size`` and ``kept``. Null texts
    equal empty ones. Rows that repeat an id and text form a group, in which each counts as kept
    if it has the smallest id. Null ids never win over others. Other columns are ignored.
    With ``digests`` every text is hashed, and ``text_sha256`` is returned too.
    """
    norm = squeezed(F.col(text_col))
    slim = docs.select(F.col(id_col).alias("doc"), norm.alias("norm"))
    keyed = slim.select("doc", F.length("norm").alias("chars"),
                        F.xxhash64(F.substring("norm", 1, prefix_chars)).alias("prefix"), "norm")

    features = stored(keyed.select("chars", "prefix"), "lengths")
    lengths = features.groupBy("chars").count().where("count > 1").select("chars")
    groups = features.join(lengths, "chars", "left_semi").groupBy("chars", "prefix").count().where("count > 1")
    bucket = F.pmod(F.xxhash64("chars", "prefix"), F.lit(BUCKETS))
    marked = groups.select(bucket.alias("bucket")).distinct().withColumn("again", F.lit(True))

    digest = F.unhex(F.sha2("norm", 256))
    rows = stored(keyed.withColumn("bucket", bucket).join(F.broadcast(marked), "bucket", "left").select(
        "doc", "again", (digest if digests else F.when(F.col("again"), digest)).alias("digest")), "digests")
    hashed = rows.where("again")
    winners = hashed.groupBy("digest").agg(F.min("doc").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = rows.where("again is null").select(
        "doc", F.col("doc").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    found = hashed.join(winners, "digest").select("doc", "keep_id", "group_size", "digest").unionByName(alone)
    return found.select(F.col("doc").alias(id_col), "keep_id", "group_size",
                        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
                        *[F.lower(F.hex("digest")).alias("text_sha256")] * digests)
