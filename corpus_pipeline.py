"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Run all stages with ``run``, or single ones from ``STAGES``. A stage takes the documents that the
one before it kept and returns what it keeps with the columns of the table ``documents``; the last
returns packed token windows. All work over their whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.exact import exact_duplicates
from barsmith.llm.jaccard import similar_texts
from barsmith.llm.mixing import mix
from barsmith.llm.packing import pack
from barsmith.llm.queries import QUALITY_TARGETS, default_ranks, quality_labels
from barsmith.llm.tables import read, stored
from barsmith.llm.toxicity import fit_tagger, tag_toxicity


ROW = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key in ``ROW`` that only equal rows share; keys sort by id, rows without an id last.

    Ids may be missing or repeated, so they can't tell rows apart.
    """
    place = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    return docs.withColumn(ROW, F.concat(
        F.when(F.col("doc_id").isNull(), "~").otherwise(""), place, *[F.hex(F.xxhash64(F.lit(i), *docs.columns)) for i in (1, 2)]))


def keep(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of each key of ``rows`` that ``keys`` names, without the key."""
    return rows.join(keys.select(ROW), ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity tagger scores 0.5 or more; all others stay, repeated rows too."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    return tag_toxicity(whole, fit_tagger(docs, labels), id_col="doc").where("score < 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest id, if any has one."""
    rows = keyed(docs)
    return keep(rows, exact_duplicates(rows, id_col=ROW).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, chosen as above."""
    rows = keyed(docs)
    found = similar_texts(rows, ngram=5, percent=80, id_col=ROW)
    return keep(rows, found.where(F.col(ROW) == F.col("component_id")))


def mix_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that well written ones reach their share of all words.

    No document is read less than once. The part of a rate beyond a whole number is the chance of
    one more copy, drawn from a hash of the row, so that a repeated run gives the same rows.
    """
    rows = keyed(docs)
    labels = rows.select(ROW, "doc_id").join(quality_labels(spark, data_dir), "doc_id").select(ROW, "label")
    rates = mix(rows, labels, QUALITY_TARGETS, lowest_rate=1.0, id_col=ROW)
    chance = F.pmod(F.xxhash64(ROW, F.lit("copy")), F.lit(1_000_000)) / 1_000_000
    copies = rates.select(ROW, F.floor(F.col("rate") + chance).cast("int").alias("__copies")).dropDuplicates([ROW])
    return rows.join(copies, ROW).select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).drop("__copy")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into windows of 1024."""
    return pack(docs, default_ranks(), capacity=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_quality),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
