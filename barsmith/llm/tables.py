"""Reading corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``; any file system that Spark can read will do."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage without keeping blocks on executors: later steps read files that every
    machine sees, so a lost executor costs nothing but its running tasks. Each call takes a
    new folder, ``llm-<name>-<random>``, which stays until the checkpoint folder is cleared.
    Spark deletes shuffle files when the driver collects its garbage, so that is asked for here:
    a job of many steps then needs the disk of its largest step, not of all together.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


#: Bits that ``likely_in`` marks keys in, 64 to a row; the table it broadcasts has at most 262,144 rows.
BITS = 1 << 24


def likely_in(rows: DataFrame, keys: list, wanted: DataFrame, wanted_keys: list) -> DataFrame:
    """All ``rows`` whose keys are in ``wanted``, and few others, so that a join which follows shuffles little.

    Keys are hashed to bits, whose table is small whatever the size of ``wanted``. With far more keys
    than bits most rows stay, which costs time but loses nothing. Columns of both lists must have the same types.
    """
    def place(columns):
        return F.pmod(F.xxhash64(*columns), F.lit(BITS))

    bit = F.expr("shiftleft(1L, cast(__place % 64 as int))")
    marks = wanted.select(place(wanted_keys).alias("__place")).groupBy(F.floor(F.col("__place") / 64).alias("__word")).agg(
        F.bit_or(bit).alias("__bits"))
    placed = rows.withColumn("__place", place(keys)).withColumn("__word", F.floor(F.col("__place") / 64))
    return placed.join(F.broadcast(marks), "__word").where(F.col("__bits").bitwiseAND(bit) != 0).select(*rows.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``max_docs`` labelled documents, to fit a classifier.

    ``labels`` has the columns ``id_col`` and ``label``. The sample is drawn from the labels alone,
    by a hash of the id, and is the only thing that is sent to the documents, so no text is
    shuffled. Null labels and labels without a document are ignored.
    """
    drawn = labels.where("label is not null").select(F.col(id_col).alias("doc"), "label").dropDuplicates(["doc"])
    drawn = drawn.orderBy(F.xxhash64("doc"), "doc").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc").groupBy("doc").agg(
        F.max("text").alias("text"), F.max("label").alias("label")).select("text", "label")
