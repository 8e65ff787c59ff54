"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node it sees.

    ``larger_only``: only neighbours larger than the node move; else only the smaller ones do.
    The minimum is a partial aggregate and comes back by a join, which Spark can split where a
    node has very many neighbours; no neighbour list is ever gathered.
    """
    if larger_only:
        seen = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = seen.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("k", "m").alias("m"))
    moved = seen.join(lowest, F.col("u") == F.col("k"))
    if larger_only:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            moved.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't matter,
    and edges with a null end are ignored. Returns ``node``, ``component``. The smallest node
    of a component is left out (it would map to itself).
    """
    a, b = edges.columns[:2]
    now = stored(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct(), "edges")
    mark = None
    while True:
        now = stored(_stars(_stars(now, True), False), "edges")
        now_mark = now.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")), F.countDistinct("u")).first()
        if now_mark == mark or now_mark[0] == 0 or _settled(now, now_mark):
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now_mark


def _settled(edges: DataFrame, mark) -> bool:
    """Whether every node points at one node that points nowhere."""
    return mark[0] == mark[2] and edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()
