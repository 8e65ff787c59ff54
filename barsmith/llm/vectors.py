"""Near-duplicate vectors: search graphs per shard, audited for recall, and components of the links."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import components
from barsmith.llm.hnsw import Graph
from barsmith.llm.tables import stored
from barsmith.session import ship_package

#: Most vectors in one graph; a label with more has several, and every query visits each of them.
SHARD = 20_000

#: Beam widths to try; with a wider one a search costs more than comparing with every vector.
BEAMS = (32, 64, 128, 256)

#: Queries that are searched or compared at a time.
BLOCK = 250


def _compared(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` pairs of cosine >= ``least``, from comparing every query with every node."""
    q, node = np.nonzero(queries @ graph.vectors.T >= least - 1e-9)
    exact = np.einsum("nd,nd->n", graph.vectors[node], queries[q]) >= least  # as the graph decides
    return q[exact], node[exact]


def linked(graph: Graph, own: np.ndarray, queries: np.ndarray, least: float, recall: float, enough: int = 100):
    """Blocks of ``(query, node)`` pairs of cosine >= ``least`` whose ids differ; ``own`` are the queries' ids.

    Queries are drawn and compared with every node until ``enough`` of them have links. The graph is
    searched with the first beam in ``BEAMS`` that finds ``recall`` of a drawn query's links on
    average, so queries with many links count no more than others. If none does, for instance
    because parts of the graph are not connected, all queries are compared with every node.
    """
    def others(rows, found):
        q, node = rows[found[0]], found[1]
        other = own[q] != graph.ids[node]
        return q[other], node[other]

    order, known, at, hits = np.random.default_rng(0).permutation(len(own)), [], 0, 0
    while at < len(own) and hits < enough:
        rows = order[at:at + BLOCK]
        known.append(others(rows, _compared(graph, queries[rows], least)))
        hits += len(np.unique(known[-1][0]))
        at += BLOCK
    if at >= len(own):
        yield from known
        return
    probe, true = np.unique(np.concatenate([q for q, _ in known]), return_counts=True)

    def share(beam):
        q, _ = others(probe, graph.within(queries[probe], least, beam))
        return (np.bincount(q, minlength=len(own))[probe] / true).mean()

    beam = next((b for b in BEAMS if share(b) >= recall), None)
    for i in range(0, len(own), BLOCK):
        rows = np.arange(i, min(i + BLOCK, len(own)))
        yield others(rows, graph.within(queries[rows], least, beam) if beam else _compared(graph, queries[rows], least))


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``; a group is named by its smallest position."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if (low == high).all():
            return group
        parent = np.arange(len(group))
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group = parent[group]


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(1, keepdims=True)


def near_vectors(table: DataFrame, least: float = 0.93, recall: float = 0.99, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group what is linked.

    Equal vectors are merged first. Each label's vectors are dealt into shards of about ``SHARD``;
    each shard gets a graph, which is stored, and every block of queries of the label searches every
    shard's graph with a beam that passes an audit against brute force, or is compared with all its
    vectors if none does. Links found are verified in double precision; tasks return a count per
    vector and a tree per group, never the pairs.

    Returns one row per input row: the id, ``n_links``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is its own). Vectors that are null, empty or zero, hold null
    or non-finite numbers, or have no label are linked with nothing; vectors of different length
    never are. Ids are whole numbers; rows that repeat an id are vectors of their own with one id.
    Other columns are ignored.
    """
    ship_package(table.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    good = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("good", F.coalesce(good, F.lit(False)) & F.col("id").isNotNull())
    members = rows.where("good").withColumn("length", F.size("vector"))
    merged = stored(members.groupBy("label", "length", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    shards = merged.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / F.lit(SHARD)).cast("int").alias("shards"))
    dealt = merged.join(shards, ["label", "length"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    kind = dealt.schema["label"].dataType.simpleString()

    def build(key, part):
        part = part.sort_values("id")
        graph = Graph.build(part["id"].to_numpy(), _unit(part["vector"]))
        return pd.DataFrame({
            "label": [key[0]], "length": [key[1]], "shard": [key[2]], "shards": [part["shards"].iloc[0]],
            "ids": [graph.ids.tobytes()], "copies": [part["copies"].to_numpy().tobytes()],
            "vectors": [graph.vectors.tobytes()], "order": [graph.order.astype(np.int64).tobytes()],
            "layers": [[x.tobytes() for x in graph.layers]]})

    def query(key, part, index):
        if part.empty or index.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        row = index.iloc[0]
        ids, copies, order = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies", "order"))
        graph = Graph(ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1),
                      [np.frombuffer(x, np.int32).reshape(len(ids), -1) for x in row["layers"]], order)
        own, queries = part["id"].to_numpy(), _unit(part["vector"])
        links, group = np.zeros(len(own), np.int64), np.arange(len(own) + len(ids))
        for q, node in linked(graph, own, queries, least, recall):
            np.add.at(links, q, copies[node])
            group = merge(group, q, node + len(own))
        every = np.concatenate([own, ids])
        return pd.DataFrame({"id": every, "links": np.concatenate([links, np.zeros(len(ids), np.int64)]),
                             "root": every[group]}).query("links > 0 or id != root")

    graphs = stored(dealt.groupBy("label", "length", F.col("block").alias("shard")).applyInPandas(
        build, f"label {kind}, length int, shard int, shards int, ids binary, copies binary, vectors binary, "
               "order binary, layers array<binary>"), "graphs")
    each = F.sequence(F.lit(0), F.col("shards") - 1)
    keys = ["label", "length", "shard", "block"]
    asked = dealt.select("label", "length", "block", "id", "vector", F.explode(each).alias("shard"))
    found = stored(asked.groupBy(*keys).cogroup(graphs.withColumn("block", F.explode(each)).groupBy(*keys)).applyInPandas(
        query, "id long, links long, root long"), "links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root")).withColumnRenamed("node", "id")
    placed = merged.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    out = members.join(placed, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(
        rows.where("not good").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
