"""Substring deduplication: remove passages that occur more than once, by seeds and extension."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.llm.words import Runs, hash_words, mix, slices, split_words, text_bytes
from barsmith.session import ship_package


class Seeds:
    """The windows of some texts, grouped by the anchor that each of them selects.

    A window is ``length`` consecutive words. Its anchor is the run of ``anchor`` words in it with
    the smallest hash (the first of equals), so equal windows select equal anchors at the same
    place, wherever they stand. Consecutive windows with one anchor form a block.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, anchor: int):
        starts, ends, self.first = split_words(data, offsets)
        self.length, self.starts, self.ends = length, starts, ends
        self.runs = Runs(hash_words(data, starts, ends))
        self.at = self.count = self.doc = np.zeros(0, np.int64)
        self.anchor = self.block = np.zeros(0, np.uint64)
        n = len(starts) - length + 1
        if n <= 0:
            return
        grams = self.runs.hash(np.arange(len(starts) - anchor + 1), anchor)
        view = np.lib.stride_tricks.sliding_window_view(grams, length - anchor + 1)
        chosen = np.concatenate([view[i:i + 65536].argmin(1) + np.arange(i, min(i + 65536, n)) for i in range(0, n, 65536)])
        doc = np.searchsorted(self.first, np.arange(n), "right") - 1
        window = np.flatnonzero(np.arange(n) + length <= self.first[doc + 1])  # those within one text
        chosen, doc = chosen[window], doc[window]
        begins = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])]))[:len(window)]
        self.at, self.doc, at_anchor = window[begins], doc[begins], chosen[begins]
        self.count = np.diff(np.append(begins, len(window)))
        self.anchor = grams[at_anchor]
        self.block = mix(self.runs.hash(self.at, self.count + length - 1) + (at_anchor - self.at).astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def remove_repeats(docs: DataFrame, length: int = 35, anchor: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which also starts somewhere else.

    Seeds are winnowed anchors (see ``Seeds``), one for about every 16 words. A block, the longest
    stretch around an anchor whose windows all depend on it, is compared first: if it occurs twice,
    all its windows repeat. Only where an anchor occurs in different blocks are these extended word
    by word, as one hash per window, to find how far they agree; of equal blocks one is extended.
    Neighbouring windows join to maximal repeats. All comparisons are counts by hash, so a passage
    that a third of all documents share costs one row per document, never a row per pair.

    All occurrences are removed, also within one document, judged on the texts as they come in.
    Returns one row per input row: the id, ``text`` (remaining words, one space between them),
    ``n_words`` and ``n_removed``. A null text has no words. Rows that repeat an id are documents of
    their own. Other columns are ignored. ``length - anchor`` must be below 63.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("doc"), text.alias("text"))

    def find_blocks(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                s = Seeds(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length, anchor)
                yield pa.record_batch(
                    [_signed(s.block), _signed(s.anchor), batch.column(0).slice(i, j - i).take(pa.array(s.doc)),
                     pa.array(s.at - s.first[s.doc], pa.int32()), pa.array(s.count, pa.int32())],
                    names=["block", "anchor", "doc", "at", "windows"])

    def extend(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                data, offsets = text_bytes(part.column(0))
                starts, ends, first = split_words(data, offsets)
                runs = Runs(hash_words(data, starts, ends))
                blocks = part.column(1).flatten()
                block, at, count = (blocks.field(k).to_numpy() for k in range(3))
                at = at + np.repeat(first[:-1], part.column(1).value_lengths().to_numpy())
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pa.record_batch([_signed(runs.hash(np.repeat(at, count) + step, length)),
                                       pa.array(np.repeat(block, count)), pa.array(step, pa.int32())],
                                      names=["window", "block", "step"])

    def rebuild(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                part = batch.slice(lo, 200)
                texts, before, removed = [], [], []
                for value, repeats in zip(part.column(1), part.column(2)):
                    words = value.as_py().encode().split()
                    before.append(len(words))
                    if repeats.is_valid:
                        edge = np.zeros(len(words) + length + 1, np.int64)
                        at, mask = (repeats.values.field(k).to_numpy() for k in range(2))
                        hit, step = np.nonzero(mask[:, None] >> np.arange(length - anchor + 1) & 1)
                        np.add.at(edge, at[hit] + step, 1)
                        np.add.at(edge, at[hit] + step + length, -1)
                        words = [w for w, covered in zip(words, np.cumsum(edge)) if not covered]
                    texts.append(b" ".join(words).decode())
                    removed.append(before[-1] - len(words))
                yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                       pa.array(removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])

    blocks = stored(keyed.select("doc", "text").mapInArrow(
        find_blocks, "block long, anchor long, doc long, at int, windows int"), "blocks")
    distinct = stored(blocks.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.min("anchor").alias("anchor"),
        F.min(F.struct("doc", "at", "windows")).alias("place")), "distinct-blocks")

    branching = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    places = distinct.join(branching, "anchor", "left_semi").groupBy("place.doc").agg(
        F.collect_list(F.struct("block", "place.at", "place.windows")).alias("blocks"))
    windows = stored(keyed.join(places, "doc").select("text", "blocks").mapInArrow(
        extend, "window long, block long, step int"), "windows")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    partly = windows.join(again, "window").groupBy("block").agg(F.expr("bit_or(shiftleft(1L, step))").alias("mask"))

    wholly = distinct.where("n > 1").select("block", F.lit(-1).cast("long").alias("mask"))
    masks = stored(wholly.unionByName(partly).groupBy("block").agg(F.expr("bit_or(mask)").alias("mask")), "masks")
    own = F.col("mask").bitwiseAND(F.expr("shiftleft(1L, windows) - 1"))  # only the windows that a block has
    repeats = blocks.join(masks, "block").groupBy("doc").agg(F.collect_list(F.struct("at", own.alias("mask"))).alias("repeats"))
    kind = docs.schema[id_col].dataType.simpleString()
    return keyed.join(repeats, "doc", "left").select("id", "text", "repeats").mapInArrow(
        rebuild, f"id {kind}, text string, n_words long, n_removed long").withColumnRenamed("id", id_col)
