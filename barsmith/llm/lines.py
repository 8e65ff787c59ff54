"""Line deduplication: drop lines that many documents repeat, such as licence texts and menus."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored
from barsmith.session import ship_package


def lines_and_keys(text: str | None) -> list[tuple[bytes, bytes]]:
    """Each line of a text and its key: without white space at the ends, A-Z in lower case."""
    return [(line, line.strip().lower()) for line in (text or "").encode().split(b"\n")]


def _digest(key: bytes, min_chars: int) -> bytes | None:
    """A 128-bit digest of a key, or None for a key of fewer than ``min_chars`` characters."""
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _slices(batches, rows: int = 256):
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def dedupe_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    A shared line stays only in the largest document id that holds it, there as often as it
    occurs. Lines whose key is shorter than ``min_chars`` characters always stay. Each document
    sends a digest per distinct line to be counted, and gets back the digests it must drop;
    counts are partial aggregates, so a line that a third of all documents hold is one row per
    task when it is counted.

    Returns one row per input row: the id, ``text`` (remaining lines in their order), ``n_lines``
    before dropping and ``n_dropped``. A null or empty text is one empty line. Rows that repeat an
    id count as one document; a row without an id keeps all its lines. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = slim.schema["doc"].dataType.simpleString()

    def explode(batches):
        for part in _slices(batches):
            ids, found = [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                mine = {_digest(key, min_chars) for _, key in lines_and_keys(text)} - {None}
                found.extend(mine)
                ids.extend([doc] * len(mine))
            yield pa.record_batch([pa.array(ids, part.column(0).type), pa.array(found, pa.binary())],
                                  names=["doc", "line"])

    def rebuild(batches):
        for part in _slices(batches):
            texts, before, dropped = [], [], []
            for text, drop in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                lines = lines_and_keys(text)
                drop = set(drop or ())
                kept = [line for line, key in lines if not drop or _digest(key, min_chars) not in drop]
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                   pa.array(dropped, pa.int64())], names=["doc", "text", "n_lines", "n_dropped"])

    lines = stored(slim.where("doc is not null and text is not null").mapInArrow(explode, f"doc {kind}, line binary"),
                   "lines")
    shared = (lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("line", "keeper"))
    drops = lines.join(shared, "line").where("doc <> keeper").groupBy("doc").agg(F.collect_set("line").alias("drop"))
    return slim.join(drops, "doc", "left").select("doc", "text", "drop").mapInArrow(
        rebuild, f"doc {kind}, text string, n_lines long, n_dropped long").withColumnRenamed("doc", id_col)
