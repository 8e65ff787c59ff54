"""Pack tokenised documents into training windows by multiway differencing."""

from __future__ import annotations

import base64
import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import ship_package

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_BLANK = 10_000
BLANKS = re.compile(rf"\s{{{LONG_BLANK}}}")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def load_encoder(ranks_file: str):
    """The byte-level BPE encoder of a ``.tiktoken`` rank file; its next free id is the end-of-text token."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Encodes whole texts; ``encode`` gives the same ids as the vocabulary's two encoders.

    The faster one backtracks over runs of white space and fails on very long ones. Texts that hold
    such a run go to the other, which reads the ``.json`` file beside the rank file.
    """

    def __init__(self, ranks_file: str):
        self.ranks_file, self.fast, self.steady = ranks_file, load_encoder(ranks_file), None

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_BLANK or not BLANKS.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        if self.steady is None:
            from tokenizers import Tokenizer

            self.steady = Tokenizer.from_file(os.path.splitext(self.ranks_file)[0] + ".json")
        return np.array(self.steady.encode(text, add_special_tokens=False).ids, np.uint32)


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Split items into ``k`` groups of nearly equal sums (Karmarkar-Karp multiway differencing).

    Each item starts as a partial partition with one filled group. The two partitions with the
    largest spread merge, the fullest group of one with the emptiest of the other, until one is
    left. Returns the item numbers of each group.
    """
    heap = [(-size, i, np.array([0] * (k - 1) + [size]), [()] * (k - 1) + [(i,)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        (_, _, a, in_a), (_, _, b, in_b) = heapq.heappop(heap), heapq.heappop(heap)
        sums, members = a + b[::-1], [x + y for x, y in zip(in_a, reversed(in_b))]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums, [members[i] for i in order]))
        turn += 1
    return [list(group) for group in heap[0][3]] if heap else []


def fill_windows(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Put pieces ``(document, start, length)`` into as few windows as can hold them.

    There are as many windows as the total needs: one more whenever it exceeds their capacity.
    Differencing makes them nearly equal; what still stands out over the capacity is cut off and
    goes to the windows that have room.
    """
    k = max(1, -(-sum(p[2] for p in pieces) // capacity))
    windows = [[pieces[i] for i in group] for group in difference([p[2] for p in pieces], k)]
    loose = []
    for window in windows:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            cut = min(over, length)
            if cut < length:
                window.append((doc, start, length - cut))
            loose.append((doc, start + length - cut, cut))
            over -= cut
    for window in windows:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and loose:
            doc, start, length = loose.pop()
            put = min(room, length)
            window.append((doc, start, put))
            if put < length:
                loose.append((doc, start + put, length - put))
            room -= put
    return [w for w in windows if w]


def pack(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 0, group: int = 128,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack all their ids into windows of at most ``capacity`` ids.

    Every document is its ids followed by ``end_id``; a null text has only that. Whole windows
    are cut off a document's front; the rests of ``group`` documents at a time are packed together
    by ``fill_windows``, and what exceeds a whole number of windows is carried to the next group,
    so only a partition's last window can be short. Each task packs its own rows: nothing is
    shuffled, and memory is bounded by one batch of texts.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ids,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``, the
    piece's place in its window. Rows that repeat an id are packed as documents of their own.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encoder = Encoder(ranks_file)
        next_id = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        held: list[tuple] = []  # (document's id and tokens, start, length)
        out: list[tuple] = []

        def emit(windows):
            nonlocal next_id
            for window in windows:
                offset = 0
                for (doc, ids), start, length in window:
                    out.append((doc, start, length, ids[start:start + length].tobytes(), len(ids), next_id, offset))
                    offset += length
                next_id += 1

        def flush():
            columns = list(zip(*out)) if out else [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            out.clear()
            return batch

        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py() or ""
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                doc = (batch.column(0)[i].as_py(), ids)
                whole = len(ids) // capacity * capacity
                emit([(doc, at, capacity)] for at in range(0, whole, capacity))
                if whole < len(ids):
                    held.append((doc, whole, len(ids) - whole))
                if len(held) >= group:
                    held = emit_full(held, capacity, emit)
                if len(out) >= 2000:
                    yield flush()
        emit(fill_windows(held, capacity))
        yield flush()

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(run, PIECES)


def emit_full(held: list[tuple], capacity: int, emit) -> list[tuple]:
    """Emit windows that the held pieces fill completely; return the ids left over, as pieces."""
    over = sum(p[2] for p in held) % capacity
    kept: list[tuple] = []
    while over:
        doc, start, length = held.pop()
        cut = min(over, length)
        if cut < length:
            held.append((doc, start, length - cut))
        kept.append((doc, start + length - cut, cut))
        over -= cut
    if held:
        emit(fill_windows(held, capacity))
    return kept
