"""Rearrange documents so that a model learns to fill in their middle, with remembered chunks of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import mix, text_bytes
from barsmith.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the hash of the last 16 bytes has eleven leading zeros: after 2 kB on average.
WINDOW, ZEROS = 16, 11
#: Chunk ends closer than this to the one before are passed over, so that monotonous text has few chunks.
LEAST = 256
#: Bytes of text whose counts a task remembers; then it starts anew.
REMEMBERED = 32 << 20

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, by a rolling hash: equal passages are cut alike, wherever they stand."""
    rolling = _GEAR[data]
    for back in (1, 2, 4, 8):  # after these steps each hash covers 16 bytes
        rolling[back:] = rolling[back:] + (rolling[:-back] << np.uint32(back))
    ends = np.flatnonzero(rolling[WINDOW - 1:] >> np.uint32(32 - ZEROS) == 0) + WINDOW
    ends = ends[np.diff(ends, prepend=0) >= LEAST]
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def character_starts(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a character."""
    return data & 0xC0 != 0x80


class ChunkCounts:
    """How many characters begin in each chunk of text, counted once for chunks that return.

    A chunk may begin inside a character, which then belongs to the chunk before; so counts of
    neighbouring chunks add up. A remembered count is only used for equal bytes.
    """

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.held = 0

    def of(self, chunk: np.ndarray) -> int:
        content = chunk.tobytes()
        count = self.known.get(content)
        if count is None:
            if self.held > REMEMBERED:
                self.known, self.held = {}, 0
            count = self.known[content] = int(np.count_nonzero(character_starts(chunk)))
            self.held += len(content)
        return count

    def locate(self, data: np.ndarray, choose) -> tuple[int, list[int], list[int]]:
        """Characters of a text, and the places ``choose(characters)`` in characters and in bytes."""
        ends = chunk_ends(data)
        begins = np.append(0, ends[:-1])
        upto = np.cumsum([self.of(data[a:b]) for a, b in zip(begins, ends)])
        n = int(upto[-1])
        places, found = choose(n), []
        for place in places:
            i = int(np.searchsorted(upto, place, "right"))
            if i == len(upto):
                found.append(len(data))
                continue
            before = int(upto[i - 1]) if i else 0
            inside = np.flatnonzero(character_starts(data[begins[i]:ends[i]]))
            found.append(int(begins[i] + inside[place - before]))
        return n, places, found


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text at two random characters and move the middle to its end.

    Form ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` has the suffix first. A text
    stays ``plain`` if it is empty, holds a mark itself, or is drawn for it. Cuts and forms depend
    on ``seed`` and the document's id alone, so they are the same in every run.

    Returns one row per input row: the id, ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, from which ``restored`` gives the text back.
    Null texts count as empty. Rows that repeat an id are cut at the same draws; rows without an id
    share one draw. Other columns are ignored. No text is shuffled.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    slim = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    drawn = slim.select("doc", "text", form.alias("form"), draws[0].alias("first"), draws[1].alias("second"))

    def cut(batches):
        counts = ChunkCounts()
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                data, offsets = text_bytes(part.column(1))
                forms, rows = part.column(2).to_pylist(), []
                for i, (form, *draws) in enumerate(zip(forms, *(part.column(c).to_pylist() for c in (3, 4)))):
                    text = data[offsets[i]:offsets[i + 1]]
                    n, (a, b), (x, y) = counts.locate(text, lambda n: sorted(d % (n + 1) for d in draws))
                    if form == "plain":
                        rows.append((n, None, None, text.tobytes()))
                        continue
                    prefix, middle, suffix = text[:x].tobytes(), text[x:y].tobytes(), text[y:].tobytes()
                    front = [PREFIX.encode(), prefix, SUFFIX.encode(), suffix]
                    if form == "spm":
                        front = front[2:] + front[:2]
                    rows.append((n, a, b - a, b"".join([*front, MIDDLE.encode(), middle])))
                n, prefix, middle, output = zip(*rows)
                yield pa.record_batch(
                    [part.column(0), pa.array(n, pa.int64()), part.column(2), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = slim.schema["doc"].dataType.simpleString()
    return drawn.mapInArrow(cut, f"doc {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
                            ).withColumnRenamed("doc", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
