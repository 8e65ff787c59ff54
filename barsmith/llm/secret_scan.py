"""Find secrets in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers."""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import ship_package

#: What counts as a secret, in the order in which kinds are listed, with the least length of the
#: matched group. Only the keyword of an assignment may be in either case.
KINDS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # the same matches as filtering all runs, found faster

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)+={0,2}")
_PART = re.compile(r"[A-Za-z0-9+/_-]+")
_UTF16 = re.compile(rb"(?:[^\0]\0){4}")

SPANS = "array<struct<kind: string, start: long, end: long, depth: int>>"


class Layer:
    """A decoded text and, for each of its characters, the span of the original it came from."""

    __slots__ = ("text", "starts", "ends", "depth")

    def __init__(self, text, starts=None, ends=None, depth=0):
        self.text, self.starts, self.ends, self.depth = text, starts, ends, depth

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:  # the original itself
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def decoded(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """The layer of a text whose characters came from the given spans of this one, in order."""
        if self.starts is not None:
            starts, ends = self.starts[starts], self.ends[ends - 1]
        return Layer(text, starts, ends, self.depth + 1)

    def key(self) -> bytes:
        """Equal for equal texts from the same places."""
        digest = hashlib.blake2b(self.text.encode(), digest_size=16)
        digest.update(self.starts.tobytes())
        digest.update(self.ends.tobytes())
        return digest.digest()


def matches(text: str):
    """``(kind, start, end)`` of each secret that stands in a text as it is."""
    for kind, (pattern, group, least) in KINDS.items():
        for m in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end()


def _url_chars(run: str):
    """Characters of a run of %XX with their offsets in it."""
    at = 0
    for text, ends in _texts(bytes.fromhex(run.replace("%", "")), wide=False):
        for char, end in zip(text, ends.tolist()):
            yield char, 3 * at, 3 * end
            at = end


def _escape_char(m: re.Match) -> str:
    code = int(m[1] or m[2], 16)
    return "�" if 0xD800 <= code < 0xE000 else chr(code)


def _unescaped(layer: Layer, pattern: re.Pattern, chars):
    """The whole layer with the matches of ``pattern`` replaced by the characters they stand for.

    Text around the matches stays, since a value may be encoded while its keyword is not.
    """
    text, out, runs, at = layer.text, [], [], 0
    for m in pattern.finditer(text):
        out.append(text[at:m.start()])
        runs.append((at, 1, m.start() - at))  # first offset, width of a character, characters
        for char, a, b in chars(m):
            out.append(char)
            runs.append((m.start() + a, b - a, 1))
        at = m.end()
    if runs:
        out.append(text[at:])
        runs.append((at, 1, len(text) - at))
        first, width, count = np.array(runs).T
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(width, count)
        starts = np.repeat(first, count) + place * width
        yield layer.decoded("".join(out), starts, starts + width)


def _inflated(raw: bytes) -> tuple[list[bytes], bytes]:
    """What the gzip or zlib members at the start of ``raw`` hold, and the bytes after them.

    A damaged member gives what comes before the damage.
    """
    members = []
    while raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and len(raw) > 1 and (raw[0] * 256 + raw[1]) % 31 == 0:
        stream = zlib.decompressobj(47)
        try:
            members.append(stream.decompress(raw))
        except zlib.error:
            stream, part = zlib.decompressobj(47), bytearray()
            try:
                for i in range(len(raw)):
                    part += stream.decompress(raw[i:i + 1])
            except zlib.error:
                return members + [bytes(part)] * bool(part), raw
        raw = stream.unused_data.lstrip(b"\0")  # members may be padded
    return members, raw


def _unpacked(raw: bytes):
    """The contents of compressed bytes, and of what is compressed in them, until nothing inflates.

    Members are read as one value, as gzip does, and those after the first also alone, since they
    may be compressed again where the first is not. Bytes seen before are not inflated again, so
    archives that hold themselves end too.
    """
    todo, seen = [raw], set()
    while todo:
        value = todo.pop()
        digest = hashlib.blake2b(value, digest_size=16).digest()
        if digest in seen:
            continue
        seen.add(digest)
        members, rest = _inflated(value)
        if value is not raw:
            yield value
        if members:
            todo += [b"".join(members), *members[1:], rest]


def _texts(raw: bytes, wide: bool = True):
    """The text of some bytes and the offset at which each character ends in them.

    Bytes that are not UTF-8 become one replacement character each, so that they only hide what
    they stand in. Where characters alternate with zero bytes, the text is also read as UTF-16.
    """
    found = [(raw.decode("utf-8", "surrogateescape"), 1)] if raw else []
    if wide and _UTF16.search(raw):
        order = "le" if raw[1::2].count(0) >= raw[::2].count(0) else "be"
        found.append((raw[:len(raw) // 2 * 2].decode(f"utf-16-{order}", "surrogatepass"), 2))
    for text, unit in found:
        if text.isascii():
            yield text, np.arange(unit, unit * len(text) + 1, unit)
            continue
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        broken = codes >> 11 == 0xD800 >> 11
        if unit == 1:
            sizes = np.where(broken, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        else:
            sizes = 2 + 2 * (codes > 0xFFFF)
        yield np.where(broken, 0xFFFD, codes).astype("<u4").tobytes().decode("utf-32-le"), np.cumsum(sizes)


def _base64_values(text: str):
    """The parts, as ``(start, end)``, of each base64 value: one, or a part for each line.

    A wrapped value has lines of one length and a shorter last one; its first line may begin after
    other text. Where a word on the line before could be taken for its first line, the length
    changes, so a value is tried from each such change; and the lines as a whole are tried too, for
    values that are wrapped in another way.
    """
    for m in _BASE64.finditer(text):
        yield [(m.start(), m.start() + len(m[0].rstrip("=")))]
    for m in _WRAPPED.finditer(text) if "\n" in text else ():
        parts = [x.span() for x in _PART.finditer(text, *m.span())]
        size = [b - a for a, b in parts]
        tried = {(0, len(parts))}
        for i in range(len(parts) - 1):
            if i == 0 or size[i] != size[i - 1]:
                end = i + 2
                while end < len(parts) and size[end - 1] == size[i + 1]:
                    end += 1
                tried.add((i, end))
        for i, end in sorted(tried):
            if sum(size[i:end]) >= 16:
                yield parts[i:end]


def _base64_layers(layer: Layer):
    for parts in _base64_values(layer.text):
        code = "".join(layer.text[a:b] for a, b in parts).translate({45: 43, 95: 47})
        try:
            raw = base64.b64decode(code[:len(code) - (len(code) % 4 == 1)] + "=" * (-len(code) % 4 % 3))
        except binascii.Error:
            continue
        start, end = parts[0][0], parts[-1][1]
        padding = layer.text[end:end + 2]
        end += len(padding) - len(padding.lstrip("="))
        for value in _unpacked(raw):
            for text, _ in _texts(value):  # each character comes from the whole blob
                yield layer.decoded(text, np.full(len(text), start), np.full(len(text), end))
        place = np.concatenate([np.arange(a, b) for a, b in parts])
        for text, ends in _texts(raw):
            starts = np.concatenate([[0], ends[:-1]])
            yield layer.decoded(text, place[starts * 4 // 3], place[-(-ends * 4 // 3) - 1] + 1)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, depth)`` of all secrets, by start, then kind, then end.

    Works through a list of layers: each is scanned, then everything in it that can be decoded
    becomes a layer of its own, until nothing new turns up. A layer that was seen before at the
    same place is not decoded again, so texts that decode to themselves end too. Depth 0 is the
    text as it is; spans of deeper layers are those of the encoded characters in the text.
    """
    found: dict[tuple[str, int, int], int] = {}
    todo, seen = deque([Layer(text or "")]), set()
    while todo:
        layer = todo.popleft()
        for kind, start, end in matches(layer.text):
            found.setdefault((kind, *layer.span(start, end)), layer.depth)
        decoded = list(_base64_layers(layer))
        if "%" in layer.text:
            decoded += _unescaped(layer, _URL, lambda m: _url_chars(m[0]))
        if "\\" in layer.text:
            decoded += _unescaped(layer, _ESCAPE, lambda m: [(_escape_char(m), 0, len(m[0]))])
        for new in decoded:
            key = new.key()
            if key not in seen:
                seen.add(key)
                todo.append(new)
    return sorted(((k, a, b, depth) for (k, a, b), depth in found.items()), key=lambda x: (x[1], _ORDER[x[0]], x[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document: the id and ``spans`` of kind, start, end and depth.

    Offsets count characters (code points), the end is exclusive. One row per input row, with an
    empty list for a null or clean text; each text is scanned whole and alone, without a shuffle.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                spans = [[dict(zip(("kind", "start", "end", "depth"), s)) for s in find_secrets(text.as_py())]
                         for text in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(spans, kind)], names=[id_col, "spans"])

    return slim.mapInArrow(run, f"`{id_col}` {slim.schema[0].dataType.simpleString()}, spans {SPANS}")
