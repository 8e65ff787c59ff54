"""Extract the main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import ship_package

#: Elements whose text a reader never sees as text.
UNSEEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "canvas", "textarea", "select",
          "datalist"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "input", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An element of the first kind ends open ones of the second, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements and words of a class, id or role that tell what a part of a page is for.
CONTENT_TAGS, CONTENT_WORDS = {"article", "main"}, {"article", "main", "content", "entry", "post", "story"}
OTHER_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "button"}
OTHER_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "disqus",
    "disclaimer", "footer", "form", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "overlay", "pager", "pagination", "popup", "privacy", "promo", "promotion",
    "recommended", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
#: Log-odds for content: of a block in a part marked as content or not, and of one outside the marked content.
MARKED, OUTSIDE = 6.0, -3.0
#: The most that the shape of a block can add to or take from its log-odds.
SHAPE = 2.0
#: What it costs to part a block from the one before: siblings, cousins, others.
SIBLINGS, COUSINS, NEIGHBOURS = 2.0, 1.0, 0.25
#: Blocks that an unseen shape is assumed to rest on.
ASSUMED = 10


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None = None
    kind: int = 0  # equal for elements of equal tags and marks all the way up
    mark: int = 0  # 1 in content, -1 in other parts, 0 unmarked; the nearest mark counts
    heading_mark: int = 0  # the mark of headings in here; an article's own header holds its heading
    unseen: bool = False
    link: bool = False


@dataclass(slots=True)
class Block:
    parent: Element
    text: str
    shape: int


@dataclass(slots=True)
class Run:
    """Neighbouring blocks of one kind, which get one label."""

    parent: Element
    kind: int
    mark: int
    odds: float = 0.0
    linked: bool = False
    texts: list[str] = field(default_factory=list)


def mark_of(tag: str, attributes: dict[str, str | None]) -> int:
    """1 for an element that holds content, -1 for one that holds something else, 0 if nothing tells."""
    if tag in ("html", "body"):
        return 0
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words, before = set(), ""
    for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names):
        if before not in ("has", "with", "no"):
            words.add(word.lower())
        before = word.lower()
    if words & OTHER_WORDS or "hidden" in attributes or tag in OTHER_TAGS:
        return -1
    return int(tag in CONTENT_TAGS or bool(words & CONTENT_WORDS))


def shape_of(text: str, linked: int) -> int:
    """A number for the length of a block, its share of links and whether it ends like a sentence."""
    links = min(3, 4 * linked // max(1, len(text)))
    return (min(15, len(text).bit_length()) * 4 + links) * 2 + text.endswith((".", "!", "?", "…", "。", "！", "？"))


class BlockParser(HTMLParser):
    """The visible blocks of a page in order, however badly its tags are nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.count = [Element("")], Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            parent = next(e for e in reversed(self.open) if e.tag not in INLINE)
            self.blocks.append(Block(parent, text, shape_of(text, self.linked)))
        self.pieces, self.linked = [], 0

    def pop_to(self, at: int) -> None:
        for element in self.open[at:]:
            self.count[element.tag] -= 1
        del self.open[at:]

    def close_open(self, tags: set[str], within: set[str]) -> None:
        if any(self.count[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in tags:
                    return self.pop_to(at)
                if self.open[at].tag in within:
                    return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"}, {"table", "button"})  # a paragraph holds no other block
            if tag in ENDS:
                self.close_open(*ENDS[tag])
        elif tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY:
            return
        parent, own = self.open[-1], mark_of(tag, dict(attrs))
        if tag in HEADINGS and not own:
            own = parent.heading_mark
        inside = parent.mark if tag == "header" else parent.heading_mark if not own else 0
        self.open.append(Element(tag, parent, hash((parent.kind, tag, own)), own or parent.mark, inside,
                                 parent.unseen or tag in UNSEEN, parent.link or tag == "a"))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of drawings, browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag]:
            at = max(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag) if self.open[-1].tag != tag else -1
            if tag in INLINE:
                self.count[tag] -= 1
                del self.open[at]  # blocks that it wrongly encloses stay open
            else:
                self.pop_to(at % len(self.open))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.pieces.append(data)
            if self.open[-1].link:
                self.linked += len(data.strip())

    def unknown_decl(self, data: str) -> None:
        """Conditional comments and the like are no text."""


def blocks_of(html: str) -> list[Block]:
    # The parser looks for the end of each comment and tag, far and in vain if there is none. So the starts of
    # comments that never end are taken out, and the text ends where a tag begins that never ends.
    closed = html.rfind("-->") + 1
    html = html[:closed] + html[closed:].replace("<!--", "")
    closed = html.rfind(">") + 1
    unfinished = re.compile("<[A-Za-z/!?]").search(html, closed)
    parser = BlockParser()
    parser.feed(html[:unfinished.start()] if unfinished else html)
    parser.close()
    parser.end_block()
    return parser.blocks


def assumed_share(shape: int) -> float:
    """The share of content that is assumed for blocks of a shape before any are counted."""
    length, links = shape // 8, shape // 2 % 4
    return 0.15 if links >= 2 else 0.8 if length >= 7 else 0.4


def shape_odds(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Log-odds for content by shape, from the blocks of each shape seen in content and elsewhere."""
    odds = []
    for shape in range(128):
        content, other = counts.get(shape, (0, 0))
        share = assumed_share(shape)
        value = math.log((content + ASSUMED * share) / (other + ASSUMED * (1 - share)))
        odds.append(max(-SHAPE, min(SHAPE, value)))
    return odds


def min_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut (Dinic's maximum flow).

    A node with positive odds is tied to the source by that capacity, one with negative odds to the
    sink; ``edges`` (a, b, capacity) hold both ways.
    """
    n = len(odds)
    source, sink = n, n + 1
    ways: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def tie(a: int, b: int, there: float, back: float) -> None:
        ways[a].append(len(to))
        ways[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, value in enumerate(odds):
        tie(*((source, i) if value > 0 else (i, sink)), abs(value), 0.0)
    for a, b, capacity in edges:
        tie(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in ways[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            elif tried[at] < len(ways[at]):
                e = ways[at][tried[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str, odds: list[float]) -> str:
    """The blocks of a page on the content side of its minimum cut, one a line.

    ``odds`` are the log-odds for content by shape (``shape_odds``).
    """
    blocks = blocks_of(html)
    outside = OUTSIDE if any(b.parent.mark > 0 for b in blocks) else 0.0
    runs: list[Run] = []
    for block in blocks:
        parent = block.parent
        if not runs or runs[-1].kind != parent.kind:
            runs.append(Run(parent, parent.kind, parent.mark))
        runs[-1].odds += odds[block.shape] + (MARKED * parent.mark or outside)
        runs[-1].linked |= block.shape // 2 % 4 >= 2
        runs[-1].texts.append(block.text)
    edges, last = [], {}
    for i, run in enumerate(runs):
        # Blocks are siblings if the elements around their own are one and the same.
        around = id(run.parent.parent)
        if i:
            before = runs[i - 1].parent
            near = around == id(before.parent) or run.parent is before.parent or run.parent.parent is before
            cousins = run.parent.parent and before.parent and run.parent.parent.parent is before.parent.parent
            edges.append((i - 1, i, SIBLINGS if near else COUSINS if cousins else NEIGHBOURS))
        if last.get(around, i - 1) != i - 1:
            edges.append((last[around], i, SIBLINGS))
        last[around] = i
    content = min_cut([run.odds for run in runs], edges)
    if not any(content):
        content = [not run.mark and not run.linked for run in runs]
    return "\n".join(text for run, kept in zip(runs, content) if kept for text in run.texts)


def _each(batches, rows: int = 64):
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def learn_shapes(pages: DataFrame, max_pages: int = 4000, html_col: str = "html") -> list[float]:
    """Learn which shapes of blocks are content, from blocks in marked parts of at most ``max_pages`` pages.

    The pages are those with the least hashes. Tasks return at most 256 counts each, so the driver
    gets a small table.
    """
    ship_package(pages.sparkSession)
    hashed = pages.select(F.col(html_col).cast("string").alias("html")).where("html is not null").withColumn(
        "hash", F.xxhash64("html"))
    last = hashed.select("hash").orderBy("hash").limit(max_pages).agg(F.max("hash")).first()[0]

    def count(batches):
        seen = Counter()
        for part in _each(batches):
            for html in part.column(0).to_pylist():
                seen.update((b.shape, b.parent.mark) for b in blocks_of(html) if b.parent.mark)
        keys = list(seen)
        yield pa.record_batch([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] > 0 for k in keys], pa.bool_()),
                               pa.array([seen[k] for k in keys], pa.int64())], names=["shape", "content", "n"])

    sample = hashed.where(F.col("hash") <= F.lit(last)).select("html")
    counted = sample.mapInArrow(count, "shape int, content boolean, n long")
    sums = counted.groupBy("shape").agg(F.sum(F.when(F.col("content"), F.col("n")).otherwise(0)).alias("content"),
                                        F.sum(F.when(F.col("content"), 0).otherwise(F.col("n"))).alias("other"))
    return shape_odds({r["shape"]: (r["content"], r["other"]) for r in sums.collect()})


def extract_main_text(pages: DataFrame, odds: list[float] | None = None, id_cols: tuple[str, ...] = ("page_id", "url"),
                      html_col: str = "html") -> DataFrame:
    """The main text of every page: its article without menus, headers, footers, adverts and the like.

    A page is split into blocks of visible text, with character references decoded and white space
    as single spaces. A classifier rates each block by the marks of the parts it lies in and by its
    shape (``learn_shapes``, called here unless ``odds`` are given); ratings become capacities to a
    source and a sink, nearness in the page becomes capacities between blocks, and the minimum cut
    tells content from the rest. Where it leaves nothing, unmarked blocks without links are the text.

    Returns one row per input row: ``id_cols``, ``text`` and ``n_chars``. Pages that are null, empty
    or without content have an empty text. Repeated rows are treated alike. Other columns are ignored.
    """
    odds = learn_shapes(pages, html_col=html_col) if odds is None else odds
    ship_package(pages.sparkSession)

    def run(batches):
        for part in _each(batches):
            texts = [main_text(html, odds) if html else "" for html in part.column(part.num_columns - 1).to_pylist()]
            yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*part.schema.names[:-1], "text"])

    ids = [F.col(c).alias(f"id_{i}") for i, c in enumerate(id_cols)]
    slim = pages.select(*ids, F.col(html_col).cast("string").alias("html"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema.fields[:-1])
    found = slim.mapInArrow(run, f"{fields}, text string")
    return found.select(*[F.col(f"id_{i}").alias(c) for i, c in enumerate(id_cols)], "text",
                        F.length("text").cast("long").alias("n_chars"))
