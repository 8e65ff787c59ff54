"""Main texts, infilling and source divergence against brute force and round trips on invented tables."""

import hashlib
import itertools
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import divergence, infill
from barsmith.llm.divergence_sql import SOURCE_DIVERGENCE_SQL
from barsmith.llm.infill import ChunkCounts, chunk_ends, fill_in_middle, restored
from barsmith.llm.main_text import extract_main_text, main_text, min_cut, shape_odds
from barsmith.llm.queries import source_word_shares

ODDS = shape_odds({})
PAGE = """<!DOCTYPE html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a><li><a href=y>About</a></ul></nav>
<div class="cookie-notice">We use cookies for reasons that fill a long line of text, as you can see here.</div>
<div id="page"><article class="post"><header><h1>Title &amp;amp; more</h1></header><p>One <b>two<br>three<p>Four&#33;
 five.</p><div class="ad">Buy this now.</div><p>Six.</p><ul><li>a point<li>a <i>second</i> point</ul>
<section id="comments"><article class="comment"><p>As a reader I like this very much, really.</p></article></section>
</article><form><label>Mail</label><button>Go</button></form></div><footer>&copy; someone</footer>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    assert main_text(PAGE, ODDS).split("\n") == [
        "Title &amp; more", "One two three", "Four! five.", "Six.", "a point", "a second point"]


def test_pages_without_marks_are_told_apart_by_shape_and_nearness():
    long = "This paragraph goes on for quite a while, so that it looks like the text of an article."
    page = (f"<div><a href=1>Home</a> <a href=2>News</a></div><div><div>{long}</div><div>Short.</div><div>{long}</div></div>"
            "<div><a href=3>Imprint</a> | <a href=4>Privacy</a></div>")
    assert main_text(page, ODDS) == f"{long}\nShort.\n{long}"


def test_the_cut_is_minimal():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        odds = list(rng.normal(size=n) * 2)
        edges = [(a, b, float(rng.random() * 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]

        def cost(side):
            return (sum(max(0, o) if not s else max(0, -o) for o, s in zip(odds, side))
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        assert cost(min_cut(odds, edges)) == pytest.approx(min(map(cost, itertools.product((True, False), repeat=n))))


def test_main_text_of_odd_pages(spark):
    broken = ["<p" * 3000, "<!--" * 30000, "<a b='" * 3000, "</p></b>" * 9, "<![CDATA[x", "<div>" * 3000 + "deep"]
    pages = [None, "", PAGE, PAGE, "plain words", *broken]
    table = spark.createDataFrame([(i if i else None, None, h, "x") for i, h in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    rows = extract_main_text(table).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    texts = {r.page_id: r.text for r in rows}
    assert texts[None] == texts[1] == "" and texts[2] == texts[3] != "" and texts[4] == "plain words"
    assert texts[len(pages) - 1] == "deep"
    assert extract_main_text(table.limit(0)).count() == 0


def infill_texts():
    rng = np.random.default_rng(5)
    letters = list("aé漢😀 \n")
    long = "".join(rng.choice(letters, 60000))
    return [None, "", "a", "é", "has <M> inside", "<P", "S>", long, "xy" + long, " " * 50000, "a" * 70000, *["".join(
        rng.choice(letters, n)) for n in rng.integers(1, 60, 60)]]


def test_infilling_cuts_where_the_draws_say_and_can_be_undone(spark):
    texts = infill_texts()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = fill_in_middle(table).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    forms = set()
    for row in rows:
        text = texts[row.doc_id] or ""
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert (row.n, row.form, row.output, row.back) == (len(text), form, output[form], text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (a, b - a))
        forms.add(form)
    assert len(rows) == len(texts) and len(forms) == 3


def test_infilling_repeated_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "some text"), (None, "some text"), (7, "b"), (7, "b")], "doc_id long, text string")
    rows = fill_in_middle(table).collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    assert fill_in_middle(table.limit(0)).count() == 0


def test_equal_passages_have_equal_chunks_and_are_counted_once(monkeypatch):
    data = np.random.default_rng(1).integers(32, 127, 200_000).astype(np.uint8)
    moved = np.concatenate([data[:777], data])
    ends, shifted = set(chunk_ends(data) + 777), set(chunk_ends(moved))
    assert len(ends) > 50 and len(ends & shifted) > 0.9 * len(ends)
    counts = ChunkCounts()
    assert counts.locate(data, lambda n: [n // 2]) == (200_000, [100_000], [100_000])
    known = len(counts.known)
    counts.locate(moved, lambda n: [0])
    assert len(counts.known) < known + 10
    monkeypatch.setattr(infill, "REMEMBERED", 1000)
    assert ChunkCounts().locate(data, lambda n: [5])[2] == [5]


def expected_divergence(documents) -> set:
    con = duckdb.connect()
    con.register("documents", documents)
    return set(map(tuple, con.execute(SOURCE_DIVERGENCE_SQL).fetchall()))


def columns(rows) -> list[tuple]:
    return [(r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_divergence_of_the_samples_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = columns(source_word_shares(spark, path).collect())
    want = expected_divergence(duckdb.sql(f"SELECT lang, source, text FROM '{path}/documents.parquet'").arrow())
    assert len(got) == len(want) > 100 and set(got) == want


def test_source_divergence_of_ties_missing_values_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 7)
    monkeypatch.setattr(divergence, "CELLS", 9)
    rng = np.random.default_rng(9)
    names = [f"{a}{b}" for a in "abcdefgé漢" for b in "ABCDEFGHIJ"]
    rows = [("en", f"s{i % 4}", " ".join(rng.choice(names, 60)) + " 12!") for i in range(200)]
    rows += [(None, None, "alone"), ("en", None, None), ("en", "mute", "12"), ("fr", "x", "un"), ("fr", "y", None)] * 2
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    got = columns(divergence.source_divergence(table).collect())
    want = expected_divergence(table.drop("term").toArrow())
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got if r[2] == "pair"} == {"en", "fr"}
    assert divergence.source_divergence(table.limit(0)).count() == 0
