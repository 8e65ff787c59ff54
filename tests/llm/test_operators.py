"""Each operator against a brute-force version on small invented tables with odd rows."""

import base64
import gzip
import hashlib
import os
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm.exact import exact_duplicates
from barsmith.llm.hnsw import Graph
from barsmith.llm.jaccard import similar_texts
from barsmith.llm.lines import dedupe_lines
from barsmith.llm.mixing import mix
from barsmith.llm.packing import fill_windows, pack
from barsmith.llm.queries import equal_texts
from barsmith.llm.repeats import remove_repeats
from barsmith.llm.secret_scan import find_secrets, scan_secrets
from barsmith.llm.sharding import balanced_shards
from barsmith.llm.toxicity import fit, fit_tagger, tag_toxicity
from barsmith.llm.vectors import linked, near_vectors

DOCS = "doc_id long, text string, doc string, size int"  # the last two clash with inner names


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def words(seed, n, vocabulary=5000):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n)]


def odd_texts():
    base = words(1, 400)
    near = base[:200] + ["changed"] + base[201:]
    far = base[:150] + words(2, 250)
    return [None, "", " \n\t", "one", "One", "a b", " ".join(base), "  ".join(base), " ".join(near), " ".join(far),
            " ".join(words(3, 20000)), "so " * 90, "so " * 90, " ".join(words(4, 50) + base[:60]), "é\n" * 5]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, odd_texts())


def operators():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return [exact_duplicates, similar_texts, dedupe_lines, remove_repeats, scan_secrets, balanced_shards,
            lambda d: pack(d, ranks), lambda d: tag_toxicity(d, fit([], []))]


def test_empty_tables_and_missing_or_repeated_ids(spark, odd):
    strange = odd.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id"))).unionByName(odd.where("doc_id > 8"))
    for operator in operators():
        assert operator(odd.limit(0)).count() == 0
        assert operator(strange).count() >= strange.count()


def test_exact_duplicates(odd):
    kept = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(odd).collect()}
    assert kept[7] == (6, 2) and kept[12] == (11, 2) and kept[1] == (0, 2) and kept[4] == (4, 1)


def test_similar_texts_find_every_link(odd):
    sets = []
    for text in odd_texts():
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: r.component_id for r in similar_texts(odd).collect()} == dict(enumerate(group))


def test_repeated_passages(odd):
    texts = [(t or "").split() for t in odd_texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = {}
    for k, w in enumerate(texts):
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        expected[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    assert {r.doc_id: r.text for r in remove_repeats(odd).collect()} == expected


def test_lines_stay_in_the_largest_document(spark):
    line = "Shared by several documents"
    docs = table(spark, [line + "\nown", line.upper() + "\n", "  " + line, "short\n", "short", "short", None])
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedupe_lines(docs).collect()}
    assert got == {0: ("own", 2, 1), 1: ("", 2, 1), 2: ("  " + line, 1, 0), 3: ("short\n", 2, 0), 4: ("short", 1, 0),
                   5: ("short", 1, 0), 6: ("", 1, 0)}


def test_shards_are_contiguous_and_balanced(spark):
    docs = table(spark, ["x" * (i * 37 % 300) for i in range(500)])
    rows = sorted(balanced_shards(docs, 8).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = Counter()
    for r in rows:
        assert r.slot == sum(x.shard == r.shard and x.doc_id < r.doc_id for x in rows)
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 301


def test_nested_secrets_map_to_the_encoded_characters():
    # Invented values, only to look like credentials.
    plain = 'password = "hunter2hunter2"'
    assert [s[:3] for s in find_secrets(plain)] == [("assign", 0, 26)]
    hidden = "password=hunter2hunter2"
    escaped = "".join(f"\\u{ord(c):04x}" for c in hidden)
    coded = base64.b64encode(hidden.encode()).decode()
    packed = base64.b64encode(gzip.compress(hidden.encode() * 3)).decode()
    twice = base64.b64encode(quote(coded, safe="").encode()).decode()
    for layer in (quote(hidden, safe=""), escaped, coded, packed, twice):
        spans = [s for s in find_secrets("see é " + layer + " end") if s[3] > 0]
        assert spans and all(6 <= a < b <= 6 + len(layer) for _, a, b, _ in spans), layer
    assert find_secrets(None) == [] and find_secrets("plain words only %zz \\q") == []


def hidden(text):
    """What the secrets found in decoded layers look like in the text itself."""
    return {text[a:b] for _, a, b, depth in find_secrets(text) if depth > 0}


def test_encoded_values_keep_the_keyword_before_a_space():
    # Invented values, only to look like credentials.
    for secret in ("password = %68%75%6e%74%65%72%32", 'secret": "ab\\u002Fcdefghijk', "token%3D hunter2"):
        assert secret in hidden(f'é %41 {{"{secret}"}}'), secret


def test_secrets_in_repeated_and_joined_compression():
    # An invented value, only to look like a credential.
    secret, other = b"password=hunter2hunter2", gzip.compress(b"nothing here")
    once = gzip.compress(secret)
    for packed in (gzip.compress(once), zlib.compress(gzip.compress(once)), other + once, other + gzip.compress(once),
                   other + bytes(8) + once, other + secret, once[:-8] + bytes(8)):
        coded = base64.b64encode(packed).decode()
        assert coded in hidden(f"see {coded} end"), packed


def test_secrets_in_wrapped_base64():
    # Invented values, only to look like credentials, in invented surroundings.
    secret = b"password=hunter2hunter2"
    text = b"some words before it " * 3 + secret  # starts on a whole group of base64 characters
    text += b" and after it" * 9
    packed = gzip.compress(np.random.default_rng(0).bytes(150).hex().encode() + b" " + secret)
    for width in (20, 64, 76):
        for newline in ("\n", "\r\n", "\n    "):
            for before, after in (("", ""), ("see attachment" + newline, newline + "end"), ("data: ", " end")):
                lines = [newline.join(code[i:i + width] for i in range(0, len(code), width))
                         for code in (base64.b64encode(x).decode() for x in (text, packed))]
                plain, whole = (hidden(before + x + after) for x in lines)
                parts = {"".join(x.split()) for x in plain}
                assert any(secret in base64.b64decode(x + "=" * (-len(x) % 4)) for x in parts if len(x) % 4 != 1), lines[0]
                assert any(lines[1].rstrip("=") in x for x in whole), lines[1]


def test_secrets_beside_bytes_that_are_not_plain_text():
    # An invented value, only to look like a credential, in text that is odd on purpose.
    secret = "password=hunter2hunter2"
    text = f"caf\u00e9 \u200b\x1b[31m {secret} \x00 end"
    for raw in (b"\xef\xbb\xbf" + text.encode(), text.replace("\u200b", "").encode("latin-1"), text.encode("utf-16"),
                text.encode("utf-16-le"), text.encode("utf-16-be"), b"\xe2\x82" + text.encode() + b"\xff"):
        unit = 2 if b"p\0a" in raw or b"\0p\0a" in raw else 1
        at = raw.index(b"p" if unit == 1 or raw[1::2].count(0) > raw[::2].count(0) else b"\0p")
        start, end = at * 4 // 3, -(-(at + unit * len(secret)) * 4 // 3)
        coded, packed = (base64.b64encode(x).decode() for x in (raw, gzip.compress(raw)))
        assert ("assign", start, end, 1) in find_secrets(coded), raw
        assert packed in hidden(packed), raw
    url = "%E2%82%41%FFtoken%3Dhunter2"
    assert hidden(url) == {"token%3Dhunter2"}


def test_packing_is_a_round_trip(spark, odd):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from barsmith.llm.packing import load_encoder
    encoder, pieces = load_encoder(ranks), {}
    rows = pack(odd, ranks, capacity=128).collect()
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(pieces.setdefault(r.doc_id, [])) == r.start and len(ids) == r.length
        pieces[r.doc_id] += ids
    assert pieces == {i: encoder.encode_ordinary(t or "") + [0] for i, t in enumerate(odd_texts())}
    windows = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows[r.sequence_id]
        windows[r.sequence_id] += r.length
    assert max(windows.values()) <= 128


def test_windows_never_exceed_their_capacity():
    pieces = [(i, 0, 1 + i * 71 % 99) for i in range(60)]
    windows = fill_windows(pieces, 100)
    assert max(sum(p[2] for p in w) for w in windows) <= 100
    assert len(windows) == -(-sum(p[2] for p in pieces) // 100)


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults.
    def text(i):
        w = words(i, 60, 300)
        return " ".join(w[:30] + (["gronk"] if i % 3 == 0 else []) + w[30:] + (["blarg!"] if i % 3 == 0 else []))
    docs = table(spark, [text(i) for i in range(240)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(161, None)], "doc_id long, label int")
    rows = tag_toxicity(docs, fit_tagger(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows if 160 <= r.doc_id < 240)
    assert all(r.score < 0.5 and not r.spans for r in rows if r.doc_id >= 240)
    hit = next(r for r in rows if r.doc_id == 201)
    assert {text(201)[s.start:s.end] for s in hit.spans} == {"gronk", "blarg"}


def test_mixing_reaches_its_targets(spark):
    texts = [" ".join(f"{x}aa" for x in words(i, 40)) if i % 4 else " ".join(f"{x}zz" for x in words(i, 40)) for i in range(200)]
    docs = table(spark, texts + [None])
    labels = spark.createDataFrame([(i, "a" if i % 4 else "z") for i in range(100)], "doc_id long, label string")
    rows = mix(docs, labels, {"a": 0.5, "z": 0.5}).collect()
    share = sum(r.rate * r.tokens * r.p[1] for r in rows) / sum(r.rate * r.tokens for r in rows)
    assert abs(share - 0.5) < 0.01 and min(r.rate for r in rows) >= 0 and len(rows) == 201
    assert all((r.p[1] > 0.5) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 200)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((900, 16))
    x[600:] = x[rng.integers(0, 40, 300)] + 0.12 * rng.standard_normal((300, 16))
    x[1] = 3 * x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(900)[:, None] % 2 == np.arange(900) % 2)
    true = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(900)])
    assert true.sum() > 1000 and (found <= true).all() and found.sum() >= 0.99 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904)) and len(got) == 904


def test_rare_links_are_found_in_a_graph_that_is_not_connected():
    rng = np.random.default_rng(7)
    x = rng.standard_normal((3000, 16))
    x[:600] = x[0] + 0.05 * rng.standard_normal((600, 16))  # one large group
    x[2000:2400] = x[1000:1400] + 0.05 * rng.standard_normal((400, 16))  # and pairs
    x /= np.linalg.norm(x, axis=1)[:, None]
    ids = np.arange(3000)
    graph = Graph.build(ids, x)
    for links in graph.layers:  # only the large group stays linked
        links[600:] = -1
        links[links >= 600] = -1
    graph.order = np.concatenate([graph.order[graph.order < 600], graph.order[graph.order >= 600]])
    found = {(a, b) for q, node in linked(graph, ids, x, 0.93, 0.99) for a, b in zip(q.tolist(), node.tolist())}
    near = x @ x.T >= 0.93
    np.fill_diagonal(near, False)
    assert found == set(zip(*(i.tolist() for i in np.nonzero(near))))


def test_rows_without_an_id_or_with_a_shared_one_count(spark, tmp_path):
    w = words(8, 400)
    first, middle, last = (" ".join(w[k:k + 300]) for k in (0, 25, 50))  # 85 % alike, first and last 71 %
    rows = [(1, first), (None, middle), (None, middle), (2, last), (3, "one text"), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter((r.doc_id, r.text_sha256) for r in equal_texts(spark, str(tmp_path)).collect())
    assert got == Counter((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    labels = spark.createDataFrame([(1, "a"), (3, "b")], "doc_id long, label string")
    assert all(r.tokens > 0 for r in mix(docs, labels, {"a": 0.5, "b": 0.5}).collect())
    groups = {r.doc_id: r.component_id for r in similar_texts(docs).collect()}
    assert groups == {1: 1, None: 1, 2: 1, 3: 3}


def test_mixing_tells_domains_by_their_words(spark):
    def text(i):  # both domains have the same endings
        return " ".join(f"{'sea' if i % 4 else 'sky'}{x}" for x in np.random.default_rng(i).integers(10, 60, 40))
    docs = table(spark, [text(i) for i in range(200)])
    labels = spark.createDataFrame([(i, "a" if i % 4 else "z") for i in range(100)], "doc_id long, label string")
    rows = mix(docs, labels, {"a": 0.5, "z": 0.5}).collect()
    assert all((r.p[1] > 0.9) == (r.doc_id % 4 == 0) and (r.p[0] > 0.9) == (r.doc_id % 4 > 0) for r in rows)
