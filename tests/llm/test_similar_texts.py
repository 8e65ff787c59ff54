"""Similar texts against a comparison of all pairs, on texts and sets made up for the tests."""

import numpy as np
import pytest

from barsmith.llm.jaccard import Similarity, join_region, similar_texts
from barsmith.llm.tables import likely_in


def grouped(n, links):
    """The smallest member that links lead to, for each of ``n``."""
    group = list(range(n))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return [top(i) for i in range(n)]


def linked_pairs(sets, percent):
    return [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
            if a and b and 100 * len(a & b) >= percent * len(a | b)]


@pytest.mark.parametrize("families, percent, divided", [
    (1, 90, False), (12, 80, True), (60, 80, True), (1200, 90, False)])  # too close together, too far apart
def test_pivots_divide_a_region_and_lose_no_link(families, percent, divided):
    draw = np.random.default_rng(families)
    bases = [draw.integers(0, 1 << 40, 60, dtype=np.uint64) for _ in range(families)]
    common, sets = draw.integers(0, 1 << 40, 5, dtype=np.uint64), []
    for i in range(1200):
        changed = bases[i % families].copy()
        n = draw.integers(0, 12)
        changed[draw.integers(0, 60, n)] = draw.integers(0, 1 << 40, n, dtype=np.uint64)
        sets.append(np.unique(np.concatenate([changed, common])))
    splits = []
    found = join_region(sets, Similarity(percent), splits=splits)
    expected = linked_pairs([set(s.tolist()) for s in sets], percent)
    assert grouped(1200, found) == grouped(1200, expected)
    assert (1200 in splits) == divided


@pytest.mark.parametrize("ngram, percent", [(3, 90), (5, 80)])
def test_links_equal_those_of_all_pairs(spark, ngram, percent):
    draw, texts = np.random.default_rng(ngram), []
    phrase = [f"p{i}" for i in range(12)]  # shared by many texts that are otherwise unlike
    for i in range(150):
        words = [f"w{x}" for x in draw.integers(0, 3000, draw.integers(4, 200))] + phrase * (i % 2)
        for _ in range(1 + i % 5 + 60 * (i == 77)):
            for at in draw.integers(0, len(words), draw.integers(0, 3)):
                words[at] = f"c{draw.integers(0, 3000)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + ngram]) for i in range(max(1, len(w) - ngram + 1))} for w in map(str.split, texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, ngram=ngram, percent=percent).collect()}
    groups = grouped(len(texts), linked_pairs(sets, percent))
    assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, groups))}


def test_likely_rows_hold_all_wanted_ones(spark):
    rows = spark.range(20000).selectExpr("id", "if(id % 7 = 0, null, id) as key", "'x' as text")
    found = likely_in(rows, ["key", "id"], rows.where("id % 10 = 3"), ["key", "id"])
    assert found.columns == rows.columns and found.where("id % 10 = 3").count() == 2000
    assert found.count() < 2200 and likely_in(rows, ["id"], rows.limit(0), ["id"]).count() == 0
