"""Rows without an id of their own, rates for soft domains, and texts that are mostly blank."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm.hnsw import Graph
from barsmith.llm.mixing import fit_rates
from barsmith.llm.packing import Encoder, pack

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("low,high,share", [(0.05, 0.95, 0.9), (0.4, 0.6, 0.55), (0.0, 1.0, 0.2)])
def test_soft_domains_reach_their_share(spark, low, high, share):
    rows = spark.range(400).select(F.lit(50).alias("tokens"), (F.lit(low) + (high - low) * F.col("id") / 399).alias("first"))
    found = fit_rates(rows.withColumn("p", F.array("first", 1 - F.col("first"))), [share, 1 - share]).toPandas()
    part = (found.rate * found["first"]).sum() / found.rate.sum()
    assert part == pytest.approx(share, abs=0.003) and (found.rate >= 0).all()


def test_a_share_out_of_reach_is_reported(spark):
    rows = spark.range(50).select(F.lit(9).alias("tokens"), F.array(F.lit(0.4), F.lit(0.6)).alias("p"))
    with pytest.warns(UserWarning, match="can't be reached"):
        assert fit_rates(rows, [0.9, 0.1]).where("rate is null or rate < 0").count() == 0


def test_long_blanks_have_the_ids_of_the_vocabulary(spark):
    encoder, text = Encoder(RANKS), "a" + " " * 20_000 + "b\n\n c"
    assert list(encoder.encode(text)) == list(encoder.fast.encode_to_numpy(text, allowed_special="all"))
    table = spark.createDataFrame([(1, "x" + " " * 1_000_000 + "y"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    sizes = pack(table, RANKS).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(sizes) == 2 and all(r.n == r["all"] for r in sizes)


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, sf_small):
    r = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in r.integers(0, 9999, 60)) for _ in range(5)]
    near = texts[0] + " one more word"
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (9, texts[4]), (9, texts[4]), (3, texts[4]),
            (12, near), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    clean = corpus_pipeline.drop_toxic(spark, docs, sf_small)
    assert clean.columns == docs.columns
    assert sorted(clean.select("text").collect()) == sorted(docs.select("text").collect())
    single = corpus_pipeline.drop_copies(spark, docs, sf_small)
    assert single.columns == docs.columns
    assert sorted(x.text for x in single.collect()) == sorted([*texts, near])
    assert single.where(F.col("text") == texts[4]).first().doc_id == 3
    apart = corpus_pipeline.drop_near_copies(spark, single, sf_small)
    assert sorted(x.text for x in apart.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_quality(spark, apart, sf_small)
    assert mixed.columns == docs.columns and {x.text for x in mixed.collect()} == set(texts)


def test_graphs_find_near_neighbours_after_links_were_appended():
    r = np.random.default_rng(8)
    v = r.normal(size=(3000, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    graph = Graph.build(np.arange(3000), v)
    found, _ = graph.search(v[:200].astype(np.float32), 64)
    true = np.argsort(-v[:200] @ v.T, 1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) > 0.9
    for links in graph.layers:
        for node in range(0, 3000, 50):
            own = links[node][links[node] >= 0]
            assert len(own) == len(set(own)) and node not in own
