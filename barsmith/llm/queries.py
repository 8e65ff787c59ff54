"""Jobs ``(spark, data_dir) -> DataFrame`` that run each operator over its whole table.

Each takes its rows from the operator and replaces texts by digests, so that results of two runs
can be compared without keeping the corpus twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.divergence import source_divergence
from barsmith.llm.exact import exact_duplicates
from barsmith.llm.infill import fill_in_middle, restored
from barsmith.llm.jaccard import similar_texts
from barsmith.llm.lines import dedupe_lines
from barsmith.llm.main_text import extract_main_text
from barsmith.llm.mixing import mix
from barsmith.llm.packing import pack
from barsmith.llm.repeats import remove_repeats
from barsmith.llm.secret_scan import scan_secrets
from barsmith.llm.sharding import balanced_shards
from barsmith.llm.tables import read
from barsmith.llm.toxicity import fit_tagger, tag_toxicity
from barsmith.llm.vectors import near_vectors

#: Share of all words that well and badly written documents should have.
QUALITY_TARGETS = {"good": 0.9, "poor": 0.1}


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document before and after dropping those that three or more documents share."""
    return dedupe_lines(read(spark, data_dir, "documents"), min_docs=3, min_chars=20).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes."""
    return balanced_shards(read(spark, data_dir, "documents"), n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with the text's digest."""
    return exact_duplicates(read(spark, data_dir, "documents"), digests=True)


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_windows(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's tokens in windows of 1024, one row per piece."""
    return pack(read(spark, data_dir, "documents"), ranks_file or default_ranks(), capacity=1024, end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of all documents is never learned from."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return tag_toxicity(docs, fit_tagger(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents' domain, ``good`` or ``poor``."""
    return read(spark, data_dir, "labels").where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("label"))


def quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that nine tenths of all words are from good ones."""
    docs = read(spark, data_dir, "documents")
    return mix(docs, quality_labels(spark, data_dir), QUALITY_TARGETS)


def nested_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, plain and encoded, as ``kind:start:end``."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(spans, kind):
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")

    plain = F.filter("spans", lambda s: s.depth == 0)
    found = scan_secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[count(plain, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document before and after removing passages of 35 words that occur again."""
    return remove_repeats(read(spark, data_dir, "documents"), length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read(spark, data_dir, "documents"), ngram=3, percent=90)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of at least 0.93."""
    return near_vectors(read(spark, data_dir, "embeddings"), least=0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, with digests of the result and of the text restored from it."""
    found = fill_in_middle(read(spark, data_dir, "documents"), seed=1, plain_percent=10, suffix_first_percent=20)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that each overuses."""
    return source_divergence(read(spark, data_dir, "documents"), min_docs=30, smoothing=5, top=50)
