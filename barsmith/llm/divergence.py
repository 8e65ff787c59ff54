"""Audit how far the sources of a language differ in their words, by ranking cells of equal counts."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

#: A term is a run of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Counts of kept terms that one task compares between sources.
BLOCK_ROWS = 8192
#: Matrix cells held at a time while sources are compared.
CELLS = 1 << 22


def share(count: Column, total: Column, kept: Column, smoothing: int) -> Column:
    """``1 + floor(10**9 * (count + s) / (total + s * kept))``, exact up to 9 * 10**13 words a language.

    The division is done in two steps, so that no product exceeds 64 bits.
    """
    over, below = count + F.lit(smoothing), total + smoothing * kept
    first = over * 10_000
    rest = (first % below) * 100_000
    return 1 + F.call_function("div", first, below) * 100_000 + F.call_function("div", rest, below)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("lang", "source", F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)).alias("words"))
    # A document's words are followed by its distinct words, so one pass counts both.
    both = words.select("lang", "source", F.size("words").alias("n_words"),
                        F.posexplode(F.concat("words", F.array_distinct("words"))).alias("at", "term"))
    return both.groupBy("lang", "source", "term").agg(
        F.count_if(F.col("at") < F.col("n_words")).alias("n"), F.count_if(F.col("at") >= F.col("n_words")).alias("docs"))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare each source of a language with the others, and name the terms it overuses.

    A language keeps the terms that at least ``min_docs`` of its documents hold. Each source and
    the language give every kept term a smoothed share per thousand million words (``share``).

    * Part ``pair``: every other source of the language, with the summed difference of all shares.
    * Part ``term``: the ``top`` terms whose share in the source exceeds the language's, with the
      excess. It depends only on the term's count in the source and in the language, so terms are
      grouped into cells of equal counts; cells of equal value are merged and ranked by how many
      terms lie above them, and only those that reach the top are expanded into terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 by falling value
    and rising UTF-8 bytes of the item. Null texts, languages and sources count as empty strings;
    a source without terms is compared by smoothing alone; a language that keeps no term has
    differences of 0. Repeated rows count as documents of their own. Other columns are ignored.
    """
    def clean(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    slim = docs.select(clean(lang_col).alias("lang"), clean(source_col).alias("source"), clean(text_col).alias("text"))
    counts = stored(term_counts(slim), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs")
    rows = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    # A term's language count is the sum of its source counts, so the kept rows give all totals.
    langs = rows.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = slim.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "kept", "lang_total"]), "groups")
    return _pairs(rows, groups, smoothing).unionByName(_terms(rows, groups, smoothing, top))


def _terms(rows: DataFrame, groups: DataFrame, smoothing: int, top: int) -> DataFrame:
    """The terms that each source overuses most."""
    excess = (share(F.col("n"), F.col("total"), F.col("kept"), smoothing)
              - share(F.col("lang_n"), F.col("lang_total"), F.col("kept"), smoothing))
    cells = rows.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("terms"))
    cells = cells.join(groups, ["lang", "source"]).withColumn("value", excess).where("value > 0")

    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    merged = merged.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    above = F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    merged = merged.withColumn("above", above).where(F.col("above") < top).select("lang", "source", "value", "above")

    chosen = cells.join(merged, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value", "above")
    within = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    found = rows.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("within", within).where(F.col("within") <= top)
    found = found.withColumn("rank", (F.col("above") + F.col("within")).cast("int")).where(F.col("rank") <= top)
    return found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _pairs(rows: DataFrame, groups: DataFrame, smoothing: int) -> DataFrame:
    """The summed difference of all shares between each two sources of a language.

    Terms are dealt into blocks. Each block adds up the differences of its terms, so no pair of
    sources is made per term and memory stays bounded whatever the vocabulary.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    known = rows.join(groups, ["lang", "source"]).select(
        "lang", block.alias("block"), "source", "term",
        share(F.col("n"), F.col("total"), F.col("kept"), smoothing).alias("p"))
    # Each source takes part in every block with the share of a term that it lacks.
    lacking = F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"), smoothing)).otherwise(F.lit(0))
    every = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.when(F.col("kept") > 0, blocks - 1).otherwise(0))).alias("block"),
        "source", F.lit(None).cast("string").alias("term"), lacking.alias("p"))

    def compare(key, part):
        absent = part["term"].isna().to_numpy()
        sources, base = part["source"][absent].to_numpy(), part["p"][absent].to_numpy(np.int64)
        here = part[~absent]
        row = pd.Index(sources).get_indexer(here["source"])
        column, terms = pd.factorize(here["term"])
        value = here["p"].to_numpy(np.int64)
        apart = np.zeros((len(sources), len(sources)), np.int64)
        step = max(1, CELLS // max(1, len(sources)))
        for lo in range(0, len(terms), step):
            at = (column >= lo) & (column < lo + step)
            shares = np.repeat(base[:, None], min(step, len(terms) - lo), 1)
            shares[row[at], column[at] - lo] = value[at]
            for i in range(len(sources)):
                apart[i] += np.abs(shares - shares[i]).sum(1)
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source": sources[a], "item": sources[b], "value": apart[a, b]})

    summed = known.unionByName(every).groupBy("lang", "block").applyInPandas(
        compare, "lang string, source string, item string, value long")
    pairs = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.cast("int").alias("rank"))
