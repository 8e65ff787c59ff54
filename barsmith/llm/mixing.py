"""Mix documents to target domain weights by soft membership, with DataFrame functions only."""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import labelled_sample, stored

#: Words and their forms are each hashed to this many buckets, which bounds the classifier's table.
BUCKETS = 1 << 12
#: Steps between two looks at whether the distance still falls.
PATIENCE = 20


def _features(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word with two features: ``form``, how it ends or that it repeats the word before
    it, and ``word``, the whole word."""
    words = F.split(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+")
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    word = F.col("pair.word")
    feature = F.when(word == F.col("pair.before"), F.lit("=")).otherwise(F.right(word, F.lit(2)))
    return docs.select(*keep, F.explode(pairs).alias("pair")).where(word != "").select(
        *keep, F.pmod(F.xxhash64(feature), F.lit(BUCKETS)).alias("form"),
        (F.pmod(F.xxhash64(word), F.lit(BUCKETS)) + BUCKETS).alias("word"))


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], max_docs: int = 10_000,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A naive Bayes table of word features: ``bucket`` and ``weights``, a log-likelihood per domain.

    Uses at most ``max_docs`` of the documents that ``labels`` puts in one of the ``domains``; see
    ``labelled_sample``. Every bucket has a row, so the table has twice ``BUCKETS`` rows.
    """
    known = labels.where(F.col("label").isin(domains))
    sample = labelled_sample(docs, known, max_docs, id_col, text_col).withColumnRenamed("label", "domain")
    features = _features(sample, "domain").select("domain", F.explode(F.array("form", "word")).alias("bucket"))
    counts = features.groupBy("bucket").agg(
        *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)])
    every = docs.sparkSession.range(2 * BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").fillna(0)
    every = stored(every, "domains")
    totals = every.agg(*[F.sum(f"n{k}") for k in range(len(domains))]).first()
    return every.select("bucket", F.array(*[
        F.log((F.col(f"n{k}") + 0.5) / F.lit(total / 2 + 0.5 * BUCKETS)) for k, total in enumerate(totals)]).alias("weights"))


def domain_posteriors(docs: DataFrame, model: DataFrame, n_domains: int, sharpness: float = 30.0) -> DataFrame:
    """Per document its word count ``tokens`` and ``p``, the probability of each domain.

    Log-likelihoods are averaged over the words and multiplied by ``sharpness``, as if every text
    had that many independent words; otherwise long texts would all be certain. A text without
    words has equal probabilities.
    """
    form, word = (F.broadcast(model.select(F.col("bucket").alias(x), F.col("weights").alias(f"{x}_weights")))
                  for x in ("form", "word"))
    scored = _features(docs, "doc").join(form, "form").join(word, "word").groupBy("doc").agg(
        F.count(F.lit(1)).alias("tokens"),
        *[F.avg(F.col("form_weights")[k] + F.col("word_weights")[k]).alias(f"w{k}") for k in range(n_domains)])
    top = F.greatest(*[F.col(f"w{k}") for k in range(n_domains)]) if n_domains > 1 else F.col("w0")
    raw = [F.exp((F.col(f"w{k}") - top) * sharpness) for k in range(n_domains)]
    total = sum(raw[1:], raw[0])
    found = scored.select("doc", "tokens", F.array(*[r / total for r in raw]).alias("p"))
    even = F.array(*[F.lit(1.0 / n_domains)] * n_domains)
    found = found.withColumnRenamed("doc", "same")
    return docs.select("doc").join(found, F.col("doc").eqNullSafe(F.col("same")), "left").select(
        "doc", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), F.coalesce("p", even).alias("p"))


def _moved(steps: list[list[float]], lowest: float) -> Column:
    """``state`` after the given steps, each projected onto rates of at least ``lowest``.

    ``state`` holds the last rate and the point ahead of it from which the next step goes on. A step is
    its momentum, followed by how far each domain moves.
    """
    def step(state: Column, s: Column) -> Column:
        down = F.aggregate(F.zip_with("p", F.slice(s, 2, len(steps[0]) - 1), lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
        rate = F.greatest(F.lit(lowest), state["ahead"] - down)
        ahead = F.greatest(F.lit(lowest), rate + s[0] * (rate - state["rate"]))
        return F.struct(rate.alias("rate"), ahead.alias("ahead"))

    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.col("state"), step) if steps else F.col("state")


def fit_rates(rows: DataFrame, share: list[float], lowest: float = 0.0, tolerance: float = 1e-3) -> DataFrame:
    """``rows`` (with ``tokens`` and ``p``) and the ``rate`` at which the domains have their ``share`` of tokens.

    Accelerated projected gradient steps (Nesterov) from rate 1 go on until every domain is within
    ``tolerance`` of all tokens. If the distance stops falling first, no rates reach the target: a
    warning names the shares of the nearest ones, which are returned.
    """
    state = F.struct(*[F.lit(max(1.0, lowest)).alias(name) for name in ("rate", "ahead")])
    rows = rows.withColumn("state", state)
    steps: list[list[float]] = []
    goal, errors, pace = None, [], 1.0
    while True:
        now = rows.select("tokens", "p", _moved(steps, lowest)["ahead"].alias("rate")).agg(
            *[F.sum(F.col("rate") * F.col("tokens") * F.col("p")[k]) for k in range(len(share))]).first()
        if not now[0]:  # no tokens at all
            break
        if goal is None:
            start = [max(x, 1e-9) for x in now]
            goal = [s * max(x / s for x, s in zip(now, share) if s) for s in share]
        errors.append(max(abs(x - g) for x, g in zip(now, goal)) / sum(goal))
        if errors[-1] <= tolerance:
            break
        if len(errors) > 2 * PATIENCE and min(errors[-PATIENCE:]) > 0.99 * min(errors[:-PATIENCE]):
            warnings.warn(f"target shares {share} can't be reached; the nearest are {[x / sum(now) for x in now]}")
            break
        if len(errors) > 1 and errors[-1] > errors[-2]:
            pace = 1.0  # the momentum overshot
        faster = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        steps.append([(pace - 1) / faster, *[(x - g) / s for x, g, s in zip(now, goal, start)]])
        pace = faster
        if len(steps) == PATIENCE:  # each pass repeats the steps since the rates were last written
            rows, steps = stored(rows.withColumn("state", _moved(steps, lowest)), "rates"), []
    return rows.withColumn("rate", _moved(steps, lowest)["ahead"]).drop("state")


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], lowest_rate: float = 0.0,
        tolerance: float = 1e-3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find how often each document should be read so that domains have their target share of tokens.

    ``labels`` (the id and ``label``, a domain) teaches a classifier, which gives every document a
    probability for each domain in ``targets``. The rates minimise the squared distance between
    the expected tokens of each domain, sum(rate * tokens * probability), and its target, over rates
    of at least ``lowest_rate``, by projected gradient steps (``fit_rates``). The total is the least at
    which no domain has to shrink. Each step is one aggregate with one number per domain; a rate
    follows from the document's probabilities and those numbers, so nothing else is kept or moved.

    Returns one row per input row: the id, ``tokens``, ``p`` (in the order of ``targets``) and
    ``rate``. Null ids and rows that repeat an id are scored together with their equals. Texts
    without words have no tokens; they follow the same rule. Other columns are ignored.
    """
    names = list(targets)
    share = [targets[d] / sum(targets.values()) for d in names]
    slim = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    model = fit_domains(docs, labels, names, id_col=id_col, text_col=text_col)
    rows = stored(domain_posteriors(slim, model, len(names)), "posteriors")
    return fit_rates(rows, share, lowest_rate, tolerance).select(F.col("doc").alias(id_col), "tokens", "p", "rate")
