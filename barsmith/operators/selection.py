"""Feature selection per symbol: correlation pruning, top-k by correlation, first-k.

Feature sets are tables ``(symbol, feature, ordinal, ...)`` so they can be joined,
saved and inspected. Candidate ordinals follow the basic feature table's order
(1-41) and continue with the close lag columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import windows as W
from barsmith.operators import indicators as ind

C = F.col
TARGET = "close"


def lag_columns(lags: Sequence[int]) -> list[str]:
    return [f"close_{kind}_{k}" for k in lags for kind in ("lag", "diff", "pct_change")]


def candidate_table(symbols: DataFrame, columns: Sequence[str], first_ordinal: int = 1) -> DataFrame:
    """(symbol, feature, ordinal) for every symbol and column, generated without a join."""
    names = F.array(*[F.lit(c) for c in columns])
    return symbols.select("symbol", F.posexplode(names).alias("_p", "feature")).select(
        "symbol", "feature", (C("_p") + first_ordinal).cast("int").alias("ordinal"))


def prune_correlated(corr: DataFrame, candidates: Sequence[str] = ind.CANDIDATES,
                     threshold: float = 0.95, preserve: Sequence[str] = (TARGET,)) -> DataFrame:
    """Kept candidates per symbol: a candidate goes when it correlates above ``threshold``
    with any earlier candidate (dropped or not); preserved columns always stay.

    One aggregate over the pair table collects each symbol's dropped ordinals; a NULL
    correlation never drops anything.
    """
    dropped = corr.groupBy("symbol").agg(
        F.collect_set(F.when(F.abs(C("corr")) > threshold, C("ordinal_b"))).alias("_dropped"))
    names = F.array(*[F.lit(c) for c in candidates])
    cand = dropped.select("symbol", "_dropped", F.posexplode(names).alias("_p", "feature"))
    cand = cand.withColumn("ordinal", (C("_p") + 1).cast("int"))
    keep = ~F.array_contains(C("_dropped"), C("ordinal")) | C("feature").isin(list(preserve))
    kept = cand.where(keep)
    pos = F.row_number().over(W.series(order="ordinal"))
    return kept.select("symbol", "feature", "ordinal", pos.cast("int").alias("position"))


def kept_with_lags(kept: DataFrame, lags: Sequence[int] = (1, 2, 3),
                   n_base: int = len(ind.CANDIDATES)) -> DataFrame:
    """Kept features followed by the lag columns, ordinals continuing after the base ones."""
    base = kept.select("symbol", "feature", "ordinal")
    if not lags:
        return base
    extra = candidate_table(kept.select("symbol").distinct(), lag_columns(lags), n_base + 1)
    return base.unionByName(extra)


def correlation_scores(rows: DataFrame, candidates: DataFrame, columns: Sequence[str],
                       target: str = TARGET) -> DataFrame:
    """|corr(column, target)| per symbol over the rows where every candidate is present.

    ``rows`` is wide (symbol, ts, columns...); ``candidates`` lists per symbol the
    (feature, ordinal) that count. Returns (symbol, feature, ordinal, score).

    One grouped aggregate of plain sums (count, sums, squares and cross products with
    the target) per column, over values shifted by the symbol's first complete row to
    avoid cancellation; the shift does not change a correlation.
    """
    cols = list(columns)
    idx = {c: i for i, c in enumerate(cols)}
    index_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(idx[c]))])
    per_symbol = candidates.groupBy("symbol").agg(F.collect_list("feature").alias("_cands"))
    per_symbol = per_symbol.select("symbol", F.transform("_cands", lambda f: index_map[f]).alias("_ci"))
    vals = F.array(*[C(c).cast("double") for c in cols])
    joined = rows.select("symbol", "ts", *cols, C(target).alias("_y"), vals.alias("_v")).join(per_symbol, "symbol")
    complete = joined.where(F.forall("_ci", lambda i: C("_v")[i].isNotNull()))
    w = W.whole()
    shifted = complete.select("symbol", *[(C(c) - F.first(C(c)).over(w)).alias(c) for c in cols],
                              (C("_y") - F.first("_y").over(w)).alias("_y"))
    y = C("_y")
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_sy"), F.sum(y * y).alias("_syy")]
    for i, c in enumerate(cols):
        x = C(c)
        aggs += [F.count(x).alias(f"_k{i}"), F.sum(x).alias(f"_sx{i}"), F.sum(x * x).alias(f"_sxx{i}"),
                 F.sum(x * y).alias(f"_sxy{i}")]
    sums = shifted.groupBy("symbol").agg(*aggs)
    n = C("_n")
    vy = C("_syy") - C("_sy") * C("_sy") / n
    scores = []
    for i, c in enumerate(cols):
        cov = C(f"_sxy{i}") - C(f"_sx{i}") * C("_sy") / n
        vx = C(f"_sxx{i}") - C(f"_sx{i}") * C(f"_sx{i}") / n
        ok = (C(f"_k{i}") == n) & (n >= 2) & (vx > 0) & (vy > 0)
        scores.append(F.struct(F.lit(c).alias("feature"),
                               F.when(ok, F.least(F.abs(cov) / F.sqrt(vx * vy), F.lit(1.0))).alias("score")))
    long = sums.select("symbol", F.inline(F.array(*scores)))
    scored = candidates.join(long, ["symbol", "feature"], "left")
    score = F.when(C("feature") == target, F.lit(1.0)).otherwise(C("score"))
    return scored.select("symbol", "feature", "ordinal", score.alias("score"))


def rank_by_score(scores: DataFrame, k: int) -> DataFrame:
    """Top ``k`` candidates per symbol by score (NULLs last), ties by ordinal."""
    rank = F.row_number().over(W.Window.partitionBy("symbol").orderBy(
        C("score").desc_nulls_last(), C("ordinal").asc()))
    out = scores.withColumn("rank", rank.cast("int")).where(C("rank") <= k)
    return out.select("symbol", "feature", "rank", "score", "ordinal")


def first_features(candidates: DataFrame, k: int = 20, target: str = TARGET) -> DataFrame:
    """The first ``k`` non-target candidates in ordinal order, then the target."""
    pos = F.row_number().over(W.series(order="ordinal"))
    others = candidates.where(C("feature") != target).withColumn("position", pos.cast("int")) \
        .where(C("position") <= k)
    last = others.groupBy("symbol").agg(F.count(F.lit(1)).alias("_m"))
    tgt = candidates.where(C("feature") == target).join(last, "symbol", "left").select(
        "symbol", "feature", "ordinal", (F.coalesce(C("_m"), F.lit(0)) + 1).cast("int").alias("position"))
    return others.select("symbol", "feature", "ordinal", "position").unionByName(tgt)
