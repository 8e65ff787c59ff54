"""First-order linear recurrences ``y[t] = c[t] * y[t-1] + d[t]`` as window expressions.

Exponential means, Wilder smoothing and the adaptive moving average are all of this
form. Spark has no built-in for them, and a per-series Python loop would pull each
series through one Python worker. Instead the series is cut into blocks of ``BLOCK``
rows and the recurrence is solved exactly with ordinary window aggregates:

* inside a block, with ``L[t] = sum(ln c)`` over the block up to ``t``,
  ``y_local[t] = exp(L[t]) * sum(exp(-L[j]) * d[j])`` (two running sums);
* the value entering block ``k`` is the fold of the (product, end value) pairs of the
  earlier blocks, ``Y = P * Y + D``, taken over a list of at most ``n / BLOCK`` pairs.

``c`` must lie in (0, 1]. The block length keeps ``exp(-L)`` far from overflow
(``|ln c| <= 0.6`` gives at most e^154). Everything stays in the JVM and in the one
partitioning by symbol that the other indicators use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256


def _pos(keys: Sequence[str], order: str) -> tuple[Window, Window]:
    in_block = (Window.partitionBy(*keys, "_blk").orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0))
    before = (Window.partitionBy(*keys).orderBy("_blk", order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return in_block, before


def with_block_index(df: DataFrame, keys: Sequence[str] = ("symbol",),
                     order: str = "ts") -> DataFrame:
    if "_blk" in df.columns:
        return df
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_blk", F.floor((F.col("_rn") - 1) / BLOCK)))


def linear_scan(df: DataFrame, specs: Mapping[str, tuple[Column, Column]],
                keys: Sequence[str] = ("symbol",), order: str = "ts") -> DataFrame:
    """Add one column per spec ``name -> (c, d)`` holding ``y[t] = c*y[t-1] + d``, y before the first row 0.

    Helper columns start with ``_``; ``drop_helpers`` removes them.
    """
    df = with_block_index(df, keys, order)
    in_block, before = _pos(keys, order)
    names = list(specs)
    df = df.withColumns({
        **{f"_c_{n}": specs[n][0].cast("double") for n in names},
        **{f"_d_{n}": specs[n][1].cast("double") for n in names},
    })
    df = df.withColumns({f"_L_{n}": F.sum(F.log(F.col(f"_c_{n}"))).over(in_block) for n in names})
    df = df.withColumns({
        f"_S_{n}": F.sum(F.exp(-F.col(f"_L_{n}")) * F.col(f"_d_{n}")).over(in_block) for n in names
    })
    at_end = (F.col("_rn") % BLOCK) == 0
    carries = {}
    for n in names:
        pair = F.when(at_end, F.struct(F.exp(F.col(f"_L_{n}")).alias("p"),
                                       (F.exp(F.col(f"_L_{n}")) * F.col(f"_S_{n}")).alias("d")))
        carries[f"_K_{n}"] = F.collect_list(pair).over(before)
    df = df.withColumns(carries)
    out = {}
    for n in names:
        carry = F.aggregate(F.col(f"_K_{n}"), F.lit(0.0),
                            lambda acc, s: s["p"] * acc + s["d"])
        decay = F.exp(F.col(f"_L_{n}"))
        out[n] = decay * F.col(f"_S_{n}") + decay * carry
    df = df.withColumns(out)
    helpers = [c for n in names for c in (f"_c_{n}", f"_d_{n}", f"_L_{n}", f"_S_{n}", f"_K_{n}")]
    return df.drop(*helpers)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def seeded_ewm(x: Column, alpha: float, min_count: int, count_so_far: Column) -> tuple[Column, Column]:
    """(c, d) for ``y = alpha*x + (1-alpha)*y[-1]`` seeded with the first non-null x.

    NULL inputs after the seed leave y unchanged. ``count_so_far`` is the running count
    of non-null x (including the current row); the caller masks rows with fewer than
    ``min_count`` values.
    """
    seed = x.isNotNull() & (count_so_far == 1)
    c = F.when(x.isNull() | seed, F.lit(1.0)).otherwise(F.lit(1.0 - alpha))
    d = F.when(x.isNull(), F.lit(0.0)).when(seed, x).otherwise(F.lit(alpha) * x)
    return c, d
