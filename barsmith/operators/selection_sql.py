"""DuckDB statements that state the correlation matrix of the feature table and the
features kept by correlation pruning, used to test them."""

from barsmith.operators.indicators_sql import BASIC_FEATURE_TABLE_SQL

# Model candidates in table order (the basic feature columns without volume_ma_10).
CANDIDATES = [
    "open", "high", "low", "close", "volume", "hl_pct", "co_pct",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_5_ratio", "ma_10_ratio", "ma_20_ratio", "ma_50_ratio",
    "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi",
    "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_position",
    "volatility_10", "volatility_30", "price_position_14", "price_position_30",
    "momentum_5", "momentum_10", "momentum_20", "volume_ratio",
    "stoch_k", "stoch_d", "williams_r", "atr", "day_of_week", "month", "day_of_month",
]

_ORD = "CASE feature " + " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(CANDIDATES)) + " END"
_NAMES = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(CANDIDATES))

CORRELATION_MATRIX_SQL = f"""
WITH f AS ({BASIC_FEATURE_TABLE_SQL}),
long AS (
  SELECT symbol, ts, feature, CAST(v AS DOUBLE) AS v, {_ORD} AS ord FROM (
    UNPIVOT (SELECT symbol, ts, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CANDIDATES)} FROM f)
    ON {", ".join(CANDIDATES)} INTO NAME feature VALUE v) u),
stats AS (
  SELECT a.symbol, a.ord AS ordinal_a, b.ord AS ordinal_b,
         CASE WHEN count(*) >= 2 AND stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
              THEN greatest(-1.0, least(1.0, covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)))) END AS corr
  FROM long a JOIN long b ON a.symbol = b.symbol AND a.ts = b.ts AND a.ord < b.ord
  GROUP BY a.symbol, a.ord, b.ord),
names(feature, ord) AS (VALUES {_NAMES}),
grid AS (
  SELECT s.symbol, x.feature AS feature_a, y.feature AS feature_b, x.ord AS ordinal_a, y.ord AS ordinal_b
  FROM (SELECT DISTINCT symbol FROM f) s, names x, names y WHERE x.ord < y.ord)
SELECT g.symbol, g.feature_a, g.feature_b, CAST(g.ordinal_a AS INTEGER) AS ordinal_a,
       CAST(g.ordinal_b AS INTEGER) AS ordinal_b, st.corr
FROM grid g LEFT JOIN stats st USING (symbol, ordinal_a, ordinal_b)
"""

PRUNE_CORRELATED_FEATURES_SQL = f"""
WITH cm AS ({CORRELATION_MATRIX_SQL}),
names(feature, ord) AS (VALUES {_NAMES}),
dropped AS (SELECT DISTINCT symbol, ordinal_b AS ord FROM cm WHERE abs(corr) > 0.95),
cand AS (SELECT s.symbol, n.feature, n.ord FROM (SELECT DISTINCT symbol FROM cm) s, names n)
SELECT symbol, feature, CAST(ord AS INTEGER) AS ordinal,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY ord) AS INTEGER) AS position
FROM cand c
WHERE feature = 'close' OR NOT EXISTS (SELECT 1 FROM dropped d WHERE d.symbol = c.symbol AND d.ord = c.ord)
"""
