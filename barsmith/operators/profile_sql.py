"""DuckDB statements that state what the profiling and split queries return."""

from barsmith.operators.indicators_sql import SER, div
from barsmith.sources.landed_sql import BARS_CTE

VALUES = ["open", "high", "low", "close", "volume"]
CANON = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"
WHOLE = "(PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

SERIES_OVERVIEW_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(max(ts) - min(ts) + 1 AS INTEGER) AS calendar_days,
       42 AS n_columns, 39 AS n_double, 3 AS n_int
FROM bars GROUP BY symbol
"""

_MISSING = " UNION ALL ".join(
    [f"SELECT symbol, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS n_missing, count(*) AS n_rows "
     f"FROM c GROUP BY symbol"] +
    [f"SELECT symbol, '{v}', count(*) FILTER (WHERE {v} IS NULL OR isnan({v})), count(*) FROM c GROUP BY symbol"
     for v in VALUES])

MISSING_COUNTS_SQL = f"""
WITH c AS (SELECT {CANON} AS symbol, ts, open, high, low, close, volume FROM landed_bars),
m AS ({_MISSING})
SELECT symbol, column_name, n_missing, n_rows FROM m WHERE n_missing > 0
"""


def _describe(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT symbol, '{v}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source} GROUP BY symbol HAVING count({v}) > 0"
        for v in VALUES)


SUMMARY_STATS_SQL = f"WITH {BARS_CTE} {_describe('bars')}"

DIFF_SUMMARY_SQL = f"""
WITH {BARS_CTE},
d AS (SELECT symbol, {", ".join(f"{v} - lag({v}) OVER {SER} AS {v}" for v in VALUES)} FROM bars)
{_describe('d')}
"""


def _histogram(values_cte: str) -> str:
    return f"""
{values_cte},
mm AS (SELECT symbol, min(x) AS lo, max(x) AS hi FROM v GROUP BY symbol),
b AS (SELECT v.symbol, lo, (hi - lo) / 50 AS w,
             CASE WHEN (hi - lo) / 50 = 0 THEN 1
                  ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM v JOIN mm USING (symbol))
SELECT symbol, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper,
       count(*) AS n
FROM b GROUP BY symbol, bin, lo, w
"""


PRICE_HISTOGRAM_SQL = "WITH " + _histogram(f"{BARS_CTE}, v AS (SELECT symbol, close AS x FROM bars)")

RETURNS_HISTOGRAM_SQL = "WITH " + _histogram(
    f"{BARS_CTE}, r AS (SELECT symbol, {div('close', f'lag(close) OVER {SER}')} - 1 AS x, "
    f"lag(close) OVER {SER} AS prev FROM bars), v AS (SELECT symbol, x FROM r WHERE prev IS NOT NULL)")

RISK_CTE = f"""
{BARS_CTE},
r AS (SELECT symbol, {div('close', f'lag(close) OVER {SER}')} - 1 AS r FROM bars),
risk AS (
  SELECT symbol, count(r) AS n_returns,
         CASE WHEN count(r) >= 2 AND stddev_samp(r) <> 0 THEN stddev_samp(r) * sqrt(252) * 100 END
           AS annual_volatility,
         CASE WHEN count(r) >= 2 AND stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) * sqrt(252) END
           AS sharpe_ratio
  FROM r GROUP BY symbol)
"""

RISK_METRICS_SQL = f"WITH {RISK_CTE} SELECT symbol, n_returns, annual_volatility, sharpe_ratio FROM risk"

TOP_SHARPE_SYMBOLS_SQL = f"""
WITH {RISK_CTE}
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio DESC, symbol) AS INTEGER) AS rank, symbol, sharpe_ratio,
       annual_volatility, n_returns
FROM risk WHERE n_returns >= 252 AND sharpe_ratio IS NOT NULL
ORDER BY sharpe_ratio DESC, symbol LIMIT 20
"""

LAST_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS INTEGER) AS age,
       open, high, low, close, volume
FROM bars QUALIFY age <= 5
"""

TRAILING_PERIOD_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume FROM (
  SELECT *, max(ts) OVER (PARTITION BY symbol) AS last_ts FROM bars) b
WHERE ts >= CAST(last_ts - INTERVAL 3 MONTH AS DATE)
"""

SPLIT_CTE = f"""
{BARS_CTE},
s AS (
  SELECT symbol, ts, close, CAST(row_number() OVER {SER} AS INTEGER) AS row_number,
         count(*) OVER (PARTITION BY symbol) AS n,
         CAST(floor(count(*) OVER (PARTITION BY symbol) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS n_train
  FROM bars),
sp AS (SELECT *, CASE WHEN row_number <= n_train THEN 'train' ELSE 'test' END AS split FROM s)
"""

TEMPORAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT symbol, ts, row_number, split FROM sp"

CONTEXT_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT symbol, ts, split, (split = 'test' OR row_number > n_train - 60) AS context FROM sp
"""

VALIDATION_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT symbol, ts, CASE WHEN split = 'test' THEN 'test'
                        WHEN row_number <= floor(n_train * CAST(0.8 AS DOUBLE)) THEN 'fit'
                        ELSE 'validation' END AS part
FROM sp
"""

DIRECTION_LABELS_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close, future_close, CAST(future_close > close AS INTEGER) AS label FROM (
  SELECT symbol, ts, close, lead(close) OVER {SER} AS future_close FROM bars) t
WHERE future_close IS NOT NULL
"""

HORIZON_TARGETS_SQL = f"""
WITH {BARS_CTE},
t AS (SELECT symbol, ts, [close, lead(close, 1) OVER {SER}, lead(close, 2) OVER {SER},
                          lead(close, 3) OVER {SER}, lead(close, 4) OVER {SER}] AS tg FROM bars)
SELECT symbol, ts, CAST(h AS INTEGER) AS horizon, tg[h] AS target
FROM t, range(1, 6) r(h)
WHERE tg[5] IS NOT NULL
"""

CLOSE_LOOKBACK_SAMPLES_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, inputs, label FROM (
  SELECT symbol, ts, list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
           AS inputs, close AS label FROM bars) t
WHERE len(inputs) = 60
"""

MINMAX_SCALED_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close, CASE WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END AS scaled, lo, hi FROM (
  SELECT symbol, ts, close, min(close) OVER (PARTITION BY symbol) AS lo, max(close) OVER (PARTITION BY symbol) AS hi
  FROM bars) t
"""

FORECAST_CALENDAR_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, CAST(h AS INTEGER) AS horizon, last_ts, CAST(last_ts + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       'Day ' || h AS day_label
FROM (SELECT symbol, max(ts) AS last_ts FROM bars GROUP BY symbol) l, range(1, 6) r(h)
"""
