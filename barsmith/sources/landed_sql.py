"""DuckDB statements that state what the landed-bar ingest returns, used to test it.

They read the input tables as views named after the tables. ``BARS_CTE`` defines the
clean bar table ``bars`` for statements that start from it.
"""

VALID_LANDED = """
  SELECT fetch_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts,
         open, high, low, close, volume, fetched_at, landed_at
  FROM landed_bars
  WHERE ts IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND NOT isnan(volume)
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND open < exp(709) AND high < exp(709) AND low < exp(709) AND close < exp(709)
    AND volume >= 0 AND low <= high
"""

LATEST_VALID_BARS = f"""
  SELECT symbol, ts, open, high, low, close, volume, fetch_id, fetched_at
  FROM ({VALID_LANDED}) v
  QUALIFY row_number() OVER (PARTITION BY symbol, ts
                             ORDER BY fetched_at DESC, fetch_id DESC, open DESC, high DESC,
                                      low DESC, close DESC, volume DESC) = 1
"""

BARS_CTE = f"bars AS ({LATEST_VALID_BARS})"

INGEST_LANDED_BARS_SQL = LATEST_VALID_BARS

INGEST_REJECTS_SQL = """
WITH c AS (
  SELECT fetch_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ts,
         open, high, low, close, volume, fetched_at, landed_at
  FROM landed_bars
), r AS (
  SELECT *, CASE
    WHEN ts IS NULL THEN 'missing_ts'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
    WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume) THEN 'nan_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN open >= exp(709) OR high >= exp(709) OR low >= exp(709) OR close >= exp(709) THEN 'overflow'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN low > high THEN 'high_below_low'
  END AS reason
  FROM c
)
SELECT fetch_id, symbol, ts, open, high, low, close, volume, fetched_at, landed_at, reason,
       count(*) AS copies
FROM r WHERE reason IS NOT NULL
GROUP BY ALL
"""
