"""DuckDB statements that state what payload parsing, status and the source merge return."""

from barsmith.sources.landed_sql import VALID_LANDED

SERIES = "'$.\"Time Series (Daily)\"'"

PAYLOAD_CHECKED = f"""
  SELECT *, CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN payload IS NULL THEN 'no_body'
      WHEN keys IS NULL THEN 'malformed'
      WHEN list_contains(keys, 'Error Message') THEN 'error_message'
      WHEN list_contains(keys, 'Note') OR list_contains(keys, 'Information') THEN 'rate_limited'
      WHEN coalesce(json_type(payload, {SERIES}), '') <> 'OBJECT'
           OR len(json_keys(payload, {SERIES})) = 0 THEN 'empty_series'
      ELSE 'ok' END AS status
  FROM (
    SELECT fetch_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, requested_at,
           http_status, payload,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN json_keys(payload) END AS keys
    FROM payloads) p
"""

PAYLOAD_ENTRIES = f"""
  SELECT fetch_id, symbol, requested_at, TRY_CAST(day AS DATE) AS ts,
         TRY_CAST(json_extract_string(entry, '$."1. open"') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(entry, '$."2. high"') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(entry, '$."3. low"') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(entry, '$."4. close"') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(entry, '$."5. volume"') AS DOUBLE) AS volume
  FROM (
    SELECT fetch_id, symbol, requested_at, day,
           json_extract(json_extract(payload, {SERIES}), '$."' || day || '"') AS entry
    FROM (SELECT *, unnest(json_keys(payload, {SERIES})) AS day
          FROM ({PAYLOAD_CHECKED}) c WHERE status = 'ok') u) x
"""

VALID_RULE = """
  ts IS NOT NULL
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND NOT isnan(volume)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND open < exp(709) AND high < exp(709) AND low < exp(709) AND close < exp(709)
  AND volume >= 0 AND low <= high
"""

PAYLOAD_STATUS_SQL = f"""
WITH c AS ({PAYLOAD_CHECKED}),
e AS ({PAYLOAD_ENTRIES}),
n AS (SELECT fetch_id, count(*) AS n_entries,
             count(*) FILTER (WHERE {VALID_RULE}) AS n_bars FROM e GROUP BY fetch_id)
SELECT c.fetch_id, c.symbol, c.requested_at, c.status,
       CAST(coalesce(n.n_entries, 0) AS INTEGER) AS n_entries,
       CAST(coalesce(n.n_bars, 0) AS INTEGER) AS n_bars
FROM c LEFT JOIN n USING (fetch_id)
"""

INGEST_DAILY_PAYLOADS_SQL = f"""
WITH e AS ({PAYLOAD_ENTRIES})
SELECT symbol, ts, open, high, low, close, volume, fetch_id, requested_at
FROM e WHERE {VALID_RULE}
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY requested_at DESC, fetch_id DESC,
                           open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
"""

MERGE_BAR_SOURCES_SQL = f"""
WITH e AS ({PAYLOAD_ENTRIES}),
cand AS (
  SELECT symbol, ts, open, high, low, close, volume, 'landed' AS source, 1 AS rnk, fetch_id,
         fetched_at AS observed_at FROM ({VALID_LANDED}) l
  UNION ALL
  SELECT symbol, ts, open, high, low, close, volume, 'payload' AS source, 0 AS rnk, fetch_id,
         requested_at AS observed_at FROM e WHERE {VALID_RULE}
)
SELECT symbol, ts, open, high, low, close, volume, source, fetch_id, observed_at
FROM cand
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY observed_at DESC, rnk DESC, fetch_id DESC,
                           open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
"""
