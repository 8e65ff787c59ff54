"""DuckDB statement of the missing trading days of each listed symbol, from pairs of symbols and days."""

from barsmith.sources.payloads_sql import MERGE_BAR_SOURCES_SQL

BACKFILL_PLAN_SQL = f"""
WITH bars AS (SELECT DISTINCT symbol, ts FROM ({MERGE_BAR_SOURCES_SQL}) m),
listed AS (SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS key FROM symbols),
calendar AS (SELECT DISTINCT exchange, ts FROM listed JOIN bars ON bars.symbol = key),
expected AS (
  SELECT l.symbol, l.key, c.ts, row_number() OVER (PARTITION BY l.symbol ORDER BY c.ts DESC) AS age
  FROM listed l JOIN calendar c ON c.exchange = l.exchange AND c.ts >= l.listed_on
   AND (l.delisted_on IS NULL OR c.ts < l.delisted_on)),
gaps AS (
  SELECT e.symbol, count(*) AS expected_days, count(*) FILTER (b.ts IS NULL) AS missing_days,
         min(e.ts) FILTER (b.ts IS NULL) AS first_missing, max(e.ts) FILTER (b.ts IS NULL) AS last_missing,
         max(e.age) FILTER (b.ts IS NULL) AS oldest
  FROM expected e LEFT JOIN bars b ON b.symbol = e.key AND b.ts = e.ts GROUP BY e.symbol)
SELECT l.symbol, l.exchange, coalesce(expected_days, 0) AS expected_days, coalesce(missing_days, 0) AS missing_days,
       first_missing, last_missing,
       CASE WHEN coalesce(missing_days, 0) = 0 THEN 'none' WHEN oldest <= 100 THEN 'compact' ELSE 'full' END AS fetch
FROM listed l LEFT JOIN gaps g ON g.symbol = l.symbol
"""
