"""DuckDB statement of every state of every bar, from the state known after each landing."""

from barsmith.sources.landed_sql import VALID_LANDED

BAR_VERSIONS_SQL = f"""
WITH valid AS ({VALID_LANDED}),
moments AS (SELECT DISTINCT symbol, ts, landed_at FROM valid),
states AS (
  SELECT m.symbol, m.ts, m.landed_at, arg_max(
    struct_pack(open := v.open, high := v.high, low := v.low, close := v.close, volume := v.volume),
    (v.fetched_at, v.fetch_id, v.open, v.high, v.low, v.close, v.volume)) AS state
  FROM moments m JOIN valid v ON v.symbol = m.symbol AND v.ts = m.ts AND v.landed_at <= m.landed_at GROUP BY ALL),
changes AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol, ts ORDER BY landed_at))
SELECT symbol, ts, state.open AS open, state.high AS high, state.low AS low, state.close AS close, state.volume AS volume,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY symbol, ts ORDER BY landed_at) AS valid_to
FROM changes
"""
