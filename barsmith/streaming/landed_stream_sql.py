"""DuckDB statements that state what the streams hold once the whole table is consumed."""

from barsmith.sources.landed_sql import BARS_CTE, LATEST_VALID_BARS

STREAM_LANDED_BARS_SQL = LATEST_VALID_BARS

STREAM_LATEST_CLOSE_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, max(ts) AS last_ts, arg_max(close, ts) AS close, arg_max(volume, ts) AS volume,
       count(*) AS n_bars
FROM bars GROUP BY symbol
"""
