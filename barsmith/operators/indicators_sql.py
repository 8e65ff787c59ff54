"""DuckDB statements that state what the basic indicators return, used to test them.

Adjusted exponential means are written in closed form,
``sum(x[j] * b^-j) / sum(b^-j)`` over the rows so far, which is exact for the series
lengths of the test tables (b^-n stays finite for n below about 3,000 rows).
"""

from barsmith.sources.landed_sql import BARS_CTE


def div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END)"


def roll(fn: str, x: str, n: int) -> str:
    frame = f"(PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({x}) OVER {frame} = {n} THEN {fn}({x}) OVER {frame} END)"


RUN = "(PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
SER = "(PARTITION BY symbol ORDER BY ts)"


def adjusted_ema(x: str, span: int) -> str:
    inv = 1.0 / (1.0 - 2.0 / (span + 1.0))
    w = f"pow({inv!r}, rn)"
    return f"(sum({x} * {w}) OVER {RUN} / sum({w}) OVER {RUN})"


def basic_unfilled_cte(source_filter: str = "TRUE") -> str:
    return f"""
{BARS_CTE},
src AS (SELECT * FROM bars WHERE {source_filter}),
b0 AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER {SER} AS rn,
         coalesce(close - lag(close) OVER {SER}, 0.0) AS d,
         greatest(high - low, abs(high - lag(close) OVER {SER}), abs(low - lag(close) OVER {SER})) AS tr0,
         lag(close) OVER {SER} AS prev_close
  FROM src
),
b1 AS (
  SELECT *,
    {div('high - low', 'close')} * 100 AS hl_pct,
    {div('close - open', 'open')} * 100 AS co_pct,
    {roll('avg', 'close', 5)} AS ma_5, {roll('avg', 'close', 10)} AS ma_10,
    {roll('avg', 'close', 20)} AS ma_20, {roll('avg', 'close', 50)} AS ma_50,
    {adjusted_ema('close', 12)} AS ema_12, {adjusted_ema('close', 26)} AS ema_26,
    {roll('avg', 'greatest(d, 0)', 14)} AS g14, {roll('avg', 'greatest(-d, 0)', 14)} AS l14,
    {roll('stddev_samp', 'close', 20)} AS sd20,
    {roll('stddev_samp', 'close', 10)} AS volatility_10,
    {roll('stddev_samp', 'close', 30)} AS volatility_30,
    {roll('min', 'low', 14)} AS ll14, {roll('max', 'high', 14)} AS hh14,
    {roll('min', 'low', 30)} AS ll30, {roll('max', 'high', 30)} AS hh30,
    {div('close', 'lag(close, 5) OVER ' + SER)} - 1 AS momentum_5,
    {div('close', 'lag(close, 10) OVER ' + SER)} - 1 AS momentum_10,
    {div('close', 'lag(close, 20) OVER ' + SER)} - 1 AS momentum_20,
    {roll('avg', 'volume', 10)} AS volume_ma_10,
    {roll('avg', 'tr0', 14)} AS atr,
    CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
    CAST(day(ts) AS INTEGER) AS day_of_month
  FROM b0
),
b2 AS (
  SELECT *, ema_12 - ema_26 AS macd,
    {div('close', 'ma_5')} AS ma_5_ratio, {div('close', 'ma_10')} AS ma_10_ratio,
    {div('close', 'ma_20')} AS ma_20_ratio, {div('close', 'ma_50')} AS ma_50_ratio,
    {div('100 * g14', 'g14 + l14')} AS rsi,
    ma_20 AS bb_middle, ma_20 + 2 * sd20 AS bb_upper, ma_20 - 2 * sd20 AS bb_lower,
    {div('close - ll14', 'hh14 - ll14')} AS price_position_14,
    {div('close - ll30', 'hh30 - ll30')} AS price_position_30,
    {div('volume', 'volume_ma_10')} AS volume_ratio,
    -100 * {div('hh14 - close', 'hh14 - ll14')} AS williams_r
  FROM b1
),
feat AS (
  SELECT *, {adjusted_ema('macd', 9)} AS macd_signal,
    {div('bb_upper - bb_lower', 'bb_middle')} AS bb_width,
    {div('close - bb_lower', 'bb_upper - bb_lower')} AS bb_position,
    100 * price_position_14 AS stoch_k,
    {roll('avg', '100 * price_position_14', 3)} AS stoch_d
  FROM b2
)
"""


BASIC_UNFILLED_CTE = basic_unfilled_cte()

BAR_ATTRIBUTES_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, {div('high - low', 'close')} * 100 AS hl_pct,
       {div('close - open', 'open')} * 100 AS co_pct,
       CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day_of_month
FROM bars
"""

MOVING_AVERAGE_FEATURES_SQL = f"""
WITH {BASIC_UNFILLED_CTE}
SELECT symbol, ts, ma_5, ma_10, ma_20, ma_50, ma_5_ratio, ma_10_ratio, ma_20_ratio, ma_50_ratio,
       ema_12, ema_26, macd, macd_signal, macd - macd_signal AS macd_histogram
FROM feat
"""

OSCILLATOR_FEATURES_SQL = f"""
WITH {BASIC_UNFILLED_CTE}
SELECT symbol, ts, rsi, price_position_14, price_position_30, stoch_k, stoch_d, williams_r
FROM feat
"""

VOLATILITY_FEATURES_SQL = f"""
WITH {BASIC_UNFILLED_CTE}
SELECT symbol, ts, bb_middle, bb_upper, bb_lower, bb_width, bb_position,
       volatility_10, volatility_30, atr
FROM feat
"""

MOMENTUM_FEATURES_SQL = f"""
WITH {BASIC_UNFILLED_CTE}
SELECT symbol, ts, momentum_5, momentum_10, momentum_20, volume_ma_10, volume_ratio
FROM feat
"""

BASIC_COLUMNS = [
    "open", "high", "low", "close", "volume", "hl_pct", "co_pct",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_5_ratio", "ma_10_ratio", "ma_20_ratio", "ma_50_ratio",
    "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi",
    "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_position",
    "volatility_10", "volatility_30", "price_position_14", "price_position_30",
    "momentum_5", "momentum_10", "momentum_20", "volume_ma_10", "volume_ratio",
    "stoch_k", "stoch_d", "williams_r", "atr", "day_of_week", "month", "day_of_month",
]

_FILL = ",\n       ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER {RUN}, "
    f"first_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in BASIC_COLUMNS)

BASIC_FEATURE_TABLE_SQL = f"""
WITH {BASIC_UNFILLED_CTE},
unfilled AS (SELECT *, macd - macd_signal AS macd_histogram FROM feat)
SELECT symbol, ts,
       {_FILL}
FROM unfilled
"""

LAG_FEATURES_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, close,
""" + ",\n".join(
    f"  lag(close, {k}) OVER {SER} AS close_lag_{k}, close - lag(close, {k}) OVER {SER} AS close_diff_{k}, "
    f"{div('close', f'lag(close, {k}) OVER {SER}')} - 1 AS close_pct_change_{k}"
    for k in (1, 2, 3)) + "\nFROM bars"

DAILY_RETURNS_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, ret FROM (
  SELECT symbol, ts, {div('close', f'lag(close) OVER {SER}')} - 1 AS ret,
         lag(close) OVER {SER} AS prev FROM bars) t
WHERE prev IS NOT NULL
"""

SYMBOL_SCREEN_SQL = f"""
WITH {BASIC_UNFILLED_CTE}
SELECT symbol, ts, close, ma_20, bb_position, rsi FROM feat
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""

CUSTOM_COLUMNS = [
    "open", "high", "low", "close", "volume", "hl_pct", "co_pct",
    "ma_5", "ma_10", "ma_20", "ma_50", "ma_5_ratio", "ma_10_ratio", "ma_20_ratio", "ma_50_ratio",
    "volatility_10", "volatility_30", "price_position_14", "price_position_30",
    "momentum_5", "momentum_10", "momentum_20", "volume_ma_10", "volume_ratio",
    "day_of_week", "month", "day_of_month",
]

CUSTOM_FEATURE_TABLE_SQL = f"""
WITH {basic_unfilled_cte('volume <> 0')}
SELECT symbol, ts,
       """ + ",\n       ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER {RUN}, "
    f"first_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in CUSTOM_COLUMNS) + "\nFROM feat"
