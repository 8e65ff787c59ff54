"""DuckDB statements that state what the extended indicators return, used to test them.

Constant-coefficient recurrences are written in closed form over the rows so far
(exact for the series lengths of the test tables); the adaptive
moving average, whose coefficient varies, is a recursive CTE.
"""

from barsmith.operators.indicators_sql import RUN, SER, div, roll
from barsmith.sources.landed_sql import BARS_CTE


def smoothed(x: str, alpha: float, min_count: int) -> str:
    """E/R(x): seeded with the first non-null x, NULL before ``min_count`` non-null values.

    Inputs are NULL only on leading rows here, so row numbers serve as exponents:
    ``y[t] = a * sum(b^(t-j) x[j]) + b^(t-t0+1) x[t0]`` over j >= t0, the seed row.
    """
    b = 1.0 - alpha
    whole = "(PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    t0 = f"min(CASE WHEN {x} IS NOT NULL THEN rn END) OVER (PARTITION BY symbol)"
    x0 = f"first_value({x} IGNORE NULLS) OVER {whole}"
    body = (f"pow({b!r}, rn) * ({alpha!r} * sum(coalesce({x}, 0.0) * pow({1.0 / b!r}, rn)) OVER {RUN}) "
            f"+ pow({b!r}, rn - {t0} + 1) * {x0}")
    return f"(CASE WHEN count({x}) OVER {RUN} >= {min_count} THEN {body} END)"


def ewm(span: int) -> float:
    return 2.0 / (span + 1.0)


BASE_CTE = f"""
{BARS_CTE},
b0 AS (SELECT *, row_number() OVER {SER} AS rn, lag(close) OVER {SER} AS pc, lag(high) OVER {SER} AS ph,
              lag(low) OVER {SER} AS pl, lag(volume) OVER {SER} AS pv,
              (high + low + close) / 3 AS tp,
              greatest(high - low, abs(high - lag(close) OVER {SER}), abs(low - lag(close) OVER {SER})) AS tr
       FROM bars)
"""

VOLUME_FLOW_INDICATORS_SQL = f"""
WITH {BASE_CTE},
v1 AS (SELECT *, CASE WHEN high = low THEN 0.0 ELSE volume * ((close - low) - (high - close)) / (high - low) END AS mfv,
              {div('close', 'pc')} - 1 AS r FROM b0)
SELECT symbol, ts, sum(mfv) OVER {RUN} AS volume_adi,
       sum(CASE WHEN close < pc THEN -volume ELSE volume END) OVER {RUN} AS volume_obv,
       sum(coalesce(volume * r, 0.0)) OVER {RUN} AS volume_vpt,
       1000 * exp(sum(CASE WHEN volume < pv THEN ln(1 + r) ELSE 0.0 END) OVER {RUN}) AS volume_nvi,
       {div(roll('sum', 'mfv', 20), roll('sum', 'volume', 20))} AS volume_cmf
FROM v1
"""

VOLUME_PRESSURE_INDICATORS_SQL = f"""
WITH {BASE_CTE},
p1 AS (SELECT *, (close - pc) * volume AS fi,
              CASE WHEN tp > lag(tp) OVER {SER} THEN tp * volume ELSE 0.0 END AS pos,
              CASE WHEN tp < lag(tp) OVER {SER} THEN tp * volume ELSE 0.0 END AS neg,
              {div('1e8 * ((high - ph) + (low - pl)) * (high - low)', '2 * volume')} AS volume_em,
              tp * volume AS tpv FROM b0)
SELECT symbol, ts, {smoothed('fi', ewm(13), 13)} AS volume_fi,
       {div('100 * ' + roll('sum', 'pos', 14), roll('sum', 'pos', 14) + ' + ' + roll('sum', 'neg', 14))} AS volume_mfi,
       volume_em, {roll('avg', 'volume_em', 14)} AS volume_sma_em,
       {div(roll('sum', 'tpv', 14), roll('sum', 'volume', 14))} AS volume_vwap
FROM p1
"""

CHANNEL_INDICATORS_SQL = f"""
WITH {BASE_CTE},
c1 AS (SELECT *, {roll('avg', 'close', 20)} AS bbm, {roll('stddev_pop', 'close', 20)} AS sd,
              {roll('avg', 'tr', 10)} AS tr10, {roll('avg', 'tp', 10)} AS kcm,
              {roll('avg', 'high - low', 10)} AS hl10 FROM b0),
c2 AS (SELECT *, max(CASE WHEN rn = 10 THEN tr10 END) OVER (PARTITION BY symbol) AS seed FROM c1)
SELECT symbol, ts, bbm AS volatility_bbm, bbm + 2 * sd AS volatility_bbh, bbm - 2 * sd AS volatility_bbl,
       {div('(bbm + 2 * sd) - (bbm - 2 * sd)', 'bbm')} * 100 AS volatility_bbw,
       CASE WHEN rn >= 10 THEN pow(0.9, rn) * (seed * pow(1 / 0.9, 10)
            + sum(CASE WHEN rn > 10 THEN tr / 10 * pow(1 / 0.9, rn) ELSE 0.0 END) OVER {RUN}) END AS volatility_atr,
       kcm AS volatility_kcm, kcm + hl10 AS volatility_kch, kcm - hl10 AS volatility_kcl
FROM c2
"""

TREND_INDICATORS_SQL = f"""
WITH {BASE_CTE},
t1 AS (SELECT *, {smoothed('close', ewm(12), 12)} AS ef, {smoothed('close', ewm(26), 26)} AS es,
              {smoothed('close', ewm(15), 15)} AS x1 FROM b0),
t2 AS (SELECT *, ef - es AS macd, {smoothed('x1', ewm(15), 15)} AS x2 FROM t1),
t3 AS (SELECT *, {smoothed('macd', ewm(9), 9)} AS sig, {smoothed('x2', ewm(15), 15)} AS x3 FROM t2)
SELECT symbol, ts, macd AS trend_macd, sig AS trend_macd_signal, macd - sig AS trend_macd_diff,
       {roll('avg', 'close', 12)} AS trend_sma_fast, {roll('avg', 'close', 26)} AS trend_sma_slow,
       ef AS trend_ema_fast, es AS trend_ema_slow, 100 * ({div('x3', f'lag(x3) OVER {SER}')} - 1) AS trend_trix
FROM t3
"""

DIRECTIONAL_INDICATORS_SQL = f"""
WITH {BASE_CTE},
d1 AS (SELECT *, high - ph AS up, pl - low AS dn, abs(high - pl) AS vp, abs(low - ph) AS vn FROM b0),
d2 AS (SELECT *, CASE WHEN up > dn AND up > 0 THEN up ELSE 0.0 END AS pdm,
              CASE WHEN dn > up AND dn > 0 THEN dn ELSE 0.0 END AS mdm FROM d1),
d3 AS (SELECT *, {smoothed('pdm', 1 / 14, 14)} AS p, {smoothed('mdm', 1 / 14, 14)} AS m FROM d2),
d4 AS (SELECT *, {div('100 * abs(p - m)', 'p + m')} AS dx FROM d3)
SELECT symbol, ts, {smoothed('dx', 1 / 14, 14)} AS trend_adx,
       {div(roll('sum', 'vp', 14), roll('sum', 'tr', 14))} AS trend_vortex_ind_pos,
       {div(roll('sum', 'vn', 14), roll('sum', 'tr', 14))} AS trend_vortex_ind_neg
FROM d4
"""

MOMENTUM_INDICATORS_SQL = f"""
WITH {BASE_CTE},
m1 AS (SELECT *, greatest(close - pc, 0.0) AS gain, greatest(pc - close, 0.0) AS loss, (high + low) / 2 AS mid FROM b0),
m2 AS (SELECT *, {smoothed('gain', 1 / 14, 14)} AS rg, {smoothed('loss', 1 / 14, 14)} AS rl,
              {smoothed('close', ewm(12), 12)} AS c12, {smoothed('close', ewm(26), 26)} AS c26,
              {smoothed('volume', ewm(12), 12)} AS v12, {smoothed('volume', ewm(26), 26)} AS v26 FROM m1),
m3 AS (SELECT *, {div('100 * rg', 'rg + rl')} AS rsi FROM m2)
SELECT symbol, ts, rsi AS momentum_rsi,
       {div('rsi - ' + roll('min', 'rsi', 14), roll('max', 'rsi', 14) + ' - ' + roll('min', 'rsi', 14))}
         AS momentum_stoch_rsi,
       100 * ({div('close', f'lag(close, 12) OVER {SER}')} - 1) AS momentum_roc,
       100 * {div('c12 - c26', 'c26')} AS momentum_ppo, 100 * {div('v12 - v26', 'v26')} AS momentum_pvo,
       {roll('avg', 'mid', 5)} - {roll('avg', 'mid', 34)} AS momentum_ao
FROM m3
"""

OSCILLATOR_INDICATORS_SQL = f"""
WITH RECURSIVE {BASE_CTE},
o1 AS (SELECT *, close - pc AS d, abs(close - pc) AS ad, close - least(low, coalesce(pc, low)) AS bp,
              abs(close - lag(close, 10) OVER {SER}) AS chg10 FROM b0),
o2 AS (SELECT *, {div(roll('sum', 'bp', 7), roll('sum', 'tr', 7))} AS a7,
              {div(roll('sum', 'bp', 14), roll('sum', 'tr', 14))} AS a14,
              {div(roll('sum', 'bp', 28), roll('sum', 'tr', 28))} AS a28,
              {roll('sum', 'ad', 10)} AS vol10,
              {smoothed('d', ewm(25), 25)} AS e1, {smoothed('ad', ewm(25), 25)} AS e1a,
              {roll('min', 'low', 14)} AS ll, {roll('max', 'high', 14)} AS hh FROM o1),
o3 AS (SELECT *, {smoothed('e1', ewm(13), 13)} AS e2, {smoothed('e1a', ewm(13), 13)} AS e2a,
              pow((CASE WHEN vol10 = 0 THEN 0.0 ELSE chg10 / vol10 END) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS k,
              100 * {div('close - ll', 'hh - ll')} AS stoch_k,
              -100 * {div('hh - close', 'hh - ll')} AS wr FROM o2),
kama(symbol, rn, y) AS (
  SELECT symbol, rn, close FROM o3 WHERE rn = 10
  UNION ALL
  SELECT o3.symbol, o3.rn, kama.y + o3.k * (o3.close - kama.y)
  FROM kama JOIN o3 ON o3.symbol = kama.symbol AND o3.rn = kama.rn + 1)
SELECT o3.symbol, ts, 100 * {div('e2', 'e2a')} AS momentum_tsi, 100 * (4 * a7 + 2 * a14 + a28) / 7 AS momentum_uo,
       kama.y AS momentum_kama, stoch_k AS momentum_stoch,
       {roll('avg', 'stoch_k', 3).replace('PARTITION BY symbol', 'PARTITION BY o3.symbol')} AS momentum_stoch_signal,
       wr AS momentum_wr
FROM o3 LEFT JOIN kama ON kama.symbol = o3.symbol AND kama.rn = o3.rn
"""
