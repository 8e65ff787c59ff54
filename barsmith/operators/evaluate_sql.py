"""DuckDB statements that state what the evaluations of the model-free forecasts return."""

from barsmith.operators.indicators_sql import SER, roll
from barsmith.operators.profile_sql import SPLIT_CTE

REG_PREDS_CTE = f"""
{SPLIT_CTE},
f AS (SELECT symbol, ts, split, {roll('avg', 'close', 5)} AS prediction,
             [lead(close, 1) OVER {SER}, lead(close, 2) OVER {SER}, lead(close, 3) OVER {SER},
              lead(close, 4) OVER {SER}, lead(close, 5) OVER {SER}] AS ys
      FROM sp),
preds AS (SELECT symbol, ts, split, CAST(h AS INTEGER) AS horizon, ys[h] AS label, prediction
          FROM f, range(1, 6) r(h) WHERE prediction IS NOT NULL AND ys[h] IS NOT NULL)
"""

METRIC_AGGS = """
  avg((label - prediction) * (label - prediction)) AS mse, avg(abs(label - prediction)) AS mae,
  sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
  CASE WHEN var_pop(label) <> 0 THEN 1 - avg((label - prediction) * (label - prediction)) / var_pop(label) END AS r2,
  100 * avg(abs(label - prediction) / abs(CASE WHEN label = 0 THEN 1e-8 ELSE label END)) AS mape
"""

REGRESSION_METRICS_SQL = f"""
WITH {REG_PREDS_CTE}
SELECT symbol, split, {METRIC_AGGS}, count(*) AS n FROM preds WHERE horizon = 1 GROUP BY symbol, split
"""

HM_CTE = f"""
{REG_PREDS_CTE},
hm AS (SELECT symbol, split, horizon, {METRIC_AGGS}, count(*) AS n_samples, 1 AS n_predictors
       FROM preds GROUP BY symbol, split, horizon)
"""

HORIZON_METRICS_SQL = f"WITH {HM_CTE} SELECT * FROM hm"

OVERALL_CTE = f"""
{HM_CTE},
om AS (
  SELECT symbol, split, avg(mape) AS mean_mape, avg(r2) AS mean_r2, avg(rmse) AS mean_rmse,
         greatest(0, 100 - avg(mape)) AS accuracy,
         coalesce(avg(CASE WHEN n_samples > n_predictors + 1 AND r2 IS NOT NULL
                           THEN 1 - (1 - r2) * (n_samples - 1) / (n_samples - n_predictors - 1) END), 0)
           AS adjusted_r2
  FROM hm GROUP BY symbol, split)
"""

OVERALL_HORIZON_METRICS_SQL = f"WITH {OVERALL_CTE} SELECT * FROM om"

RESIDUALS_SQL = f"""
WITH {REG_PREDS_CTE}
SELECT symbol, ts, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) AS INTEGER) AS position,
       label AS actual, prediction AS predicted, label - prediction AS residual
FROM preds WHERE horizon = 1 AND split = 'test'
"""

LAST_PREDICTION_SIGNAL_SQL = f"""
WITH {REG_PREDS_CTE}
SELECT symbol, ts, label, prediction,
       CASE WHEN prediction > label THEN 'upward' WHEN prediction < label THEN 'downward' ELSE 'stagnant' END AS signal
FROM preds WHERE horizon = 1 AND split = 'test'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""

CONFIDENCE_RATING_SQL = f"""
WITH {OVERALL_CTE}
SELECT symbol, least(95, greatest(60, accuracy)) AS confidence,
       CASE WHEN mean_mape < 5 THEN 'High' WHEN mean_mape < 10 THEN 'Medium' ELSE 'Low' END AS level,
       CASE WHEN mean_mape < 5 THEN 'excellent' WHEN mean_mape < 10 THEN 'good' ELSE 'moderate' END AS quality,
       CASE WHEN mean_r2 > 0.8 THEN 'strong' WHEN mean_r2 > 0.6 THEN 'decent' ELSE 'caution' END AS r2_note
FROM om WHERE split = 'test'
"""

CLS_PREDS_CTE = f"""
{SPLIT_CTE},
cp AS (SELECT symbol, ts, split,
              coalesce(CAST(close > lag(close) OVER {SER} AS INTEGER), 0) AS prediction,
              lead(close) OVER {SER} AS fut, close FROM sp),
cls AS (SELECT symbol, ts, split, CAST(fut > close AS INTEGER) AS label, prediction FROM cp WHERE fut IS NOT NULL)
"""

CLASSIFICATION_ACCURACY_SQL = f"""
WITH {CLS_PREDS_CTE}
SELECT symbol, split, count(*) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy
FROM cls GROUP BY symbol, split
"""

CELLS_CTE = f"""
{CLS_PREDS_CTE},
cells AS (SELECT symbol, split,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS c00, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS c01,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS c10, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS c11
  FROM cls GROUP BY symbol, split)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {CELLS_CTE}
SELECT symbol, split, 0 AS actual, 0 AS predicted, c00 AS count FROM cells UNION ALL
SELECT symbol, split, 0, 1, c01 FROM cells UNION ALL
SELECT symbol, split, 1, 0, c10 FROM cells UNION ALL
SELECT symbol, split, 1, 1, c11 FROM cells
"""


def _sd(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / ({d}) END)"


CLASSIFICATION_REPORT_SQL = f"""
WITH {CELLS_CTE},
pc AS (
  SELECT symbol, split,
    {_sd('c00', 'c00 + c10')} AS p0, {_sd('c00', 'c00 + c01')} AS r0, c00 + c01 AS s0,
    {_sd('c11', 'c11 + c01')} AS p1, {_sd('c11', 'c11 + c10')} AS r1, c11 + c10 AS s1
  FROM cells),
pf AS (SELECT *, {_sd('2 * p0 * r0', 'p0 + r0')} AS f0, {_sd('2 * p1 * r1', 'p1 + r1')} AS f1 FROM pc)
SELECT symbol, split, '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM pf UNION ALL
SELECT symbol, split, '1', p1, r1, f1, s1 FROM pf UNION ALL
SELECT symbol, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM pf UNION ALL
SELECT symbol, split, 'weighted avg', {_sd('p0 * s0 + p1 * s1', 's0 + s1')}, {_sd('r0 * s0 + r1 * s1', 's0 + s1')},
       {_sd('f0 * s0 + f1 * s1', 's0 + s1')}, s0 + s1 FROM pf
"""

SCORES_CTE = f"""
{REG_PREDS_CTE},
{CLS_PREDS_CTE.replace(SPLIT_CTE, '').strip().lstrip(',')},
rm AS (SELECT symbol, {METRIC_AGGS} FROM preds WHERE horizon = 1 AND split = 'test' GROUP BY symbol),
ca AS (SELECT symbol, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM cls WHERE split = 'test' GROUP BY symbol),
sc AS (SELECT symbol, 'Regression' AS task, r2 AS score FROM rm UNION ALL
       SELECT symbol, 'Classification', accuracy FROM ca)
"""

PERFORMANCE_RATING_SQL = f"""
WITH {SCORES_CTE}
SELECT symbol, task, score,
       CASE WHEN score > 0.8 THEN 'Excellent' WHEN score > 0.6 THEN 'Good' ELSE 'Moderate' END AS rating,
       CASE WHEN task = 'Classification' AND score - 0.5 > 0 THEN score - 0.5 END AS edge
FROM sc
"""

MODEL_ADVICE_SQL = f"""
WITH {SCORES_CTE}
SELECT symbol, task, list_filter([
         CASE WHEN task = 'Regression' AND (score IS NULL OR score < 0.6) THEN 'low_r2' END,
         CASE WHEN task = 'Classification' AND score < 0.7 THEN 'low_accuracy' END,
         CASE WHEN task = 'Classification' AND score > 0.7 THEN 'good_accuracy' END], lambda x: x IS NOT NULL)
       AS advice
FROM sc
"""
