"""DuckDB statements that state what the request and series checks return."""

from barsmith.sources.landed_sql import BARS_CTE

CANON = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"

CHECKED_RUNS = f"""
  SELECT r.*, CASE
    WHEN s.symbol IS NULL THEN 'unlisted_symbol'
    WHEN app IS NULL OR app NOT IN ('analysis', 'multi_horizon', 'sequence', 'close_sequence', 'long_horizon') THEN 'bad_app'
    WHEN NOT coalesce(CASE
        WHEN app = 'analysis' AND task = 'Regression' THEN model IN ('Linear Regression', 'Ridge Regression',
             'Lasso Regression', 'ElasticNet', 'Decision Tree', 'Random Forest', 'XGBoost', 'SVR', 'KNN')
        WHEN app = 'analysis' AND task = 'Classification' THEN model IN ('Logistic Regression', 'Decision Tree',
             'Random Forest', 'XGBoost', 'SVM', 'KNN', 'Gaussian Naive Bayes')
        WHEN app = 'multi_horizon' THEN model IN ('Linear Regression', 'Ridge Regression', 'Lasso Regression',
             'ElasticNet', 'Random Forest')
        WHEN app IN ('sequence', 'close_sequence', 'long_horizon') THEN model = 'LSTM'
      END, false) THEN 'bad_model'
    WHEN NOT coalesce(CASE WHEN app = 'long_horizon' THEN n_days BETWEEN 30 AND 365
                           ELSE n_days BETWEEN 1 AND 30 END, false) THEN 'bad_horizon'
    WHEN NOT coalesce(n_features BETWEEN 5 AND 50, false) THEN 'bad_features'
    WHEN NOT coalesce(test_size BETWEEN 0.1 AND 0.4, false) THEN 'bad_test_size'
    WHEN app IN ('analysis', 'multi_horizon') AND NOT coalesce(
         lag_periods IS NOT NULL
         AND len(list_filter(lag_periods, lambda x: x IS NULL OR x NOT IN (1, 2, 3, 5, 10))) = 0
         AND len(list_distinct(lag_periods)) = len(lag_periods), false) THEN 'bad_lags'
    WHEN app IN ('sequence', 'close_sequence', 'long_horizon')
         AND NOT coalesce(sequence_length BETWEEN 30 AND 120, false) THEN 'bad_sequence'
    WHEN params IS NOT NULL AND NOT coalesce(
         (params.alpha IS NULL OR params.alpha BETWEEN 0.01 AND 10)
         AND (params.l1_ratio IS NULL OR params.l1_ratio BETWEEN 0 AND 1)
         AND (params.n_estimators IS NULL OR params.n_estimators BETWEEN 50 AND 500)
         AND (params.max_depth IS NULL OR params.max_depth BETWEEN 3 AND 20)
         AND (params.learning_rate IS NULL OR params.learning_rate BETWEEN 0.01 AND 0.3)
         AND (params.n_neighbors IS NULL OR params.n_neighbors BETWEEN 3 AND 20), false) THEN 'bad_params'
    ELSE 'ok' END AS status
  FROM (SELECT * EXCLUDE (symbol), {CANON} AS symbol FROM runs
        QUALIFY row_number() OVER (PARTITION BY run_id) = 1) r
  LEFT JOIN (SELECT DISTINCT {CANON} AS symbol FROM symbols) s USING (symbol)
"""

VALIDATE_RUNS_SQL = f"SELECT run_id, symbol, app, model, status FROM ({CHECKED_RUNS}) c"

VALIDATE_SERIES_SQL = f"""
WITH {BARS_CTE},
w AS (SELECT DISTINCT {CANON} AS symbol FROM runs),
l AS (SELECT DISTINCT {CANON} AS symbol FROM symbols),
st AS (SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts FROM bars GROUP BY symbol)
SELECT w.symbol, coalesce(st.n_bars, 0) AS n_bars, st.first_ts, st.last_ts,
       CASE WHEN l.symbol IS NULL THEN 'unlisted' WHEN coalesce(st.n_bars, 0) = 0 THEN 'no_data'
            WHEN st.n_bars < 60 THEN 'too_short' ELSE 'ok' END AS status
FROM w LEFT JOIN l USING (symbol) LEFT JOIN st USING (symbol)
"""

SCAN_BARS_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume FROM bars
WHERE symbol IN (SELECT {CANON} FROM runs)
"""
