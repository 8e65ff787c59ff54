"""Queries whose result a DuckDB statement states: (name, job, statement, key columns)."""

from barsmith.operators import evaluate_sql as esql
from barsmith.operators import extended_sql as xsql
from barsmith.operators import indicators_sql as isql
from barsmith.operators import profile_sql as psql
from barsmith.operators import selection_sql as ssql
from barsmith.plans import jobs
from barsmith.sources import gaps_sql, landed_sql, payloads_sql, requests_sql, versions_sql
from barsmith.streaming import landed_stream_sql

SK = ["symbol", "ts"]

CASES = [
    ("ingest_landed_bars", jobs.ingest_landed_bars, landed_sql.INGEST_LANDED_BARS_SQL, SK),
    ("ingest_rejects", jobs.ingest_rejects, landed_sql.INGEST_REJECTS_SQL,
     ["fetch_id", "symbol", "ts", "open", "high", "low", "close", "volume", "fetched_at", "landed_at"]),
    ("ingest_daily_payloads", jobs.ingest_daily_payloads, payloads_sql.INGEST_DAILY_PAYLOADS_SQL, SK),
    ("payload_status", jobs.payload_status, payloads_sql.PAYLOAD_STATUS_SQL, ["fetch_id"]),
    ("merge_bar_sources", jobs.merge_bar_sources, payloads_sql.MERGE_BAR_SOURCES_SQL, SK),
    ("validate_runs", jobs.validate_runs, requests_sql.VALIDATE_RUNS_SQL, ["run_id"]),
    ("validate_series", jobs.validate_series, requests_sql.VALIDATE_SERIES_SQL, ["symbol"]),
    ("scan_bars", jobs.scan_bars, requests_sql.SCAN_BARS_SQL, SK),
    ("bar_attributes", jobs.bar_attributes, isql.BAR_ATTRIBUTES_SQL, SK),
    ("moving_average_features", jobs.moving_average_features, isql.MOVING_AVERAGE_FEATURES_SQL, SK),
    ("oscillator_features", jobs.oscillator_features, isql.OSCILLATOR_FEATURES_SQL, SK),
    ("volatility_features", jobs.volatility_features, isql.VOLATILITY_FEATURES_SQL, SK),
    ("momentum_features", jobs.momentum_features, isql.MOMENTUM_FEATURES_SQL, SK),
    ("basic_feature_table", jobs.basic_feature_table, isql.BASIC_FEATURE_TABLE_SQL, SK),
    ("custom_feature_table", jobs.custom_feature_table, isql.CUSTOM_FEATURE_TABLE_SQL, SK),
    ("lag_features", jobs.lag_features, isql.LAG_FEATURES_SQL, SK),
    ("daily_returns", jobs.daily_returns, isql.DAILY_RETURNS_SQL, SK),
    ("symbol_screen", jobs.symbol_screen, isql.SYMBOL_SCREEN_SQL, ["symbol"]),
    ("series_overview", jobs.series_overview, psql.SERIES_OVERVIEW_SQL, ["symbol"]),
    ("missing_counts", jobs.missing_counts, psql.MISSING_COUNTS_SQL, ["symbol", "column_name"]),
    ("summary_stats", jobs.summary_stats, psql.SUMMARY_STATS_SQL, ["symbol", "column_name"]),
    ("diff_summary", jobs.diff_summary, psql.DIFF_SUMMARY_SQL, ["symbol", "column_name"]),
    ("price_histogram", jobs.price_histogram, psql.PRICE_HISTOGRAM_SQL, ["symbol", "bin"]),
    ("returns_histogram", jobs.returns_histogram, psql.RETURNS_HISTOGRAM_SQL, ["symbol", "bin"]),
    ("risk_metrics", jobs.risk_metrics, psql.RISK_METRICS_SQL, ["symbol"]),
    ("top_sharpe_symbols", jobs.top_sharpe_symbols, psql.TOP_SHARPE_SYMBOLS_SQL, ["rank"]),
    ("last_bars", jobs.last_bars, psql.LAST_BARS_SQL, SK),
    ("trailing_period_bars", jobs.trailing_period_bars, psql.TRAILING_PERIOD_BARS_SQL, SK),
    ("temporal_split", jobs.temporal_split, psql.TEMPORAL_SPLIT_SQL, SK),
    ("context_split", jobs.context_split, psql.CONTEXT_SPLIT_SQL, SK),
    ("validation_split", jobs.validation_split, psql.VALIDATION_SPLIT_SQL, SK),
    ("direction_labels", jobs.direction_labels, psql.DIRECTION_LABELS_SQL, SK),
    ("horizon_targets", jobs.horizon_targets, psql.HORIZON_TARGETS_SQL, ["symbol", "ts", "horizon"]),
    ("close_lookback_samples", jobs.close_lookback_samples, psql.CLOSE_LOOKBACK_SAMPLES_SQL, SK),
    ("minmax_scaled", jobs.minmax_scaled, psql.MINMAX_SCALED_SQL, SK),
    ("forecast_calendar", jobs.forecast_calendar, psql.FORECAST_CALENDAR_SQL, ["symbol", "horizon"]),
    ("regression_metrics", jobs.regression_metrics, esql.REGRESSION_METRICS_SQL, ["symbol", "split"]),
    ("horizon_metrics", jobs.horizon_metrics, esql.HORIZON_METRICS_SQL, ["symbol", "split", "horizon"]),
    ("overall_horizon_metrics", jobs.overall_horizon_metrics, esql.OVERALL_HORIZON_METRICS_SQL, ["symbol", "split"]),
    ("residuals", jobs.residuals, esql.RESIDUALS_SQL, SK),
    ("last_prediction_signal", jobs.last_prediction_signal, esql.LAST_PREDICTION_SIGNAL_SQL, ["symbol"]),
    ("confidence_rating", jobs.confidence_rating, esql.CONFIDENCE_RATING_SQL, ["symbol"]),
    ("classification_accuracy", jobs.classification_accuracy, esql.CLASSIFICATION_ACCURACY_SQL, ["symbol", "split"]),
    ("confusion_matrix", jobs.confusion_matrix, esql.CONFUSION_MATRIX_SQL, ["symbol", "split", "actual", "predicted"]),
    ("classification_report", jobs.classification_report, esql.CLASSIFICATION_REPORT_SQL,
     ["symbol", "split", "class_name"]),
    ("performance_rating", jobs.performance_rating, esql.PERFORMANCE_RATING_SQL, ["symbol", "task"]),
    ("model_advice", jobs.model_advice, esql.MODEL_ADVICE_SQL, ["symbol", "task"]),
    ("volume_flow_indicators", jobs.volume_flow_indicators, xsql.VOLUME_FLOW_INDICATORS_SQL, SK),
    ("volume_pressure_indicators", jobs.volume_pressure_indicators, xsql.VOLUME_PRESSURE_INDICATORS_SQL, SK),
    ("channel_indicators", jobs.channel_indicators, xsql.CHANNEL_INDICATORS_SQL, SK),
    ("trend_indicators", jobs.trend_indicators, xsql.TREND_INDICATORS_SQL, SK),
    ("directional_indicators", jobs.directional_indicators, xsql.DIRECTIONAL_INDICATORS_SQL, SK),
    ("momentum_indicators", jobs.momentum_indicators, xsql.MOMENTUM_INDICATORS_SQL, SK),
    ("oscillator_indicators", jobs.oscillator_indicators, xsql.OSCILLATOR_INDICATORS_SQL, SK),
    ("stream_landed_bars", jobs.stream_landed_bars, landed_stream_sql.STREAM_LANDED_BARS_SQL, SK),
    ("stream_latest_close", jobs.stream_latest_close, landed_stream_sql.STREAM_LATEST_CLOSE_SQL, ["symbol"]),
    ("correlation_matrix", jobs.correlation_matrix, ssql.CORRELATION_MATRIX_SQL, ["symbol", "ordinal_a", "ordinal_b"]),
    ("prune_correlated_features", jobs.prune_correlated_features, ssql.PRUNE_CORRELATED_FEATURES_SQL,
     ["symbol", "feature"]),
    ("bar_versions", jobs.bar_versions, versions_sql.BAR_VERSIONS_SQL, ["symbol", "ts", "valid_from"]),
    ("backfill_plan", jobs.backfill_plan, gaps_sql.BACKFILL_PLAN_SQL, ["symbol"]),
]
