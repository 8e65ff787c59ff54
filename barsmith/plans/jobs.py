"""One job per query. Each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` holds the input tables (``landed_bars``, ``payloads``, ``symbols``,
``runs``) as Parquet. Jobs that need the clean bar table derive it from
``landed_bars`` with :func:`barsmith.sources.landed.bars_by_symbol`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from barsmith.operators import design, evaluate, extended, profile, ratings, samples, scaling, selection, splits
from barsmith.operators import indicators as ind
from barsmith.functions import windows as W
from barsmith.operators.models import bayes, boosting, logistic, named, trees
from barsmith.plans import forecasting, runs, sequence, serving, studies
from barsmith.session import work_path
from barsmith.streaming import landed_stream
from barsmith.sources import gaps, landed, merge, payloads, requests, versions
from barsmith.sources.tables import read_table


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars (symbol, ts, open, high, low, close, volume) of ``data_dir``."""
    return landed.bars_by_symbol(read_table(spark, data_dir, "landed_bars"))


# Sources -----------------------------------------------------------------------------

def ingest_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.ingest_landed_bars(read_table(spark, data_dir, "landed_bars"))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.ingest_rejects(read_table(spark, data_dir, "landed_bars"))


# Basic indicators ------------------------------------------------------------------------

def bar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.bar_attributes(load_bars(spark, data_dir))


def moving_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_average_features(load_bars(spark, data_dir))


def oscillator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.oscillator_features(load_bars(spark, data_dir))


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volatility_features(load_bars(spark, data_dir))


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.momentum_features(load_bars(spark, data_dir))


def basic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.basic_features(load_bars(spark, data_dir))


def custom_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.custom_features(load_bars(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.lag_features(load_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.daily_returns(load_bars(spark, data_dir))


def symbol_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.symbol_screen(load_bars(spark, data_dir))


# Responses, merge and requests ------------------------------------------------------

def ingest_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.ingest_daily_payloads(read_table(spark, data_dir, "payloads"))


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_status(read_table(spark, data_dir, "payloads"))


def merge_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_bar_sources(read_table(spark, data_dir, "landed_bars"),
                                   read_table(spark, data_dir, "payloads"))


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_runs(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "symbols"))


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_series(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "symbols"),
                                    load_bars(spark, data_dir))


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.scan_bars(read_table(spark, data_dir, "runs"), load_bars(spark, data_dir))


# Profiling ---------------------------------------------------------------------------

def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.series_overview(load_bars(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(read_table(spark, data_dir, "landed_bars"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(load_bars(spark, data_dir))


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.diff_summary(load_bars(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_histogram(load_bars(spark, data_dir))


def returns_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.returns_histogram(load_bars(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(ind.basic_features(load_bars(spark, data_dir)))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.risk_metrics(load_bars(spark, data_dir))


def top_sharpe_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_sharpe_symbols(load_bars(spark, data_dir))


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_close_quantiles(load_bars(spark, data_dir))


# Bars, splits ------------------------------------------------------------------------------

def last_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.last_bars(load_bars(spark, data_dir))


def trailing_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.trailing_period_bars(load_bars(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_split(load_bars(spark, data_dir))


def context_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.context_split(load_bars(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.validation_split(load_bars(spark, data_dir))


# Selection and samples -------------------------------------------------------------------

def _frame_and_kept(spark: SparkSession, data_dir: str):
    frame = samples.reuse(samples.model_frame(load_bars(spark, data_dir)))
    return frame, samples.reuse(samples.kept_features(frame))


def _design(spark: SparkSession, data_dir: str, horizon: int = 0) -> DataFrame:
    return design.labelled(design.series_samples(design.with_settings(load_bars(spark, data_dir), first=horizon)))


def design_rows(spark: SparkSession, data_dir: str, horizon: int = 0) -> DataFrame:
    """Each symbol's selected predictors with the close ``horizon`` bars ahead as label."""
    return samples.reuse(_design(spark, data_dir, horizon))


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = ind.basic_features(load_bars(spark, data_dir))
    return selection.prune_correlated(profile.correlation_matrix(frame))


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.top_correlated(load_bars(spark, data_dir))


def first_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, kept = _frame_and_kept(spark, data_dir)
    return selection.first_features(selection.kept_with_lags(kept), k=20).select("symbol", "feature", "position")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's training table: selected predictors and the close, split by time."""
    return _design(spark, data_dir).select("symbol", "ts", "split", "feature_names", "features", "close", "label")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.direction_labels(load_bars(spark, data_dir))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.horizon_targets(load_bars(spark, data_dir))


def close_lookback_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.close_lookback_samples(load_bars(spark, data_dir))


def feature_lookback_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.feature_lookback_samples(design.lookback_rows(load_bars(spark, data_dir)))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = design_rows(spark, data_dir)
    return dm.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"), F.min("label").alias("label_min"),
        F.max("label").alias("label_max"), F.count_if(F.col("label") > F.col("close")).alias("n_up"),
        F.count_if(F.col("label") <= F.col("close")).alias("n_down"))


def standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standard_scaled(_design(spark, data_dir))


def robust_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.robust_scaled(_design(spark, data_dir))


def minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.minmax_scaled(load_bars(spark, data_dir))


# Evaluation and ratings (model-free stand-in forecasts) -----------------------------------

def _reg_preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.moving_average_forecast(load_bars(spark, data_dir))


def _cls_preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.last_move_classification(load_bars(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.regression_metrics(_reg_preds(spark, data_dir).where(F.col("horizon") == 1))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.horizon_metrics(_reg_preds(spark, data_dir))


def overall_horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.overall_horizon_metrics(horizon_metrics(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.residuals(_reg_preds(spark, data_dir).where(F.col("horizon") == 1))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_accuracy(_cls_preds(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(_cls_preds(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_report(_cls_preds(spark, data_dir))


def last_prediction_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.last_prediction_signal(_reg_preds(spark, data_dir).where(F.col("horizon") == 1))


def confidence_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.confidence_rating(overall_horizon_metrics(spark, data_dir))


def performance_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.performance_rating(regression_metrics(spark, data_dir), classification_accuracy(spark, data_dir))


def model_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.model_advice(regression_metrics(spark, data_dir), classification_accuracy(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.forecast_calendar(load_bars(spark, data_dir))


# Extended indicators ------------------------------------------------------------------

def volume_flow_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.volume_flow(load_bars(spark, data_dir))


def volume_pressure_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.volume_pressure(load_bars(spark, data_dir))


def channel_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.channels(load_bars(spark, data_dir))


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.trend(load_bars(spark, data_dir))


def directional_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.directional(load_bars(spark, data_dir))


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.momentum(load_bars(spark, data_dir))


def oscillator_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.oscillators(load_bars(spark, data_dir))


# Per-symbol models ---------------------------------------------------------------------

def direction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows labelled with the direction of the next close; each symbol's last bar has none."""
    rows = design.series_samples(design.with_settings(load_bars(spark, data_dir)), direction=True)
    return design.labelled(rows).where("symbol is not null and rises is not null").drop("label").withColumnRenamed("rises", "label")


def _regress(spark: SparkSession, data_dir: str, model: str, **settings: float) -> DataFrame:
    rows = named.with_models(_design(spark, data_dir), "Regression", [model], **settings)
    return named.predict_named(rows, standardise=True).select("symbol", "ts", "split", "label", "prediction")


def _classify(spark: SparkSession, data_dir: str, model: str, **settings: float) -> DataFrame:
    rows = named.with_models(direction_rows(spark, data_dir), "Classification", [model], **settings)
    return named.predict_named(rows, standardise=True).select(
        "symbol", "ts", "split", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close predicted by least squares per symbol."""
    return _regress(spark, data_dir, "Linear Regression")


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Close predicted by least squares with an L2 penalty per symbol."""
    return _regress(spark, data_dir, "Ridge Regression", alpha=alpha)


def lasso_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Close predicted by least squares with an L1 penalty per symbol."""
    return _regress(spark, data_dir, "Lasso Regression", alpha=alpha)


def elastic_net(spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Close predicted by least squares with both penalties per symbol."""
    return _regress(spark, data_dir, "ElasticNet", alpha=alpha, l1_ratio=l1_ratio)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that the next close is higher, by logistic regression per symbol."""
    return named.predict_probability(direction_rows(spark, data_dir), logistic.decide)


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that the next close is higher, by Gaussian naive Bayes per symbol."""
    return named.predict_probability(direction_rows(spark, data_dir), bayes.decide)


def tree_regression(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Close predicted by one regression tree per symbol."""
    return _regress(spark, data_dir, "Decision Tree", max_depth=max_depth)


def forest_regression(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Close predicted by the mean of many bootstrapped trees per symbol."""
    return _regress(spark, data_dir, "Random Forest", n_estimators=n_trees, max_depth=max_depth)


def tree_classifier(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Next-bar direction predicted by one tree per symbol."""
    return _classify(spark, data_dir, "Decision Tree", max_depth=max_depth)


def forest_classifier(spark: SparkSession, data_dir: str, n_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Next-bar direction by the mean class share of many trees, each split drawing some predictors."""
    return _classify(spark, data_dir, "Random Forest", n_estimators=n_trees, max_depth=max_depth)


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Close predicted as the mean of the nearest train rows of the symbol."""
    return _regress(spark, data_dir, "KNN", n_neighbors=k)


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Next-bar direction by majority of the nearest train rows of the symbol."""
    return _classify(spark, data_dir, "KNN", n_neighbors=k)


def kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close predicted by support-vector regression with a Gaussian kernel per symbol."""
    return _regress(spark, data_dir, "SVR")


def kernel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar direction predicted by a support-vector classifier with a Gaussian kernel per symbol."""
    return _classify(spark, data_dir, "SVM")


def boosted_regression(spark: SparkSession, data_dir: str, n_estimators: int = 100,
                       learning_rate: float = 0.1) -> DataFrame:
    """Close predicted by gradient-boosted trees per symbol."""
    return _regress(spark, data_dir, "XGBoost", n_estimators=n_estimators, learning_rate=learning_rate)


def boosted_classifier(spark: SparkSession, data_dir: str, n_estimators: int = 100,
                       learning_rate: float = 0.1) -> DataFrame:
    """Next-bar direction predicted by gradient-boosted trees per symbol."""
    return _classify(spark, data_dir, "XGBoost", n_estimators=n_estimators, learning_rate=learning_rate)


def training_curve(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Train and validation error of each boosting round, and the round at which to stop."""
    rows = design_rows(spark, data_dir)
    parts = splits.validation_split(rows).withColumn("split", F.when(F.col("part") == "fit", "train").otherwise(F.col("part")))
    return boosting.training_curve(rows.drop("split").join(parts.drop("part"), ["symbol", "ts"]), rounds=rounds)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 predictors that each symbol's regression forest relies on most."""
    # Splits depend on the order of values alone, so unscaled rows give the same forest.
    shares = trees.importances(_design(spark, data_dir).withColumns({"n_trees": F.lit(100), "max_depth": F.lit(10)}))
    return trees.top_importances(shares).select(
        "symbol", "feature", "rank", "importance", (F.col("rank") == 1).alias("is_best"))


# Multi-horizon forecasting ----------------------------------------------------------------

def _horizon_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    bars = samples.reuse(load_bars(spark, data_dir))
    spec = samples.reuse(forecasting.default_spec(bars))
    return bars, spec, forecasting.horizon_samples(bars, spec)


def multi_horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close predicted 1 to 5 closes out by a linear model per symbol and horizon."""
    _, spec, rows = _horizon_samples(spark, data_dir)
    return forecasting.predictions(rows, spec).withColumnRenamed("series", "symbol")


def ranked_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first horizon's coefficients per symbol, largest first."""
    _, spec, rows = _horizon_samples(spark, data_dir)
    c = forecasting.coefficients(rows, spec).where(F.col("horizon") == 1)
    rank = F.row_number().over(W.Window.partitionBy("series").orderBy(F.abs("coefficient").desc(), "position"))
    return c.select(F.col("series").alias("symbol"), "feature", rank.cast("int").alias("rank"), "coefficient",
                    F.abs("coefficient").alias("abs_coefficient"))


def multi_horizon_forecast(spark: SparkSession, data_dir: str, origin: str = "last_labelled") -> DataFrame:
    """Each symbol's next 5 closes with change, direction and trend."""
    bars, spec, rows = _horizon_samples(spark, data_dir)
    found = forecasting.with_labels(forecasting.forecasts(rows, spec, origin), bars, spec)
    return found.withColumnRenamed("series", "symbol")


def horizon_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importances averaged over the models of all forecast horizons of a symbol."""
    _, _, rows = _horizon_samples(spark, data_dir)
    each = rows.where("split <> 'latest'").select(
        F.col("series").alias("symbol"), "ts", "split", "feature_names", "features", F.posexplode("targets").alias("horizon", "label"))
    shares = trees.importances(each.withColumns({"n_trees": F.lit(100), "max_depth": F.lit(10)}), ("symbol", "horizon"))
    # All horizons of a symbol have the same predictors.
    mean = shares.groupBy("symbol", "feature").agg(F.avg("importance").alias("importance"))
    return trees.top_importances(mean).select("symbol", "feature", "rank", "importance")


# Lookback-window forecasting ------------------------------------------------------------------

def _lookback_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = load_bars(spark, data_dir)
    return sequence.symbol_frame(bars, sequence.default_spec(bars))


def lookback_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's next 5 closes predicted from every window of 60 bars."""
    frame = samples.reuse(_lookback_frame(spark, data_dir))
    found = sequence.window_predictions(frame, samples.reuse(sequence.fit_windows(frame)))
    return found.withColumnRenamed("series", "symbol")


def window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's next 5 closes predicted from its last 60 bars."""
    return sequence.fit_and_forecast(_lookback_frame(spark, data_dir)).withColumnRenamed("series", "symbol")


# Request batches -----------------------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str):
    bars = samples.reuse(load_bars(spark, data_dir))
    return bars, read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "symbols")


def multi_horizon_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of every valid multi-horizon request."""
    return runs.multi_horizon_run(*_requests(spark, data_dir))


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics, rating and advice of every valid analysis request."""
    return runs.analysis_run(*_requests(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per valid analysis request."""
    bars, requested, symbols = _requests(spark, data_dir)
    return runs.analysis_report(requested, runs.analysis_run(bars, requested, symbols))


def sequence_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from feature windows for every valid sequence request."""
    return runs.sequence_run(*_requests(spark, data_dir), "sequence")


def close_sequence_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next close from close windows for every valid close-only request."""
    return runs.sequence_run(*_requests(spark, data_dir), "close_sequence")


def long_horizon_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close 30 to 365 bars ahead for every valid long-horizon request."""
    return runs.sequence_run(*_requests(spark, data_dir), "long_horizon")


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each request, after serving all of them into a new folder."""
    return serving.serve(*_requests(spark, data_dir), work_path(spark, f"served-{uuid.uuid4().hex}"))


# Streaming ---------------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "streams", f"{name}-{uuid.uuid4().hex}")


def stream_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_dir(spark, "landed_bars")
    q = landed_stream.start_bar_stream(spark, data_dir, out)
    q.awaitTermination()
    return landed_stream.bar_table(spark, out)


def stream_latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_dir(spark, "latest_close")
    q = landed_stream.start_latest_close_stream(spark, data_dir, out)
    q.awaitTermination()
    return landed_stream.latest_close(spark, out)


# Studies -------------------------------------------------------------------------------------

def _next_close_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.series_samples(design.with_settings(load_bars(spark, data_dir), first=1))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All regression and direction models of every symbol, ranked by test score."""
    return studies.model_comparison(_design(spark, data_dir, 1), direction_rows(spark, data_dir))


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the penalised linear models by penalty, for every symbol."""
    return studies.penalty_search(_design(spark, data_dir, 1))


def retraining_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a model that is never retrained loses against a monthly one, by symbol and month."""
    return studies.retraining_drift(_next_close_samples(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and risk of trading on the direction forecasts of every symbol."""
    return studies.strategy_backtest(logistic_classifier(spark, data_dir), load_bars(spark, data_dir))


def replay_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-horizon requests forecast from what was known at their time, beside what followed."""
    return studies.replay_forecasts(*(read_table(spark, data_dir, t) for t in ("runs", "symbols", "landed_bars")))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every bar with the time in which it was the known one."""
    return versions.bar_versions(read_table(spark, data_dir, "landed_bars"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading days that each listed symbol lacks and the fetch that fills them."""
    return gaps.backfill_plan(read_table(spark, data_dir, "symbols"), merge_bar_sources(spark, data_dir))


def extended_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended.extended_feature_table(load_bars(spark, data_dir))
