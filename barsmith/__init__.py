"""barsmith: daily-bar analytics on Spark.

Clean vendor bars, derive technical indicators, profile and select features,
build time-ordered training sets, fit per-symbol models and forecast, all as
DataFrame-to-DataFrame operators keyed by ``(symbol, ts)``.
"""

__version__ = "0.1.0"
