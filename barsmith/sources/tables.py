"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps column types stable
across files and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED_BARS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("output_size", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("sector", T.StringType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("alpha", T.DoubleType()),
    T.StructField("l1_ratio", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("n_neighbors", T.IntegerType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("n_days", T.IntegerType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("test_size", T.DoubleType()),
    T.StructField("use_feature_selection", T.BooleanType()),
    T.StructField("use_lagged_features", T.BooleanType()),
    T.StructField("lag_periods", T.ArrayType(T.IntegerType())),
    T.StructField("sequence_length", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("params", RUN_PARAMS),
])

SCHEMAS = {
    "landed_bars": LANDED_BARS,
    "payloads": PAYLOADS,
    "symbols": SYMBOLS,
    "runs": RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema.

    Timestamps are instants; the session time zone is pinned to UTC so that values and
    any dates taken from them do not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table that earlier runs appended to at ``path``, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
