"""Small hand-made bar tables for tests (made-up prices)."""

import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType())])


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def bars_from_closes(spark, closes, symbol="AAA", spread=0.0, volume=100.0):
    rows = [(symbol, day(i), float(c), float(c) + spread, float(c) - spread, float(c), volume)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def bars_from_rows(spark, rows, symbol="AAA"):
    """rows: (open, high, low, close, volume) tuples on consecutive days."""
    data = [(symbol, day(i), *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)
