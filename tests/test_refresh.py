"""The hourly flow on one store: new landings, no landings, and a stage that fails. Rows are cut from the landed tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from marketframe.operators import indicators

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_macd_is_exact_on_first_rows_and_flat_series(spark):
    days = [dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=i) for i in range(60)]
    rows = [("flat", d, 0.1, 1.0) for d in days] + [("moves", d, 0.1 + i * 0.37, 1.0) for i, d in enumerate(days)]
    macd = indicators.macd_series(spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double"))
    exact = macd.where((F.col("symbol") == "flat") | (F.col("ts") == F.lit(days[0]))).collect()
    assert len(exact) == 61
    assert all(r["macd"] == r["macd_signal"] == r["macd_histogram"] == 0 for r in exact)


def _points(*rows):
    return [("coin", T0 + dt.timedelta(days=day), price, 1.0, T0 + dt.timedelta(days=landed)) for day, price, landed in rows]
