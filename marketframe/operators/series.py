"""From landed price points to the series: validation, first-write-wins deduplication, history views.

Overlapping pulls land most points one to three times, replayed files repeat whole
rows, and a later landing may carry a revised value. The stored series keeps, per
(symbol, ts), the earliest landing with a usable price; revisions are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null
from marketframe.operators import layout

SERIES_COLUMNS = ["symbol", "ts", "price", "volume"]


def clean_points(points: DataFrame) -> DataFrame:
    """NaN price and volume become NULL."""
    return points.withColumn("price", nan_to_null("price")).withColumn("volume", nan_to_null("volume"))


def import_price_history(points: DataFrame, arrival: str = "fetched_at") -> DataFrame:
    """The series: one row per (symbol, ts) from its earliest landing with a non-null, non-NaN price.

    A partial aggregate (min_by on arrival time) deduplicates without sorting whole keys,
    and keys spread a hot symbol over many tasks. Rows tied on (symbol, ts, arrival) are
    identical copies, so taking each column's value at the earliest arrival separately
    still gives one landing's values. Loading the same rows
    again, in any batching, gives the same result.
    """
    # Testing the raw column lets the NULL check reach the Parquet scan as a pushed filter.
    valid = clean_points(points.where(F.col("price").isNotNull() & ~F.isnan("price")))
    # One min_by per column keeps fixed-width buffers, so the aggregate stays hash-based.
    return valid.groupBy("symbol", "ts").agg(F.min_by("price", arrival).alias("price"),
                                             F.min_by("volume", arrival).alias("volume"))


def validate_price_rows(points: DataFrame) -> DataFrame:
    """Every landed row, marked valid or rejected with a reason.

    reason is 'missing_price' for a NULL or NaN price, 'duplicate_key' for a usable row
    that is not the first landing of its key (exactly one of identical copies is kept),
    else NULL; valid is true exactly when reason is NULL.

    A replayed file can repeat one key any number of times, so identical rows are counted before
    keys are compared, and the first landing is chosen by a partial aggregate.
    """
    landing = F.struct("fetched_at", "price", "volume")
    copies = clean_points(points).groupBy("symbol", "ts", "price", "volume", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    first = copies.where(F.col("price").isNotNull()).groupBy("symbol", "ts").agg(F.min(landing).alias("_first"))
    marked = (copies.join(first, ["symbol", "ts"], "left")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))))
    reason = (F.when(F.col("price").isNull(), F.lit("missing_price"))
              .when((landing != F.col("_first")) | (F.col("_copy") > 1), F.lit("duplicate_key")))
    return marked.select("symbol", "ts", "price", "volume", "fetched_at",
                         reason.isNull().alias("valid"), reason.alias("reason"))


def trailing_batch(series: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows with as_of - days < ts <= as_of: the batch the hourly indicator run sees.

    Both bounds are literals, so the range reaches the Parquet scan through the deduplication.
    """
    end = F.lit(as_of).cast("timestamp")
    start = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    return series.where((F.col("ts") > start) & (F.col("ts") <= end)).select(*SERIES_COLUMNS)


def series_history(series: DataFrame, symbol: str) -> DataFrame:
    """All rows of one asset, oldest first, numbered from 1. The key filter reaches the scan."""
    one = series.where(F.col("symbol") == F.lit(symbol))
    numbered = layout.number_rows(one)
    return numbered.select("row_num", *SERIES_COLUMNS).orderBy("row_num")


def coverage_report(series: DataFrame) -> DataFrame:
    """First timestamp, last timestamp and row count per asset."""
    return series.groupBy("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                        F.count(F.lit(1)).alias("rows"))
