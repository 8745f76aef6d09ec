"""Daily bars of each asset, and how prices moved after days of fear or greed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date


def daily_bars(series: DataFrame) -> DataFrame:
    """One row per asset and UTC day with prices: open, high, low, close, the last volume, and the change in percent.

    The change is NULL without a bar on the calendar day before, or where that one closed at 0. Days without prices have no
    bar.
    """
    bars = series.groupBy("symbol", utc_date("ts").alias("date")).agg(
        F.min_by("price", "ts").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"), F.max_by("volume", "ts").alias("volume"), F.count(F.lit(1)).alias("points"))
    before = _close_after(-1)
    return bars.withColumn("change_percent", F.when(before != 0, (F.col("close") - before) / before * 100))


def returns_by_sentiment(bars: DataFrame, sentiment: DataFrame, days: int = 7) -> DataFrame:
    """Per asset and sentiment label: the mean return in percent over the following ``days``, and the share of gains.

    ``mean_any`` is the asset's mean over all counted dates, whatever their label. A date counts if it has a label and a
    bar that didn't close at 0, and there is a bar exactly ``days`` later.
    """
    moved = bars.select("symbol", "date", ((_close_after(days) - F.col("close")) / F.nullif("close", F.lit(0.0)) * 100).alias("moved"))
    labelled = moved.where("moved IS NOT NULL").join(F.broadcast(sentiment.select("date", "classification")), "date")  # one row a day
    sums = labelled.groupBy("symbol", "classification").agg(
        F.count(F.lit(1)).alias("dates"), F.sum("moved").alias("total"), F.avg((F.col("moved") > 0).cast("double")).alias("share_up"))
    asset = Window.partitionBy("symbol")  # a row for each label
    return sums.select("symbol", "classification", "dates", (F.col("total") / F.col("dates")).alias("mean_return"), "share_up",
                       (F.sum("total").over(asset) / F.sum("dates").over(asset)).alias("mean_any"))


def _close_after(days: int):
    """Close of the same asset's bar exactly ``days`` later; the window holds one row a day, so the calendar bounds it."""
    return F.first("close").over(Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(days, days))
