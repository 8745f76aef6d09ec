"""Forecast log views and chart signals, as served to the prediction endpoints and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import decision, nan_to_null

HISTORY_LENGTH = 100
# Chart guide lines: RSI overbought/oversold, stochastic RSI overbought/oversold, ADX trend strength.
RSI_HIGH, RSI_LOW = 70.0, 30.0
STOCH_HIGH, STOCH_LOW = 80.0, 20.0
ADX_STRONG = 25.0


def forecast_rows(log: DataFrame) -> DataFrame:
    """The forecast log with NaN as NULL and repeated rows (equal in symbol and ts) counted once."""
    cleaned = log
    for c in ("predicted_price", "last_price", "model_mae"):
        cleaned = cleaned.withColumn(c, nan_to_null(c))
    return cleaned.dropDuplicates(["symbol", "ts"])


def decide_signals(log: DataFrame) -> DataFrame:
    """BUY, SELL or HOLD for every logged forecast (threshold 0.01, strict); NULL without usable prices."""
    rows = forecast_rows(log)
    return rows.select("symbol", "ts", "predicted_price", "last_price",
                       decision("predicted_price", "last_price").alias("decision"))


def latest_prediction(log: DataFrame) -> DataFrame:
    """Each asset's newest forecast with its decision; a partial aggregate, so no asset is one task."""
    cleaned = log
    for c in ("predicted_price", "last_price", "model_mae"):
        cleaned = cleaned.withColumn(c, nan_to_null(c))
    newest = F.max_by(F.struct("ts", "predicted_price", "last_price", "model_mae", "model_version"), "ts")
    latest = cleaned.groupBy("symbol").agg(newest.alias("_n")).select("symbol", "_n.*")
    return latest.withColumn("decision", decision("predicted_price", "last_price"))


def prediction_history(log: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """The ``length`` newest distinct forecasts per asset, rank 1 newest.

    The rank filter plans as a partial per-task top-k before the shuffle, so a hot asset
    sends at most ``length`` rows per task.
    """
    rows = forecast_rows(log)
    newest_first = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    ranked = rows.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= length)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "ts", "predicted_price", "last_price",
                         decision("predicted_price", "last_price").alias("decision"), "model_mae")


def indicator_view(indicators: DataFrame) -> DataFrame:
    """Stored indicators with the histogram recomputed and missing RSI and ADX shown as 0."""
    return indicators.select(
        "symbol", "ts", "price", F.coalesce("rsi", F.lit(0.0)).alias("rsi"), "macd", "macd_signal",
        (F.col("macd") - F.col("macd_signal")).alias("macd_histogram"), "sma", "upper_band", "lower_band",
        F.coalesce("adx", F.lit(0.0)).alias("adx"), "stoch_rsi",
        "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78")


def _zone(c: str, high: float, low: float) -> F.Column:
    x = F.col(c)
    return (F.when(x.isNull(), F.lit(None).cast("string")).when(x > high, "overbought")
            .when(x < low, "oversold").otherwise("neutral"))


def signal_zones(indicators: DataFrame) -> DataFrame:
    """Label rows by the guide lines, before any zero fill, so warm-up rows carry no label."""
    trend = F.when(F.col("adx").isNull(), F.lit(None).cast("string")).when(F.col("adx") > ADX_STRONG, "strong") \
        .otherwise("weak")
    return indicators.select("symbol", "ts", _zone("rsi", RSI_HIGH, RSI_LOW).alias("rsi_zone"),
                             _zone("stoch_rsi", STOCH_HIGH, STOCH_LOW).alias("stoch_zone"), trend.alias("trend"))


def latest_indicator_snapshot(indicators: DataFrame) -> DataFrame:
    """Newest RSI and Bollinger position per asset, by a partial max_by aggregate."""
    newest = F.max_by(F.struct("ts", "price", "rsi", "sma", "upper_band", "lower_band"), "ts")
    latest = indicators.groupBy("symbol").agg(newest.alias("_n")).select("symbol", "_n.*")
    position = (F.when(F.col("upper_band").isNull() | F.col("lower_band").isNull(), F.lit(None).cast("string"))
                .when(F.col("price") > F.col("upper_band"), "above")
                .when(F.col("price") < F.col("lower_band"), "below").otherwise("inside"))
    return latest.withColumn("position", position)
