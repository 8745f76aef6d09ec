"""Rolling features refreshed by the hourly feature job, and the 28-column price table.

Like the indicators, all windows count rows and run on the blocked layout, so a long
series is split across tasks. The feature job keeps a row only when all seven rolling
features exist, which drops the first 29 rows of every series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import indicators as ind
from marketframe.operators import layout, sentiment
from marketframe.schemas import FEATURE_COLUMNS, INDICATOR_COLUMNS, PRICE_TABLE_COLUMNS

FEATURE_PERIODS = (7, 14, 30)
ROLLING_FEATURES = ["volume_avg_7d", "volume_avg_14d", "volume_avg_30d", "sma_7", "sma_14", "sma_30",
                    "change_percent"]


def add_change_percent(df: DataFrame, w: Window) -> DataFrame:
    """(price / previous price - 1) * 100; NULL on the first row and after a zero price."""
    ratio = F.try_divide(F.col("price"), F.lag("price").over(w))
    return df.withColumn("change_percent", (ratio - F.lit(1.0)) * F.lit(100.0))


def add_rolling_features(df: DataFrame, w: Window, periods: Sequence[int] = FEATURE_PERIODS) -> DataFrame:
    for p in periods:
        df = ind.add_volume_average(df, w, p, out=f"volume_avg_{p}d")
    for p in periods:
        df = ind.add_sma(df, w, p, out=f"sma_{p}")
    return add_change_percent(df, w)


def change_percent_series(series: DataFrame) -> DataFrame:
    lay = ind.lay_out(series, reach=1)
    return layout.own_rows(add_change_percent(lay.frame, lay.window)).select("symbol", "ts", "change_percent")


def volume_features(series: DataFrame) -> DataFrame:
    lay = ind.lay_out(series, reach=max(FEATURE_PERIODS) - 1)
    df = lay.frame
    for p in FEATURE_PERIODS:
        df = ind.add_volume_average(df, lay.window, p, out=f"volume_avg_{p}d")
    return layout.own_rows(df).select("symbol", "ts", *[f"volume_avg_{p}d" for p in FEATURE_PERIODS])


def sma_features(series: DataFrame) -> DataFrame:
    lay = ind.lay_out(series, reach=max(FEATURE_PERIODS) - 1)
    df = lay.frame
    for p in FEATURE_PERIODS:
        df = ind.add_sma(df, lay.window, p, out=f"sma_{p}")
    return layout.own_rows(df).select("symbol", "ts", *[f"sma_{p}" for p in FEATURE_PERIODS])


def _kept(df: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in ROLLING_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return df.withColumn("_kept", complete)


def build_features(series: DataFrame, sentiment_table: DataFrame, whole: bool = False) -> DataFrame:
    """The ten features per row, kept where all seven rolling features exist. With ``whole``, each series stays in one task."""
    lay = ind.lay_out(series, reach=max(FEATURE_PERIODS) - 1, whole=whole)
    df = layout.own_rows(add_rolling_features(lay.frame, lay.window))
    df = _kept(df).where("_kept")
    df = df.crossJoin(F.broadcast(sentiment.sentiment_average(sentiment_table)))
    return df.select("symbol", "ts", "price", "volume", *FEATURE_COLUMNS)


def price_table(series: DataFrame, sentiment_table: DataFrame, rows_per_block: int | None = None, whole: bool = False
                ) -> DataFrame:
    """Indicators and features of every series row in one blocked pass: the stored 28-column table.

    The features are NULL on rows the feature job would not keep. Computing both on one
    layout shares a single shuffle and sort instead of joining two results. With ``whole``, each series stays in one task.
    """
    lay = ind.lay_out(series, reach=ind.reach_of(max(FEATURE_PERIODS), stacked=ind.ADX_PERIOD),
                      ema_spans=[[ind.MACD_SPANS[:2], ind.MACD_SPANS[2:]]], rows_per_block=rows_per_block, whole=whole,
                      series_aggs={"_lo": ("min", "price"), "_hi": ("max", "price")})
    w = lay.window
    df = ind.add_price_changes(lay.frame, w)
    df = ind.add_rsi(df, w)
    df = ind.add_macd(df, lay)
    df = ind.add_bollinger(df, w)
    df = ind.add_adx(df, w)
    df = ind.add_stoch_rsi(df, w)
    df = ind.add_fibonacci(df)
    df = add_rolling_features(df, w)
    df = _kept(layout.own_rows(df))
    df = df.crossJoin(F.broadcast(sentiment.sentiment_average(sentiment_table)))
    feats = [F.when(F.col("_kept"), F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    return df.select("symbol", "ts", "price", "volume", *INDICATOR_COLUMNS, *feats).select(*PRICE_TABLE_COLUMNS)
