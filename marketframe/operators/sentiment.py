"""The daily market sentiment table and how it is attached to price rows.

The table holds at most one row per calendar date, so it is bounded by the calendar
(a few hundred rows per year) rather than by data volume; that bound is what makes it
safe to broadcast and to order in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date

AVERAGE_LENGTHS = (7, 14, 30)


def append_sentiment(parsed: DataFrame) -> DataFrame:
    """One row per date from its earliest valid reading (ties: smaller fetch_id); invalid readings are dropped."""
    valid = parsed.where(F.col("value").isNotNull() & F.col("classification").isNotNull())
    first = F.min_by(F.struct("value", "classification"), F.struct("fetched_at", "fetch_id"))
    return (valid.groupBy("date").agg(first.alias("_first"))
            .select("date", F.col("_first.value").alias("value"),
                    F.col("_first.classification").alias("classification")))


def sentiment_average(table: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS) -> DataFrame:
    """Exactly one row: mean value over the 7, 14 and 30 latest dates (fewer if fewer exist; NULL if none).

    Passing ``lengths=(7, 7, 7)`` reproduces the collector, which ignored the requested length.
    """
    # A top-k keeps only the newest dates (partial top-k per task), so the ranking
    # window below sees at most max(lengths) rows.
    newest = table.orderBy(F.col("date").desc()).limit(max(lengths))
    ranked = newest.select("value", F.row_number().over(Window.orderBy(F.col("date").desc())).alias("_rank"))
    names = ["fear_greed_7d", "fear_greed_14d", "fear_greed_30d"]
    return ranked.agg(*[F.avg(F.when(F.col("_rank") <= n, F.col("value"))).alias(name)
                        for name, n in zip(names, lengths)])


def latest_sentiment(table: DataFrame) -> DataFrame:
    """The newest date's row; no row when the table is empty."""
    return table.orderBy(F.col("date").desc()).limit(1)


def attach_sentiment(series: DataFrame, table: DataFrame) -> DataFrame:
    """Copy the newest value and label onto every row, whatever the row's date; empty sentiment gives NULLs."""
    latest = latest_sentiment(table).select(F.col("value").alias("fear_greed_value"),
                                            F.col("classification").alias("fear_greed_class"))
    return (series.join(F.broadcast(latest), on=F.lit(True), how="left")
            .select("symbol", "ts", "price", "fear_greed_value", "fear_greed_class"))


def attach_sentiment_averages(series: DataFrame, table: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS
                              ) -> DataFrame:
    """Copy the current averages (one row, broadcast) onto every series row."""
    return series.crossJoin(F.broadcast(sentiment_average(table, lengths)))


def averages_as_of(table: DataFrame, dates: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS) -> DataFrame:
    """For each date in ``dates``, the means over the latest sentiment dates on or before it.

    Both inputs are calendar-bounded; a forward fill over their union finds each date's
    latest sentiment date without a range join.
    """
    newest = Window.orderBy("date").rowsBetween
    names = ["fear_greed_7d", "fear_greed_14d", "fear_greed_30d"]
    trailing = table.select(
        "date", F.lit(0).alias("_side"),
        F.struct(*[F.avg("value").over(newest(-(n - 1), 0)).alias(name) for name, n in zip(names, lengths)]
                 ).alias("_avg"))
    wanted = dates.select("date", F.lit(1).alias("_side"), F.lit(None).cast(trailing.schema["_avg"].dataType)
                          .alias("_avg"))
    fill = Window.orderBy("date", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (trailing.unionByName(wanted)
              .withColumn("_known", F.last("_avg", ignorenulls=True).over(fill))
              .where(F.col("_side") == 1))
    return filled.select("date", *[F.col(f"_known.{n}").alias(n) for n in names])


def attach_sentiment_asof(series: DataFrame, table: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS
                          ) -> DataFrame:
    """Each row gets the averages known on its own UTC date; later sentiment never affects it."""
    with_date = series.withColumn("date", utc_date("ts"))
    dates = with_date.select("date").distinct()
    known = averages_as_of(table, dates, lengths)
    return (with_date.join(F.broadcast(known), "date", "left")
            .select("symbol", "ts", "fear_greed_7d", "fear_greed_14d", "fear_greed_30d"))


def sentiment_bands(table: DataFrame) -> DataFrame:
    """Gauge colours: by value band (lower-inclusive at 25, 50, 75) and by label (gray for any other label)."""
    value = F.col("value")
    band = (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value < 25, "red").when(value < 50, "darkorange").when(value < 75, "gold").otherwise("green"))
    # Dashboard colour of each sentiment label.
    label_colors = F.create_map(F.lit("Extreme Fear"), F.lit("red"), F.lit("Fear"), F.lit("orange"),
                                F.lit("Greed"), F.lit("yellow"), F.lit("Extreme Greed"), F.lit("green"))
    label = F.coalesce(F.try_element_at(label_colors, F.col("classification")), F.lit("gray"))
    return table.select("date", "value", "classification", band.alias("band_color"), label.alias("label_color"))
