"""Looks ahead or back in time: the nearest event before or after each row of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date


def with_nearest_event(rows: DataFrame, key: str, event: Column, later: bool, name: str) -> DataFrame:
    """Add ``name``: the closest event strictly later (or earlier) than the row's ``ts``, within the same ``key``.

    ``event`` is a struct that starts with ``ts``, NULL on rows that are no event. Rows without a key or ts are
    dropped. Only rows of one (key, day) are sorted together; beyond the day, one summary per day is enough, so a
    key with a large share of all rows is spread over as many tasks as it has days.
    """
    pick = F.min if later else F.max
    rows = rows.withColumns({"_day": utc_date("ts"), "_event": event})
    time = F.unix_micros("ts") * F.lit(-1 if later else 1)
    in_day = Window.partitionBy(key, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    day = F.col("_day").desc() if later else F.col("_day")
    other_days = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "_day").agg(pick("_event").alias("_of_day"))
            .select(key, "_day", pick("_of_day").over(other_days).alias("_beyond")))
    return (rows.withColumn("_near", pick("_event").over(in_day)).join(days, [key, "_day"])
            .withColumn(name, F.coalesce("_near", "_beyond")).drop("_day", "_event", "_near", "_beyond"))
