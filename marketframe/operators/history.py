"""Price history from other places: exported history lines, gaps in the history, and all landings put together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null, utc_date
from marketframe.sources.csv_files import HISTORY_COLUMNS

PULL_DAYS = 30
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INSTANT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:.]+\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\s*$"


def _fields(line: Column) -> Column:
    """The ';'-separated fields of a line, unquoted; NULL where quotes don't match."""
    parts = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(r';(?:"[^"]*+"|[^;"]*+)'), F.lit(0))
    text = F.transform(parts, lambda p: F.regexp_replace(F.substr(p, F.lit(2)), '^"(.*)"$', "$1"))
    return F.when(F.length(F.array_join(parts, "")) == F.length(line) + 1, text)


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Exported history lines by column position, with ``reason`` set on those that can't be used.

    The header (line 1 of a file) is skipped. An empty field or NaN is NULL. Lines are rejected for another number of
    fields, a value that isn't of its column's type, or a missing symbol, time or price.
    """
    names = ["symbol", "ts", *HISTORY_COLUMNS[2:]]
    split = (lines.where(~F.col("line_no").eqNullSafe(1)).withColumn("_f", _fields(F.col("line")))
             .withColumn("_f", F.transform("_f", lambda f: F.when(~F.lower(F.trim(f)).isin("", "nan"), f))))
    text = [F.get("_f", i) for i in range(len(names))]
    # offsets without minutes or colon are completed, so that every written form reads as the same instant
    instant = F.regexp_replace(F.regexp_replace(F.trim(text[1]), r"([+-][0-9]{2})$", "$1:00"), r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    values = [text[0], F.when(text[1].rlike(INSTANT), instant.try_cast("timestamp")),
              *[F.when(t.rlike(NUMBER), t.try_cast("double")) for t in text[2:]]]
    parsed = split.select("file", "line_id", "exported_at", "line", "_f", *[v.alias(n) for v, n in zip(values, names)])
    unread = F.lit(False)
    for i, name in enumerate(names):
        unread = unread | (F.get("_f", i).isNotNull() & F.col(name).isNull())
    missing = F.col("symbol").isNull() | F.col("ts").isNull() | F.col("price").isNull()
    reason = (F.when(F.coalesce(F.size("_f"), F.lit(0)) != len(names), "field_count").when(unread, "unreadable_value")
              .when(missing, "missing_value"))
    return parsed.withColumn("reason", reason).drop("_f")


def missing_history(assets: DataFrame, series: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each stretch of days without a price between an asset's listing and its end, and what can still be fetched.

    Days count up to, but without, the delisting date or the date of ``as_of``. A pull reaches PULL_DAYS back.
    """
    today = as_of.astimezone(dt.timezone.utc).date()
    reach = (as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=PULL_DAYS)).date() + dt.timedelta(days=1)
    spans = (assets.select("symbol", F.col("listed_on").alias("start"), F.least("delisted_on", F.lit(today)).alias("end"))
             .where(F.col("start") < F.col("end")).distinct())
    days = series.select("symbol", utc_date("ts").alias("day")).distinct().join(spans, "symbol")
    borders = spans.select("symbol", F.explode(F.array(F.date_sub("start", 1), F.col("end"))).alias("day"))
    present = days.where((F.col("day") >= F.col("start")) & (F.col("day") < F.col("end"))).select("symbol", "day")
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))  # distinct days: bounded by the calendar
    gaps = (present.unionByName(borders).withColumn("next", following).where(F.datediff("next", "day") > 1)
            .select("symbol", F.date_add("day", 1).alias("from_date"), F.date_sub("next", 1).alias("to_date")))
    length = lambda start: (F.datediff("to_date", start) + 1).cast("long")
    return gaps.select("symbol", "from_date", "to_date", length(F.col("from_date")).alias("days"),
                       F.greatest(length(F.greatest("from_date", F.lit(reach))), F.lit(0).cast("long")).alias("fetchable_days"))


def all_points(history: DataFrame, points: DataFrame, charts: DataFrame) -> DataFrame:
    """Price points of history lines, series files and chart payloads with their landing order; NaN as NULL."""
    none = F.lit(None).cast("long")
    landed = lambda rows, at, rank, row, place: rows.select(
        "symbol", "ts", nan_to_null("price").alias("price"), nan_to_null("volume").alias("volume"),
        F.struct(F.col(at).isNull().alias("unknown"), F.col(at).alias("at"), F.lit(rank).alias("source"),
                 row.cast("long").alias("row"), place.cast("long").alias("place")).alias("landing"))
    return (landed(history, "exported_at", 0, F.col("line_id"), none)
            .unionByName(landed(points, "fetched_at", 1, none, none))
            .unionByName(landed(charts, "fetched_at", 2, F.col("payload_id"), F.col("position"))))


def first_landings(points: DataFrame) -> DataFrame:
    """The series of ``all_points``: the earliest landing of each (symbol, ts), with its price and volume."""
    return (points.where("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL").groupBy("symbol", "ts")
            .agg(F.min_by(F.struct("price", "volume"), "landing").alias("first")).select("symbol", "ts", "first.*"))


def revised_prices(points: DataFrame) -> DataFrame:
    """Of the points of ``all_points``, each (symbol, ts) that landed with different prices: the stored and the newest one.

    The first landing is the stored one. A landing without a time counts as later than all others. A revision that was taken
    back stays in the result, with a change of 0 percent.
    """
    usable = points.where("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL")
    # prices first, so that a key landed very often is summed up before its prices meet
    prices = usable.groupBy("symbol", "ts", "price").agg(F.min("landing").alias("first"), F.max("landing").alias("last"))
    found = prices.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("prices"), F.min_by("price", "first").alias("stored_price"), F.min("first").alias("first"),
        F.max_by("price", "last").alias("newest_price"), F.max("last").alias("last")).where("prices > 1")
    source = lambda landing: F.get(F.array(F.lit("history"), F.lit("series"), F.lit("chart")), F.col(f"{landing}.source"))
    stored, newest = F.col("stored_price"), F.col("newest_price")
    return found.select("symbol", "ts", "stored_price", "newest_price", source("first").alias("stored_source"),
                        source("last").alias("newest_source"), "prices",
                        F.when(stored != 0, (newest - stored) / stored * 100).alias("change_percent"))
