"""The hourly collection replayed over chart files in the order they arrived.

A run starts at minute 10 of every hour and reads what has arrived since the last one, late files included. The stream
fills four tables: the price table, where the first arrival of a point stays; the points of every file; a record of the
files read; and the files without a usable point, set aside with their body. What a run has done follows from these tables,
so neither a restart nor the size of micro-batches changes its report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.plans import refresh, tables
from marketframe.schemas import LANDED
from marketframe.session import materialize
from marketframe.streaming.landings import PRICE_KEY, landed_stream, run_stream

HOUR = 3_600_000_000
# Runs start this long after the full hour.
RUN_OFFSET = 10 * 60_000_000
# The order in which points are stored.
ARRIVAL = ["arrived_at", "arrival_id", "position"]
POINTS = T.StructType([T.StructField("arrival_id", T.LongType()), T.StructField("position", T.IntegerType()),
                       T.StructField("arrived_at", T.TimestampType()), T.StructField("symbol", T.StringType()),
                       T.StructField("ts", T.TimestampType()), T.StructField("price", T.DoubleType()),
                       T.StructField("volume", T.DoubleType())])
FILES = T.StructType([f for f in LANDED["payload_arrivals"] if f.name != "body"] + [T.StructField("points", T.LongType())])


@dataclass
class ArrivalStores:
    """Where the replay writes: prices, the points of all files, the files read, and those without points."""

    prices: tables.Table
    points: tables.Table
    files: tables.Table
    unusable: tables.Table


def stores_under(spark: SparkSession, root: str) -> ArrivalStores:
    def by_arrival(name: str, schema: T.StructType) -> tables.Table:
        return tables.Table(spark, f"{root}/{name}", schema, sort_by=["arrival_id"], month_column="arrived_at")

    return ArrivalStores(prices=tables.Table(spark, f"{root}/prices", POINTS, sort_by=PRICE_KEY, month_column="ts"),
                         points=by_arrival("points", POINTS), files=by_arrival("files", FILES),
                         unusable=by_arrival("unusable", LANDED["payload_arrivals"]))


def run_start(arrived_at: str | Column) -> Column:
    """Start of the first run after an arrival; what arrives just as a run starts is left to the next one."""
    passed = F.floor((F.unix_micros(arrived_at) - RUN_OFFSET) / HOUR)
    return F.timestamp_micros((passed + 1) * HOUR + RUN_OFFSET)


def arrival_batch(batch: DataFrame, stores: ArrivalStores) -> None:
    """Store one micro-batch of arrivals. The record of files comes last, so after a break all of it is stored again, once."""
    new = materialize(tables.absent_keys(stores.files, batch.dropDuplicates(["arrival_id"]), ["arrival_id"]))
    charts = new.select(F.col("arrival_id").alias("payload_id"), "symbol", F.col("arrived_at").alias("fetched_at"), "status", "body")
    points = materialize(refresh.chart_points(charts).withColumnsRenamed({"payload_id": "arrival_id", "fetched_at": "arrived_at"}))
    counted = new.join(points.groupBy("arrival_id").agg(F.count(F.lit(1)).alias("points")), "arrival_id", "left").fillna(0, ["points"])
    tables.insert_if_absent(stores.points, points, ["arrival_id", "position"])
    tables.keep_earliest(stores.prices, points, PRICE_KEY, ARRIVAL)
    tables.insert_if_absent(stores.unusable, counted.where("points = 0"), ["arrival_id"])
    tables.insert_if_absent(stores.files, counted, ["arrival_id"])


def run_report(stores: ArrivalStores) -> DataFrame:
    """One row per run that read something: its files, late and unusable ones, and its points, new and revised ones.

    A file is late when an earlier run has read one fetched at the same time or later. A point is revised when its price
    differs from the stored one.
    """
    files = stores.files.read().withColumn("run_ts", run_start("arrived_at"))
    # one row an hour: bounded by the calendar, so it can be ordered in one task and broadcast
    earlier = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
    known = files.groupBy("run_ts").agg(F.max("fetched_at").alias("_latest")).select("run_ts", F.max("_latest").over(earlier).alias("_known"))
    runs = files.join(F.broadcast(known), "run_ts").groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(F.col("fetched_at") <= F.col("_known")).alias("late_arrivals"),
        F.count_if(F.col("points") == 0).alias("unusable"), F.sum("points").alias("points_read"))
    stored = stores.prices.read().select(*PRICE_KEY, F.col("price").alias("_price"), F.struct("arrival_id", "position").alias("_first"))
    compared = stores.points.read().join(stored, PRICE_KEY).groupBy(run_start("arrived_at").alias("run_ts")).agg(
        F.count_if(F.struct("arrival_id", "position") == F.col("_first")).alias("points_added"),
        F.count_if(F.col("price") != F.col("_price")).alias("points_revised"))
    return runs.join(compared, "run_ts", "left").fillna(0, ["points_added", "points_revised"])


def replay_hourly_runs(spark: SparkSession, folder: str, stores: ArrivalStores, checkpoint: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Read the chart files that have arrived in ``folder`` since the last call; returns the report of all runs so far."""
    stream = landed_stream(spark, folder, "payload_arrivals", max_files_per_trigger)
    run_stream(stream, checkpoint, lambda batch, _id: arrival_batch(batch, stores))
    return run_report(stores)
