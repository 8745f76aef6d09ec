"""Streams over the landing folders and the idempotent micro-batch sinks that consume them.

Each stream reads the Parquet files of one landed table from a folder (oldest files
first), keeps its offsets in a checkpoint so a restart resumes after the last committed
micro-batch, and writes through key-based inserts: replaying a micro-batch after a
failure inserts nothing twice. ``trigger(availableNow=True)`` processes what has landed
and stops, the shape of an hourly scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import nan_to_null
from marketframe.operators import indicators
from marketframe.plans import refresh, tables
from marketframe.schemas import LANDED
from marketframe.session import materialize
from marketframe.sources import payloads

PRICE_KEY = ["symbol", "ts"]
TICK_WATERMARK = "31 days"


def landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Stream the files ``<name>*.parquet`` landing in ``folder``, with the table's declared schema."""
    reader = spark.readStream.schema(LANDED[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(stream: DataFrame, checkpoint: str, process, mode: str = "append") -> None:
    """Pass what has landed since the last run to ``process`` in micro-batches, and stop."""
    query = (stream.writeStream.foreachBatch(process).outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def refresh_batch(batch: DataFrame, prices: tables.Table, quarantine: tables.Table) -> None:
    """One micro-batch of chart payloads: quarantine empty payloads, insert new keys with their indicators.

    Indicators are computed on the micro-batch's own points, as each hourly run computed
    them on its 30-day pull, and a key keeps the values of its first write.
    """
    batch = batch.persist()
    try:
        tables.insert_if_absent(quarantine, payloads.quarantine_chart_payloads(batch), ["payload_id"])
        points = refresh.chart_points(batch).select("symbol", "ts", "price", "volume", "fetched_at", "payload_id")
        series = tables.first_per_key(points, PRICE_KEY, ["fetched_at", "payload_id"]).select(
            "symbol", "ts", "price", "volume")
        tables.insert_if_absent(prices, indicators.indicators(series), PRICE_KEY)
    finally:
        batch.unpersist()


def incremental_refresh(spark: SparkSession, folder: str, prices: tables.Table, quarantine: tables.Table,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the refresh on every chart payload file that landed since the last run; returns the price table."""
    stream = landed_stream(spark, folder, "chart_payloads", max_files_per_trigger)
    run_stream(stream, checkpoint, lambda batch, _id: refresh_batch(batch, prices, quarantine))
    return prices.read()


def sentiment_batch(batch: DataFrame, table: tables.Table) -> None:
    """Insert the first valid reading of each date not yet in the table."""
    parsed = payloads.parse_sentiment(batch).where(F.col("value").isNotNull() & F.col("classification").isNotNull())
    tables.insert_if_absent(table, parsed.select("date", "value", "classification", "fetched_at", "fetch_id"),
                            ["date"], arrival=["fetched_at", "fetch_id"])


def sentiment_stream(spark: SparkSession, folder: str, table: tables.Table, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the daily sentiment table from sentiment responses as they land; returns the table."""
    stream = landed_stream(spark, folder, "sentiment_payloads", max_files_per_trigger)
    run_stream(stream, checkpoint, lambda batch, _id: sentiment_batch(batch, table))
    return table.read()


def dedup_ticks(points: DataFrame, watermark: str = TICK_WATERMARK) -> DataFrame:
    """The earliest landing of each (symbol, ts) so far; points behind the watermark are dropped.

    As a stream (in update mode), a key is passed again only when a landing arrives that is earlier than the one passed
    before, so a table that takes these updates ends up the same in whatever order files arrive. The state holds one landing
    per key within the watermark and does not grow with history. A landing without a time comes after all others.
    """
    landing = F.struct(F.col("fetched_at").isNull().alias("unknown"), "fetched_at", "price", nan_to_null("volume").alias("volume"))
    usable = points.withColumn("price", nan_to_null("price")).where("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL")
    return (usable.withWatermark("ts", watermark).groupBy(*PRICE_KEY).agg(F.min(landing).alias("first"))
            .select(*PRICE_KEY, "first.price", "first.volume", "first.fetched_at"))


def tick_batch(batch: DataFrame, table: tables.Table) -> None:
    """Bring the table up to date with one micro-batch of ``dedup_ticks``; a replay writes the same rows again."""
    batch = materialize(batch)  # evaluated once, whole, as it updates the stream's state
    if not batch.isEmpty():
        tables.upsert_columns(table, batch, PRICE_KEY, ["price", "volume", "fetched_at"])


def dedup_ticks_stream(spark: SparkSession, folder: str, table: tables.Table, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain a table of ticks, each once, from overlapping landings as they arrive; returns the table."""
    ticks = dedup_ticks(landed_stream(spark, folder, "price_points", max_files_per_trigger))
    run_stream(ticks, checkpoint, lambda batch, _id: tick_batch(batch, table), mode="update")
    return table.read()
