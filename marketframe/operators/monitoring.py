"""Operational reports over batch job records and scraped host metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.timeline import with_nearest_event

CPU_COUNTER = "container_cpu_usage_seconds_total"
MEMORY_GAUGE = "container_memory_usage_bytes"
DISK_AVAIL = "node_filesystem_avail_bytes"
DISK_SIZE = "node_filesystem_size_bytes"
RATE_WINDOW_SECONDS = 120


def job_status(runs: DataFrame) -> DataFrame:
    """Last success, last failure and latest status per job; a later success keeps the last failure."""
    return runs.groupBy("job").agg(
        F.max(F.when(F.col("status") == 1, F.col("ts"))).alias("last_success"),
        F.max(F.when(F.col("status") == 0, F.col("ts"))).alias("last_failure"),
        F.max_by("status", "ts").cast("int").alias("last_status"))


def job_outages(runs: DataFrame) -> DataFrame:
    """Every unbroken run of failures of a job, and the success that ended it (NULL while the job is still down)."""
    runs = runs.select("job", "ts", "status").distinct()
    success = F.when(F.col("status") == 1, F.struct("ts"))
    failures = with_nearest_event(runs, "job", success, later=True, name="recovery").where("status = 0")
    outages = failures.groupBy("job", F.col("recovery.ts").alias("recovered_at")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last_failure"), F.count(F.lit(1)).alias("failures"))
    down = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return outages.select("job", "started_at", "last_failure", "failures", "recovered_at", down.alias("down_seconds"))


def _samples(metrics: DataFrame, *names: str) -> DataFrame:
    return metrics.where(F.col("metric").isin(*names) & ~F.isnan("value"))


def counter_rate(metrics: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """CPU percent per container id and epoch-aligned window: reset-aware per-second growth, summed over series.

    Consecutive samples inside a window add v2 - v1, or v2 after a counter reset; the rate
    divides by the time between the window's first and last sample (no edge extrapolation).
    Windows partition the samples into groups of a few rows, so nothing is skewed.
    """
    width = window_seconds * 1_000_000
    samples = (_samples(metrics, CPU_COUNTER).select("instance", "id", "ts", "value").distinct()
               .withColumn("window_start", F.timestamp_micros(F.floor(F.unix_micros("ts") / width) * width)))
    w = Window.partitionBy("instance", "id", "window_start").orderBy("ts")
    prev = F.lag("value").over(w)
    step = F.when(prev.isNull(), F.lit(None)).when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev)
    per_series = (samples.withColumn("_inc", step)
                  .groupBy("instance", "id", "window_start")
                  .agg(F.sum("_inc").alias("_inc"), F.count(F.lit(1)).alias("_n"),
                       (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("_span")))
    rate = F.when((F.col("_n") >= 2) & (F.col("_span") > 0), F.col("_inc") / (F.col("_span") / F.lit(1e6)))
    return (per_series.withColumn("_rate", rate).where(F.col("_rate").isNotNull())
            .groupBy("id", "window_start").agg((F.sum("_rate") * F.lit(100.0)).alias("cpu_percent")))


def memory_usage_mb(metrics: DataFrame) -> DataFrame:
    """Latest memory sample of every container in megabytes."""
    latest = _samples(metrics, MEMORY_GAUGE).groupBy("instance", "id").agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("_v"))
    return latest.select("instance", "id", "ts", (F.col("_v") / F.lit(1024.0) / F.lit(1024.0)).alias("memory_mb"))


def disk_free_percent(metrics: DataFrame) -> DataFrame:
    """Free disk per host and mount point from the latest available and size samples."""
    m = F.col("metric")
    latest = _samples(metrics, DISK_AVAIL, DISK_SIZE).groupBy("instance", "mountpoint").agg(
        F.max_by(F.when(m == DISK_AVAIL, F.col("value")), F.when(m == DISK_AVAIL, F.col("ts"))).alias("avail_bytes"),
        F.max_by(F.when(m == DISK_SIZE, F.col("value")), F.when(m == DISK_SIZE, F.col("ts"))).alias("size_bytes"),
        F.max(F.when(m == DISK_AVAIL, F.lit(1))).alias("_has_avail"),
        F.max(F.when(m == DISK_SIZE, F.lit(1))).alias("_has_size"))
    return (latest.where(F.col("_has_avail").isNotNull() & F.col("_has_size").isNotNull())
            .select("instance", "mountpoint", "avail_bytes", "size_bytes",
                    (F.try_divide(F.col("avail_bytes"), F.col("size_bytes")) * F.lit(100.0)).alias("free_percent")))
