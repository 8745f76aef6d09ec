"""Session helpers: a local session for tests and benchmarks, and shared scratch space.

Jobs that must cut lineage or stage a table write under the folder the cluster
names in ``spark.checkpoint.dir``; a private folder is created only when the
session has none and runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every marketframe job relies on: UTC clock and adaptive execution
# (coalescing of small shuffle partitions and splitting of skewed join partitions).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marketframe",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/marketframe/{name}-{uuid.uuid4().hex[:12]}"


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder as Parquet and continue from the written copy.

    For wide tables with a row for each observation: stored by column they take about half the space of a checkpoint,
    and later steps read only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_whole(df: DataFrame, name: str, buckets: int, key: str = "symbol") -> DataFrame:
    """``store_rows`` in ``buckets`` buckets by ``key``, for tables in which no value of it has many rows.

    Spark knows that all rows of a key lie in one bucket, so later steps by ``key`` read them together without a shuffle.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.write.bucketBy(buckets, key).option("compression", "zstd")
     .option("path", scratch_path(spark, name)).saveAsTable(table, format="parquet"))
    stored = spark.table(table)
    # only the name goes: the files stay, as the table lies outside the warehouse
    spark.sql(f"DROP TABLE {table}")
    return stored


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used on small intermediate tables that several later steps reuse, so their lineage
    is neither recomputed nor copied into every downstream plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
