"""The collector's exchange format: one ';'-separated CSV per asset with header timestamp;price;volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = ";"
# An asset with more rows than this is exported as several files, each written by a task of its own.
ROWS_PER_FILE = 1 << 20
# Timestamps are written in UTC with microseconds and offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SERIES_FILE = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("symbol", T.StringType()),
])


def write_series_csv(series: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one folder per asset (``symbol=<asset>``) of ';'-separated files with a header.

    An asset has one file, or one for about every ``rows_per_file`` rows if it has more. The write fails rather than
    replace an existing folder (see ``plans.exports`` for exports that are replaced).
    """
    sizes = series.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("_files"))
    # Only assets of several files are looked up: at most one for every rows_per_file rows of the export.
    split = series.join(F.broadcast(sizes.where("_files > 1")), "symbol", "left")
    part = F.when(F.col("_files") > 1, F.pmod(F.xxhash64("ts"), F.col("_files"))).otherwise(F.lit(0))
    (split.select(F.col("ts").alias("timestamp"), "price", "volume", "symbol", part.alias("_part"))
     .repartition("symbol", "_part").sortWithinPartitions("symbol", "timestamp").drop("_part")
     .write.mode("errorifexists").partitionBy("symbol")
     .option("sep", SEPARATOR).option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
     # tasks move their files into place themselves, instead of one process those of all assets
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .csv(path))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: the asset comes from the folder name, an empty volume is NULL."""
    return (spark.read.schema(SERIES_FILE)
            .option("sep", SEPARATOR).option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path)
            .select("symbol", F.col("timestamp").alias("ts"), "price", "volume"))


# Column order of the bulk history file, read by position: asset, timestamp, price, volume, then indicators.
HISTORY_COLUMNS = [
    "crypto", "timestamp", "price", "volume", "rsi", "macd", "sma", "macd_signal", "macd_histogram", "upper_band",
    "lower_band", "adx", "stoch_rsi", "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78",
]
HISTORY_FILE = T.StructType(
    [T.StructField("crypto", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS[2:]])


def read_history_csv(spark: SparkSession, path: str, separator: str = ";") -> DataFrame:
    """Read a bulk history export by column position into price-table columns; features stay NULL.

    The result feeds a first-write-wins insert, so importing a file twice changes nothing.
    """
    raw = (spark.read.schema(HISTORY_FILE).option("header", True).option("sep", separator)
           .option("enforceSchema", True).csv(path))
    return raw.withColumnRenamed("crypto", "symbol").withColumnRenamed("timestamp", "ts")
