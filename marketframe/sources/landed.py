"""Read the landed tables with declared schemas, so a drifting file never changes column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import LANDED


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``price_points``, ``chart_payloads``, ...) under ``data_dir``."""
    return spark.read.schema(LANDED[name]).parquet(table_path(data_dir, name))
