"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.session import scratch_path


def stored(table: DataFrame) -> DataFrame:
    """Write `table` as Parquet below the checkpoint folder and go on from there.

    Like a checkpoint it cuts the lineage and outlives lost executors, but its columns are compressed, which counts for
    tables with a row for every few bytes of text.
    """
    path = scratch_path(table.sparkSession, "stored")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
