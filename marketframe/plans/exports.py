"""CSV exports of all series, where a new export replaces the last one once it is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketframe.plans import tables
from marketframe.schemas import SERIES_TABLE
from marketframe.sources import csv_files


class SeriesExport(tables.Table):
    """One set of CSV files per asset below ``path``, as ``replace`` last wrote them.

    Readers switch to a new export all at once. One that breaks off changes nothing, and who still reads the last one can
    finish.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SERIES_TABLE)

    def folder(self) -> str | None:
        """Where the files of the current export are, for other programs; None before the first."""
        folders = self.manifest()[1]["folders"]
        return f"{self.path}/data/{folders[tables.ALL][0]}" if folders else None

    def read(self) -> DataFrame:
        """The files of the current export read back."""
        folder = self.folder()
        return csv_files.read_series_csv(self.spark, folder) if folder else super().read()

    def append(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError("an export is only replaced as a whole")

    def _write(self, df: DataFrame, number: int, buckets: int) -> tuple[str, list[str]]:
        folder = f"export-{number + 1:08d}-{uuid.uuid4().hex[:8]}"
        csv_files.write_series_csv(df, f"{self.path}/data/{folder}")
        return folder, [tables.ALL]
