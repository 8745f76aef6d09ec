"""Stored tables as Parquet folders behind a manifest, with the collector's two write semantics.

* ``insert_if_absent``: new keys are added, an existing key keeps its first write
  (also within one batch, by arrival order).
* ``upsert_columns``: new keys insert every column; existing keys overwrite only the
  named columns, and an incoming NULL does overwrite.

Every write goes to a folder of its own. Only then does a new manifest, a small file that
lists the folders of each month, make it part of the table, all at once. So a reader goes on
with the version it opened, and a write that breaks off changes nothing. Folders that no
manifest lists any more are left for the store's own tools to delete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import utc_date

MONTH = "_month"
BUCKET = "_bucket"
ALL = ""
# Months made up of more folders than this are rewritten as one.
MAX_FOLDERS = 32


def month_of(col: str) -> F.Column:
    """UTC calendar month of a timestamp column as 'yyyy-MM', independent of the session time zone."""
    return F.date_format(utc_date(col), "yyyy-MM")


class Table:
    """A Parquet table under ``path``; the manifest with the highest number is the current version.

    With ``month_column`` set, files are partitioned by the UTC month of that timestamp, so
    a batch touching recent months only reads and rewrites those months. With ``buckets``
    set, files are also partitioned by a hash of the first ``sort_by`` column, so that one
    symbol is read from its own bucket. Every task writes its rows of a month or bucket as a
    file of its own. A table keeps the number of buckets it began with; choose it so
    that a bucket (of a month) holds about a gigabyte.

    Two writers at once are noticed: the second to finish fails and can be run again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, sort_by: Sequence[str] = (),
                 month_column: str | None = None, buckets: int = 0):
        self.spark, self.path, self.schema, self.sort_by = spark, path.rstrip("/"), schema, list(sort_by)
        self.month_column, self.buckets = month_column, buckets

    # ---- manifest ------------------------------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        to_path = jvm.org.apache.hadoop.fs.Path
        return jvm, to_path, to_path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        _, to_path, fs = self._fs()
        return [s.getPath().getName() for s in fs.listStatus(to_path(folder))] if fs.exists(to_path(folder)) else []

    def manifest(self) -> tuple[int, dict]:
        """Number and content of the current manifest: the folders of each month, and the number of buckets."""
        numbers = [int(name[:-5]) for name in self._names(f"{self.path}/manifest") if name.endswith(".json")]
        if not numbers:
            return 0, {"folders": {}, "buckets": self.buckets}
        jvm, to_path, fs = self._fs()
        stream = fs.open(to_path(f"{self.path}/manifest/{max(numbers):08d}.json"))
        try:
            return max(numbers), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, manifest: dict) -> None:
        """Make ``manifest`` the version after ``number``, unless another writer has been faster."""
        _, to_path, fs = self._fs()
        draft = to_path(f"{self.path}/manifest/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        final = to_path(f"{self.path}/manifest/{number + 1:08d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another writer meanwhile")

    # ---- reading -------------------------------------------------------------------------

    def months(self) -> list[str]:
        """The months that have rows; a table without ``month_column`` has one, named ''."""
        return sorted(self.manifest()[1]["folders"])

    def read(self) -> DataFrame:
        """The current version, or an empty frame with the table's schema."""
        return self.read_with_month().select(*self.schema.fieldNames())

    def read_key(self, value) -> DataFrame:
        """Rows whose first ``sort_by`` column equals ``value``, read from its bucket alone."""
        manifest = self.manifest()[1]
        found = self._read(manifest, manifest["folders"]).where(F.col(self.sort_by[0]) == value)
        if manifest["buckets"] and manifest["folders"]:
            found = found.where(F.col(BUCKET) == self._bucket(F.lit(value), manifest["buckets"]))
        return found.select(*self.schema.fieldNames())

    def read_with_month(self) -> DataFrame:
        """The current version including the month partition column, when the table has one."""
        manifest = self.manifest()[1]
        columns = self.schema.fieldNames() + ([MONTH] if self.month_column else [])
        return self._read(manifest, manifest["folders"]).select(*columns)

    def _read(self, manifest: dict, months: Iterable[str]) -> DataFrame:
        fields = self.schema.fields + ([T.StructField(MONTH, T.StringType())] if self.month_column else [])
        if manifest["buckets"]:
            fields = [*fields, T.StructField(BUCKET, T.IntegerType())]
        data = f"{self.path}/data"
        paths = [f"{data}/{folder}" + (f"/{MONTH}={month}" if month else "")
                 for month in months for folder in manifest["folders"][month]]
        if not paths:
            return self.spark.createDataFrame([], T.StructType(fields))
        return self.spark.read.schema(T.StructType(fields)).option("basePath", data).parquet(*paths)

    # ---- writing -------------------------------------------------------------------------

    def _bucket(self, key: F.Column, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _write(self, df: DataFrame, number: int, buckets: int) -> tuple[str, list[str]]:
        """Write ``df`` to a new folder; returns its name and the months it has rows of."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        parts = []
        if self.month_column:
            out, parts = out.withColumn(MONTH, month_of(self.month_column)), [MONTH]
        if buckets:
            out, parts = out.withColumn(BUCKET, self._bucket(F.col(self.sort_by[0]), buckets)), [*parts, BUCKET]
        # Rows of partitioned tables are written by the tasks that have them: another shuffle of whole rows would cost more
        # than the table itself.
        if self.sort_by and not parts:
            out = out.repartition(*self.sort_by)
        if self.sort_by:
            out = out.sortWithinPartitions(*parts, *self.sort_by)
        folder = f"_version={number + 1:08d}-{uuid.uuid4().hex[:8]}"
        out.write.partitionBy(*parts).option("compression", "zstd").parquet(f"{self.path}/data/{folder}")
        names = self._names(f"{self.path}/data/{folder}")
        if self.month_column:
            return folder, [name.split("=")[1] for name in names if name.startswith(MONTH)]
        return folder, [ALL] if any(name != "_SUCCESS" for name in names) else []

    def append(self, df: DataFrame) -> DataFrame:
        """Add rows and return the table."""
        number, manifest = self.manifest()
        folder, months = self._write(df, number, manifest["buckets"])
        for month in months:
            manifest["folders"].setdefault(month, []).append(folder)
        self._commit(number, manifest)
        crowded = [month for month in months if len(manifest["folders"][month]) > MAX_FOLDERS]
        return self.replace_months(self._read(manifest, crowded)) if crowded else self.read()

    def replace_months(self, df: DataFrame) -> DataFrame:
        """Replace the months that ``df`` has rows of (which may be computed from them), and return the table."""
        number, manifest = self.manifest()
        folder, months = self._write(df, number, manifest["buckets"])
        manifest["folders"].update({month: [folder] for month in months})
        self._commit(number, manifest)
        return self.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace all rows by ``df`` (which may be computed from them), and return the table."""
        number, manifest = self.manifest()
        folder, months = self._write(df, number, manifest["buckets"])
        self._commit(number, {**manifest, "folders": {month: [folder] for month in months}})
        return self.read()


def first_per_key(df: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """One row per key: the earliest by ``arrival`` columns (a partial aggregate, no sort of whole keys)."""
    others = [c for c in df.columns if c not in keys]
    if len(arrival) == 1:
        # Rows tied on the arrival column must be copies; per-column min_by stays hash-based.
        return df.groupBy(*keys).agg(*[F.min_by(c, arrival[0]).alias(c) for c in others])
    first = F.min_by(F.struct(*others), F.struct(*arrival))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def new_keys(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is absent from ``existing``."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def new_keys_by_month(table: Table, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows absent from a month-partitioned table, comparing only the months they fall in.

    The stored rows are first semi-joined with the batch's distinct months (one row per
    calendar month, so the broadcast is bounded by the calendar), so an hourly batch only
    shuffles the recent months of a table that holds years. The key test is a left outer
    join on (key, month) with a NULL check, which also lets Spark prune month partitions
    dynamically when the batch plan is selective.
    """
    on = [*keys, MONTH]
    tagged = incoming.withColumn(MONTH, month_of(table.month_column))
    months = tagged.select(MONTH).distinct()
    stored = table.read_with_month().join(F.broadcast(months), MONTH, "left_semi")
    marker = stored.select(*on, F.lit(True).alias("_exists"))
    return tagged.join(marker, on, "left").where(F.col("_exists").isNull()).drop("_exists", MONTH)


def absent_keys(table: Table, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key the table lacks; an empty table isn't compared at all."""
    if not table.months():
        return incoming
    return new_keys_by_month(table, incoming, keys) if table.month_column else new_keys(table.read(), incoming, keys)


def insert_if_absent(table: Table, incoming: DataFrame, keys: Sequence[str],
                     arrival: Sequence[str] | None = None) -> DataFrame:
    """Insert keys absent from the table; the first write of a key wins, also within the batch."""
    batch = first_per_key(incoming, keys, arrival) if arrival else incoming
    shaped = batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in table.schema.fields])
    return table.append(absent_keys(table, shaped, keys))


def keep_earliest(table: Table, incoming: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """Keep the earliest row of each key by its ``arrival`` columns, whatever order batches come in; only touched months are rewritten."""
    batch = incoming.select(*table.schema.fieldNames())
    if not table.month_column:
        return table.replace(first_per_key(table.read().unionByName(batch), keys, arrival))
    months = batch.select(month_of(table.month_column).alias(MONTH)).distinct()
    touched = table.read_with_month().join(F.broadcast(months), MONTH, "left_semi").drop(MONTH)
    return table.replace_months(first_per_key(touched.unionByName(batch), keys, arrival))


def merge_columns(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], update: Sequence[str]
                  ) -> DataFrame:
    """Full outer merge: matched keys take ``update`` columns from ``incoming`` (NULLs too), others keep theirs."""
    keys, update = list(keys), list(update)
    columns = existing.columns
    mine = existing.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in columns if c not in keys],
                           F.lit(True).alias("_in_t"))
    theirs = incoming.select(*keys, *[F.col(c).alias(f"_i_{c}") for c in columns if c not in keys and c in incoming.columns],
                             F.lit(True).alias("_in_i"))
    joined = mine.join(theirs, keys, "full")
    out = []
    for c in columns:
        # A column the incoming rows lack counts as NULL there.
        src = F.col(f"_i_{c}") if c in incoming.columns else F.lit(None).cast(existing.schema[c].dataType)
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("_in_i"), src).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(src).alias(c))
    return joined.select(*out)


def upsert_columns(table: Table, incoming: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` into the table (see ``merge_columns``); only months that it touches are rewritten."""
    if not table.month_column:
        return table.replace(merge_columns(table.read(), incoming, keys, update))
    months = incoming.select(month_of(table.month_column).alias(MONTH)).distinct()
    touched = table.read_with_month().join(F.broadcast(months), MONTH, "left_semi").drop(MONTH)
    return table.replace_months(merge_columns(touched, incoming, keys, update))
