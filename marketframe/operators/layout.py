"""Skew-safe layout of many time series for row-count windows and recursions.

Every indicator here is a function of the previous k rows of one series. The plain
``Window.partitionBy("symbol")`` puts a whole series into one task, so one hot asset
holding a third of all rows would become one task holding a third of the data.

Instead the layout works in two steps, each of which only shuffles on keys that
split a hot series:

1. ``number_rows`` gives every row its global position within its series. Rows are
   counted per (series, time bucket) with a partial aggregate; a window over that
   small count table yields each bucket's row offset, joined back on
   (series, bucket); a row_number inside the bucket finishes the position.
2. ``blocked`` cuts each series into blocks of a fixed number of rows and copies the
   last ``halo`` rows of every block into the next one. Windows then run per
   (series, block); a row whose frame reaches back at most ``halo`` rows sees exactly
   the rows it would see in an unsplit series. Halo copies are dropped afterwards
   (``_own`` is false on them).

Most series are short, though. ``by_length`` keeps each of those whole in one task, where
``whole`` numbers and cuts it up without another shuffle, and treats only long ones as above.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.session import materialize

# Rows are counted for each series and this many days. Longer buckets make the count table smaller, but each is sorted in one task.
BUCKET_MICROS = 16 * 86_400_000_000
# Default rows per block for row-count windows; a block is one window task.
ROWS_PER_BLOCK = 1 << 18
# Points of short series that a task gets. Their windows and sorts fit in the memory of a task, however many series there are.
POINTS_PER_TASK = 1 << 17


def task_count(spark: SparkSession, points: int) -> int:
    """Tasks for short series of so many points: enough to keep all cores busy and none with many more than ``POINTS_PER_TASK``."""
    return max(spark.sparkContext.defaultParallelism, -(-points // POINTS_PER_TASK))


def by_length(points: DataFrame, compute: Callable[[DataFrame, bool], DataFrame], whole_up_to: int | None = None,
              tasks: int | None = None) -> DataFrame:
    """``compute(points, whole)`` for short series, with ``whole`` true and all points of a series in one task, and for long ones.

    A series is short with at most ``whole_up_to`` points, by default just under one block. Points are shuffled once
    for all that ``compute`` does by series, to ``tasks`` tasks, by default as many as ``task_count`` says. Points without a
    symbol are left out.
    """
    most = ROWS_PER_BLOCK - 1 if whole_up_to is None else whole_up_to
    lengths = materialize(points.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")))
    # at most one series for every `most` points
    long = lengths.where(F.col("_n") > most).select("symbol")
    # a number of its own, since adaptive execution would merge tasks until their sorts spill
    tasks = tasks or task_count(points.sparkSession, lengths.agg(F.sum("_n")).first()[0] or 0)
    if long.isEmpty():
        return compute(points.repartition(tasks, "symbol"), True)
    short = points.join(F.broadcast(long), "symbol", "left_anti").repartition(tasks, "symbol")
    return compute(short, True).unionByName(compute(points.join(F.broadcast(long), "symbol", "left_semi"), False))


def _number_whole(df: DataFrame, keys: Sequence[str], order: str, series_aggs: dict, following: dict) -> DataFrame:
    """``number_rows`` for series that are each in one task."""
    in_order = Window.partitionBy(*keys).orderBy(order)
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.dropna(subset=[*keys, order]).withColumns({
        **{name: getattr(F, func)(col).over(everything) for name, (func, col) in series_aggs.items()},
        **{name: F.lead(col).over(in_order) for name, col in following.items()},
        "n_rows": F.count(F.lit(1)).over(everything), "row_num": F.row_number().over(in_order)})


def number_rows(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "ts",
                bucket_micros: int = BUCKET_MICROS, series_aggs: dict[str, tuple[str, str]] | None = None,
                following: dict[str, str] | None = None, whole_up_to: int = 0, whole: bool = False) -> DataFrame:
    """Add ``row_num`` (1 for the earliest ``order`` value of each series) and ``n_rows``.

    ``order`` must be unique within a series. ``series_aggs`` maps an output column to
    ``(function, column)`` with function ``min``, ``max`` or ``sum``; the value is computed
    over the whole series through the same count table, so no step holds a whole series.
    ``following`` maps an output column to one whose value is taken from the next row of the series (NULL on the last).
    With ``whole_up_to``, series of at most that many rows stay together in one task, which takes a count of ``df`` first.
    With ``whole``, all of them are short enough for that.
    """
    keys = list(keys)
    series_aggs, following = series_aggs or {}, following or {}
    if whole:
        return _number_whole(df, keys, order, series_aggs, following)
    with_bucket = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_micros)))
    if whole_up_to:
        # at most one series for every whole_up_to rows
        long = df.groupBy(*keys).agg((F.count(F.lit(1)) > whole_up_to).alias("_long")).where("_long")
        with_bucket = (with_bucket.join(F.broadcast(long), keys, "left")
                       .withColumn("_bucket", F.when(F.col("_long"), F.col("_bucket")).otherwise(F.lit(0))).drop("_long"))
    partial = [F.count(F.lit(1)).alias("_cnt")]
    for name, (func, col) in series_aggs.items():
        partial.append(getattr(F, func)(col).alias(f"_part_{name}"))
    partial += [F.min_by(col, order).alias(f"_first_{name}") for name, col in following.items()]
    counts = with_bucket.groupBy(*keys, "_bucket").agg(*partial)
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole, in_order = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_bucket")
    offsets = counts.select(
        *keys, "_bucket",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n_rows"),
        *[getattr(F, func)(f"_part_{name}").over(whole).alias(name) for name, (func, _) in series_aggs.items()],
        *[F.lead(f"_first_{name}").over(in_order).alias(f"_next_{name}") for name in following],
        *(["_cnt"] if following else []),
    )
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    # Spark accepts a partitioning on a subset of the window keys (here: on the series
    # alone, left by the offsets window), which would put a whole hot series in one task.
    # An explicit repartition on every key keeps each (series, bucket) its own unit.
    split = [*keys, "_bucket"]
    last = F.row_number().over(in_bucket) == F.col("_cnt")
    return (with_bucket.repartition(*split).join(offsets.repartition(*split), split)
            .withColumn("row_num", (F.col("_offset") + F.row_number().over(in_bucket)).cast("int"))
            .withColumns({name: F.when(last, F.col(f"_next_{name}")).otherwise(F.lead(col).over(in_bucket))
                          for name, col in following.items()})
            .drop("_bucket", "_offset", "_cnt", *[f"_next_{name}" for name in following]))


def blocked(numbered: DataFrame, rows_per_block: int, halo_back: int = 0, halo_forward: int = 0,
            keys: Sequence[str] = ("symbol",), whole: bool = False) -> DataFrame:
    """Assign ``_block`` = (row_num - 1) // rows_per_block and copy boundary rows into neighbour blocks.

    The last ``halo_back`` rows of a block are copied into the next block and the first
    ``halo_forward`` rows into the previous one, with ``_own`` false on the copies.
    Requires ``row_num`` and ``n_rows`` from ``number_rows``. With ``whole``, the blocks of a series stay in its task.
    """
    if not 0 <= halo_back < rows_per_block or not 0 <= halo_forward < rows_per_block:
        raise ValueError("halos must be shorter than a block")
    B = F.lit(rows_per_block)
    idx = F.col("row_num") - 1
    block = F.floor(idx / B)
    pos = idx - block * B
    copies = F.array(
        F.struct(block.alias("_block"), F.lit(True).alias("_own")),
        F.when((pos >= B - halo_back) & ((block + 1) * B < F.col("n_rows")),
               F.struct((block + 1).alias("_block"), F.lit(False).alias("_own"))),
        F.when((pos < halo_forward) & (block > 0),
               F.struct((block - 1).alias("_block"), F.lit(False).alias("_own"))),
    )
    exploded = (numbered.withColumn("_copy", F.explode(F.array_compact(copies)))
                .withColumn("_block", F.col("_copy._block"))
                .withColumn("_own", F.col("_copy._own"))
                .drop("_copy"))
    # Repartition on every key for the same reason as in number_rows.
    return exploded if whole else exploded.repartition(*keys, "_block")


def block_window(keys: Sequence[str] = ("symbol",), order: str = "ts") -> Window:
    """The window spec of a blocked layout: one (series, block) per partition, ordered in time."""
    return Window.partitionBy(*keys, "_block").orderBy(order)


def trailing(w: Window, rows: int) -> Window:
    """Frame of the current row and the ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies of a blocked layout."""
    return df.where(F.col("_own")).drop("_own", "_block")


def block_start(rows_per_block: int, halo_back: int) -> Column:
    """Row number of the first row (halo included) of each row's extended block."""
    return F.greatest(F.lit(1), F.col("_block") * F.lit(rows_per_block) - F.lit(halo_back) + 1)


def join_series(rows: DataFrame, per_series: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Inner join of rows with a table that has one row per series, such as its model.

    Joined by ``keys`` and by the part of the series that a row lies in, so the rows of a hot series go to many tasks.
    ``rows`` needs ``row_num`` and ``per_series`` needs ``n_rows``, which is not returned. Where ``rows`` have a column ``whole``,
    those with true are joined by the first key alone, so that rows stored by that key are not shuffled.
    """
    if "whole" in rows.columns:
        series, *others = keys
        mine = per_series.drop("n_rows").withColumnsRenamed({k: f"_{k}" for k in others})
        # two bounds instead of an equality, which would make Spark shuffle the rows by it
        short = rows.where("whole").join(mine, series)
        for k in others:
            short = short.where((F.col(k) <= F.col(f"_{k}")) & (F.col(k) >= F.col(f"_{k}")))
        long = join_series(rows.where(~F.col("whole")).drop("whole"), per_series, keys).withColumn("whole", F.lit(False))
        return short.drop(*[f"_{k}" for k in others]).unionByName(long)
    parts = F.sequence(F.lit(0).cast("long"), F.floor(F.col("n_rows") / ROWS_PER_BLOCK))
    return (rows.withColumn("_part", F.floor(F.col("row_num") / ROWS_PER_BLOCK))
            .join(per_series.withColumn("_part", F.explode(parts)).drop("n_rows"), [*keys, "_part"]).drop("_part"))
