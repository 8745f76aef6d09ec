"""Mixes documents so that each source gives a target number of words.

A source's target is met by hash thresholds: every document has a fixed hash, and the documents below the source's
threshold are taken once more than the others. The threshold comes from histograms of words by source and hash bucket.
Only the bucket that holds the boundary is split further, so nothing is sorted and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import materialize

#: A hash has LEVELS groups of BITS bits; each level of the histogram splits one bucket into 2**BITS.
LEVELS, BITS = 4, 15
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: int = 2) -> DataFrame:
    """Target of each source in `sizes` (source, size): source, source_size, target.

    All targets add up to `share` times all words. Sources in code point order, null last, weigh `weights` in turn. No
    target exceeds `most` times its source's size; what is left over goes to the others by weight, until none is above.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)))
    # one row per source: those with the lowest cap for their weight fill up first
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    cap = most * F.col("source_size")
    level = ((share * F.sum("source_size").over(everything) - (F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - cap))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    leveled = sources.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") <= cap, F.col("level")))
    return leveled.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVELS * BITS)


def _copies(most: int) -> Column:
    return F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int"), F.lit(most))


def _plan(sizes: DataFrame, share: float, weights: tuple[int, ...], most: int) -> DataFrame:
    """Per source: target, how often all its documents are taken, and the hash below which they are taken once more."""
    targets = materialize(source_targets(sizes, share, weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")))
    bounds = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("bound"))
    for level in range(LEVELS):
        prefix = F.shiftright("hash", (LEVELS - level - 1) * BITS)
        buckets = (sizes.alias("s").join(bounds.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source"))
                                         & (F.shiftright("hash", (LEVELS - level) * BITS) == F.col("bound")))
                   .groupBy("b.source", "rest", prefix.alias("bound")).agg(F.sum("size").alias("words")))
        # at most 2**BITS buckets per source
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bound"))
        bounds = materialize(buckets.withColumn("before", upto - F.col("words")).where("before <= rest").groupBy("source").agg(
            F.max(F.struct("bound", (F.col("rest") - F.col("before")).alias("rest"), "words")).alias("last"))
            .select("source", "last.rest", "last.bound", "last.words"))
    thresholds = bounds.select("source", (F.col("bound") + F.when(2 * F.col("rest") >= F.col("words"), 1).otherwise(0)).alias("threshold"))
    return targets.alias("t").join(thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source"))).select("t.*", "threshold")


def _sizes(documents: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(documents.select("doc_id", "source", words.alias("size"), _hash().alias("hash")))


def mix_sources(documents: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: int = 2) -> DataFrame:
    """How often the mix takes every document: doc_id, size, source_size, target, taken, copies.

    `size` counts words (0 for a null text), `copies` how often the document is taken (0 to `most`), and `taken` is
    their product. A source's taken words differ from its target by at most half the document at the boundary; rows
    with the same doc_id and source are taken alike. A null source is a source of its own.
    """
    sizes = _sizes(documents)
    plan = _plan(sizes, share, weights, most)
    return (sizes.alias("s").join(plan.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", (_copies(most) * F.col("size")).alias("taken"), _copies(most).alias("copies")))


def mixed_documents(documents: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: int = 2) -> DataFrame:
    """The mix itself: every row of `documents` as often as `mix_sources` takes it, with its columns as they are."""
    plan = _plan(_sizes(documents), share, weights, most)
    rows = documents.select("source", _hash().alias("hash"), F.struct("*").alias("row"))
    return (rows.alias("s").join(plan.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("row", F.explode(F.array_repeat(F.lit(1), _copies(most)))).select("row.*"))
