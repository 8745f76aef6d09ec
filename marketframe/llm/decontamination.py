"""Finds passages of benchmark texts in training documents, and cuts them out.

Benchmark texts are cut into windows of ten words. The windows are broadcast as a hash set, in as many parts as their
measured size asks for. Each document is read once for each part: every window of its words is looked up, and a hit counts
only if its words are the same, not just their hash. Only hits are ever shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize

#: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
BROADCAST_BYTES = 128 << 20


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _key(length: int) -> Column:
    """Hash of the words from `start` on, whatever their case."""
    return F.xxhash64(F.lit(length), *[F.get("folded", F.col("start") + k) for k in range(length)])


def _phrase() -> Column:
    """The words of a window, joined, with A-Z in lower case."""
    joined = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return F.translate(joined, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(length, key, phrase, items): the distinct windows of all benchmark texts, and the ids of the items that have them.

    An item of fewer words than `window` is one window, and one without words has none. A null item_id becomes ''.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words("text").alias("words"))
    placed = (texts.where(F.size("words") > 0)
              .select("item", "words", F.transform("words", F.lower).alias("folded"), F.least(F.size("words"), F.lit(window)).alias("length"))
              .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start")))
    key = F.coalesce(*[F.when(F.col("length") == n, _key(n)) for n in range(1, window + 1)])
    return (placed.select("length", key.alias("key"), _phrase().alias("phrase"), "item")
            .groupBy("length", "key", "phrase").agg(F.collect_set("item").alias("items")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Which words of every document lie in a benchmark window, and of which items.

    Returns one row per distinct (doc_id, text): both ids as doc_id and text_key (a hash of the text), copies (rows that are
    equal in both), n_words, hit_words (positions from 0, in no order) and items (sorted as strings). A null text has no
    words. Without benchmark texts nothing is hit.
    """
    windows = materialize(benchmark_windows(benchmark, window))
    sizes = F.sum(F.octet_length("phrase") + F.aggregate("items", F.lit(64), lambda n, item: n + 24 + F.octet_length(item)))
    by_length = windows.groupBy("length").agg(sizes.alias("bytes")).collect()  # at most `window` rows
    parts = max(1, -(-sum(r["bytes"] for r in by_length) // broadcast_bytes))

    # each document also has one empty window, which meets the empty entry of the set: so documents without hits stay
    start = F.col("start")
    keys = [F.struct(F.lit(0).alias("length"), F.when(start < 0, F.lit(0).cast("long")).alias("key"))]
    keys += [F.struct(F.lit(n).alias("length"), F.when((start >= 0) & (start + n <= F.size("words")), _key(n)).alias("key"))
             for n in sorted(r["length"] for r in by_length)]
    placed = (documents.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
              .select("*", F.transform("words", F.lower).alias("folded"))
              .select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("start"))
              .select("*", F.explode(F.array(*keys)).alias("window"))
              .select("doc_id", "text_key", "words", "start", "window.length", "window.key").where("key IS NOT NULL"))
    empty = windows.sparkSession.range(1).select(F.lit(0).alias("length"), F.lit(0).cast("long").alias("key"), F.lit("").alias("phrase"),
                                                 F.array().cast("array<string>").alias("items"))
    hits = None
    for part in range(parts):
        chosen = windows.where(F.pmod("key", F.lit(parts)) == part)
        chosen = chosen if part else chosen.unionByName(empty)
        found = (placed.join(F.broadcast(chosen), ["length", "key"]).where((F.col("length") == 0) | (_phrase() == F.col("phrase")))
                 .select("doc_id", "text_key", F.size("words").alias("n_words"), "start", "length", "items"))
        hits = found if hits is None else hits.unionByName(found)
    places = F.transform(F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length"))),
                         lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1))
    return hits.groupBy("doc_id", "text_key").agg(
        F.count_if(F.col("length") == 0).alias("copies"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(places)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def remove_contamination(documents: DataFrame, benchmark: DataFrame, drop_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages, with the same columns.

    A document with more than `drop_share` of its words in such passages goes as a whole. From others the passages are cut,
    each with the characters that follow it up to the next word. Texts without hits stay as they are.
    """
    hits = (find_contamination(documents, benchmark, window).where(F.size("hit_words") > 0)
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_words", F.col("hit_words").alias("_hit")))
    row = F.struct(*[F.col(c) for c in documents.columns]).alias("_row")
    joined = documents.select(row).join(hits.withColumn("_share", F.size("_hit") / F.col("n_words")).drop("n_words"),
                                        F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("_key")), "left")
    words, gaps = _words("_row.text"), F.split(F.col("_row.text"), WORD, -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("_words") - 1), F.col("_hit"))
    cut = F.concat(F.get("_gaps", F.lit(0)), F.array_join(F.transform(kept, lambda i: F.concat(F.get("_words", i), F.get("_gaps", i + 1))), ""))
    return (joined.where(F.coalesce(F.col("_share") <= drop_share, F.lit(True)))
            .withColumns({"_words": F.when(F.col("_hit").isNotNull(), words), "_gaps": F.when(F.col("_hit").isNotNull(), gaps)})
            .withColumn("_text", F.when(F.col("_hit").isNull(), F.col("_row.text")).otherwise(cut))
            .select(*[F.col("_text" if c == "text" else f"_row.`{c}`").alias(c) for c in documents.columns]))
