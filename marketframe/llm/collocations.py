"""Mines phrases of two to five words that occur together far more often than their parts would by chance.

Counting every n-gram of a corpus would shuffle nearly all of its text, as most n-grams are rare. So candidates are found
first, by Misra-Gries summaries over hashes: n-grams are dealt into hash partitions, tasks summarize what they read, and the
summaries of a partition are merged. A summary with more counters than the partition's n-grams divided by the threshold
loses none that reaches the threshold. Words and pairs come first, and longer n-grams are looked at only where all their
pairs may be frequent. A second pass over the texts then counts the survivors exactly.

Survivors are handed to the tasks as a bitmap of fixed size. In a corpus so large that it fills up, more n-grams are counted
than need be, but the result is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.llm.words import LOWER, Words, find_words, mix, text_chunks

LONGEST = 5
FILTER_BITS = 27
#: N-grams that a task summarizes at once, and those of a hash partition that are merged in one task.
TASK_GRAMS = 1 << 22
PARTITION_GRAMS = 1 << 23

_SPACES = np.isin(np.arange(256), [9, 32])
_ENDS = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _grams(words: Words, data: np.ndarray, seeds: np.ndarray, bitmap: np.ndarray | None, tested: int):
    """Yield (n, first words, hashes) of all n-grams inside pieces. Those of up to `tested` words must be in the bitmap."""
    piece = np.cumsum(_ENDS[data])[words.start]
    joined = np.append((piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1]), False)
    first, hashes = np.arange(len(joined)), mix(words.hash ^ seeds[words.text])
    for n in range(1, LONGEST + 1):
        if n > 1:
            longer = joined[first + n - 2]
            first = first[longer]
            hashes = mix(hashes[longer] * np.uint64(3) + words.hash[first + n - 1])
        if n <= tested:
            known = _passes(bitmap, hashes)
            first, hashes = first[known], hashes[known]
            if n == 2:  # longer n-grams need every pair inside them
                joined = np.zeros(len(joined), bool)
                joined[first] = True
        yield n, first, hashes


def merge_summaries(hashes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary from the counters of several: those left, and how much each was lowered by."""
    hashes, place = np.unique(hashes, return_inverse=True)
    counts = np.bincount(place, counts, len(hashes)).astype(np.int64)
    if len(hashes) <= capacity:
        return hashes, counts, 0
    lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    return hashes[counts > lowered], counts[counts > lowered] - lowered, lowered


def _frequent_grams(texts: DataFrame, minimum: int, partitions: int, lengths: range, bitmap: np.ndarray | None) -> np.ndarray:
    """Bitmap of all n-grams of these lengths that occur `minimum` times or more in a language, and a few others."""
    known = texts.sparkSession.sparkContext.broadcast(bitmap)

    def summarize(batches):
        pending, size = [], 0

        def summary():
            hashes, counts = np.unique(np.concatenate(pending), return_counts=True)
            part = (hashes % np.uint64(partitions)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            own, edge = np.unique(part[order], return_index=True)
            edge = pa.array(np.append(edge, len(part)), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(own), pa.ListArray.from_arrays(edge, pa.array(hashes[order].view(np.int64))),
                                               pa.ListArray.from_arrays(edge, pa.array(counts[order].astype(np.int32)))], ["part", "hashes", "counts"])

        for rows, data, offsets in text_chunks(batches):
            data = LOWER[data]
            for n, _, hashes in _grams(find_words(data, offsets, _SPACES | _ENDS, None), data, _seeds(rows), known.value, lengths.start - 1):
                if n in lengths:
                    pending.append(hashes)
                    size += len(hashes)
            if size >= TASK_GRAMS:
                yield summary()
                pending, size = [], 0
        if size:
            yield summary()

    def merge(summaries: pa.Table) -> pa.Table:
        left, counts, lowered, waiting, size = np.empty(0, np.uint64), np.empty(0, np.int64), 0, [], 0
        columns = [summaries.column(name).combine_chunks() for name in ("hashes", "counts")]
        hashes, times = (np.asarray(c.flatten()) for c in columns)
        capacity = int(times.sum(dtype=np.int64)) // minimum + 1
        step = max(capacity, 1 << 20)
        for at in range(0, len(hashes), step):
            left, counts, cut = merge_summaries(np.concatenate([left, hashes[at:at + step].view(np.uint64)]),
                                                np.concatenate([counts, times[at:at + step]]), capacity)
            lowered += cut
        return pa.table({"hash": left[counts + lowered >= minimum].view(np.int64)})

    frequent = texts.mapInArrow(summarize, "part int, hashes array<long>, counts array<int>").groupBy("part").applyInArrow(merge, "hash long")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    # at most 2 ** (FILTER_BITS - 6) rows, however large the corpus
    filled = (frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(shiftrightunsigned(hash, {0}) & 63 AS INT))".format(64 - FILTER_BITS))).alias("bits"))
              .toPandas())
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return out if bitmap is None else out | bitmap


def _seeds(rows: pa.RecordBatch) -> np.ndarray:
    return np.asarray(rows.column("seed")).view(np.uint64)


def phrase_counts(documents: DataFrame, minimum: int = 100) -> DataFrame:
    """(lang, words, phrase, times): exact counts of all phrases of one to five words with `minimum` occurrences or more.

    A language's number of words is the row with 0 words and an empty phrase. Texts are read with A-Z in lower case and cut
    at punctuation and line ends; phrases never cross such cuts. A null text is empty and a null lang is `und`.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("seed", F.xxhash64("lang"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # about as many as there are n-grams
    partitions = n_bytes // PARTITION_GRAMS + 1
    pairs = _frequent_grams(texts, minimum, partitions, range(1, 3), None)
    known = texts.sparkSession.sparkContext.broadcast(_frequent_grams(texts, minimum, partitions, range(3, LONGEST + 1), pairs))

    def count(batches):
        names = ["lang", "words", "phrase", "times"]
        for rows, data, offsets in text_chunks(batches):
            data = LOWER[data]
            words, lang = find_words(data, offsets, _SPACES | _ENDS, None), rows.column("lang")
            totals = np.bincount(words.text, minlength=len(rows.column("lang")))
            yield pa.RecordBatch.from_arrays([lang, pa.array(np.zeros(len(totals), np.int32)), pa.array([""] * len(totals)), pa.array(totals)], names)
            edges = np.concatenate(([0], np.cumsum(words.end - words.start))).astype(np.int64)
            own = pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(edges), pa.py_buffer(data[~(_SPACES | _ENDS)[data]]))
            for n, first, hashes in _grams(words, data, _seeds(rows), known.value, LONGEST):
                _, at, times = np.unique(hashes, return_index=True, return_counts=True)
                first = first[at]
                phrase = pc.binary_join_element_wise(*[own.take(pa.array(first + k)) for k in range(n)], pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(words.text[first])), pa.array(np.full(len(first), n, np.int32)),
                                                  phrase.cast(pa.string()), pa.array(times)], names)

    counts = texts.mapInArrow(count, "lang string, words int, phrase string, times long")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= minimum)


def collocations(documents: DataFrame, minimum: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of every language by how much more often they occur than their parts would by chance.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two parts it is cut into), n (words of the
    language) and score = floor(1000 * a * n / (l * r)), of the cut with the lowest score, or the first such. A phrase that
    occurs only inside a longer frequent one is left out. Ties go to the more frequent phrase, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(documents, minimum))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), F.split("phrase", " ").alias("list"))
    part = lambda start, length: F.array_join(F.slice("list", start, length), " ")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    of = lambda name, times: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    # whole numbers of up to 38 digits
    score = F.expr("(CAST(1000 * a AS DECIMAL(20)) * CAST(n AS DECIMAL(18))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r"))
    inner = (phrases.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
