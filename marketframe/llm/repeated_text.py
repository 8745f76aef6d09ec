"""Finds passages that occur more than once in a corpus, to the byte, and removes them.

Suffix arrays find repeats by prefix doubling: positions are ranked by a short prefix, and those not yet unique again by a
longer one, until the prefix reaches the length asked for. Here ranks are 64-bit hashes of the prefixes, shuffled and
counted by Spark, and the rounds are arranged so that few of all positions are ever shuffled:

1. Of all starts of a passage, those that share the smallest hash of 16 bytes within the next half passage share one
   anchor. Anchors depend on the passage only, so equal passages have equal anchors, about one per 100 bytes of text.
   Anchors whose next half passage is unique have only unique starts.
2. Of the others, those whose whole run of starts, with all that the passages from there cover, equals another's are
   repeated as a whole: the inside of copies.
3. What remains, the edges of repeats, is ranked start by start by full passages.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.llm.words import hash_ranges, text_chunks

GRAM = 16


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text, anchor, first start, last start) of every anchor in a chunk, as places in the chunk."""
    none = np.empty(0, np.int64)
    starts = np.arange(max(len(data) - length + 1, 0))
    if not len(starts):
        return none, none, none, none
    text = np.searchsorted(offsets, starts, "right") - 1
    valid = starts + length <= offsets[text + 1]
    places = np.arange(len(data) - GRAM + 1)
    # hash and place in one number: the minimum is the leftmost of equal hashes
    bits = np.uint64(len(data).bit_length())
    least = (hash_ranges(data, places, places + GRAM) >> bits << bits) | places.astype(np.uint64)
    reach, window = 1, length // 2
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[:len(starts)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts, text, anchor = starts[valid], text[valid], anchor[valid]
    if not len(starts):
        return none, none, none, none
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    return text[first], anchor[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(row_key, first, last) in bytes, end exclusive: spans that together cover every repeated passage of `texts`
    (row_key, text and any others)."""
    def find(batches):
        for rows, data, offsets in text_chunks(batches):
            text, anchor, first, last = _anchors(data, offsets, length)
            half, run = hash_ranges(data, anchor, anchor + length - length // 2), hash_ranges(data, first, last + length)
            run = run * np.uint64(3) + (anchor - first).astype(np.uint64)
            begin = offsets[text]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key").take(pa.array(text)), pa.array((anchor - begin).astype(np.int32)), pa.array((first - begin).astype(np.int32)),
                 pa.array((last - begin).astype(np.int32)), pa.array(half.view(np.int64)), pa.array(run.view(np.int64))],
                ["row_key", "anchor", "first", "last", "half", "run"])

    anchors = stored(texts.select("row_key", "text").mapInArrow(find, "row_key long, anchor int, first int, last int, half long, run long"))
    same_half = Window.partitionBy("half")
    runs = stored(anchors.groupBy("half", "run").agg(F.count("*").alias("times"), F.min("row_key").alias("row_key"),
                                                      F.min_by("anchor", "row_key").alias("anchor"))
                       .withColumns({"runs": F.count("*").over(same_half), "least": F.min("times").over(same_half)})
                       .where("times > 1 OR runs > 1"))
    whole = (anchors.join(runs.where("times > 1").select("half", "run"), ["half", "run"], "left_semi")
             .select("row_key", "first", (F.col("last") + length).alias("last")))
    # edges meet one of each kind of run that shares their half passage; a text's anchors are bounded by its length
    edges = runs.where("runs > 1 AND least = 1").groupBy("row_key").agg(F.collect_set("anchor").alias("anchors"))

    def rank(batches):
        for rows, data, offsets in text_chunks(batches):
            text, anchor, first, last = _anchors(data, offsets, length)
            lists = rows.column("anchors")
            wanted = np.repeat(offsets[:-1], np.asarray(lists.value_lengths())) + np.asarray(lists.flatten())
            hit = np.isin(anchor, wanted)
            text, first, count = text[hit], first[hit], last[hit] - first[hit] + 1
            start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            text = np.repeat(text, count)
            yield pa.RecordBatch.from_arrays([rows.column("row_key").take(pa.array(text)), pa.array((start - offsets[text]).astype(np.int32)),
                                              pa.array(hash_ranges(data, start, start + length).view(np.int64))], ["row_key", "first", "passage"])

    # with all columns of `texts`, so that a later join by row_key can use the same shuffle
    passages = (texts.join(edges, "row_key").select(*texts.columns, "anchors")
                .mapInArrow(rank, "row_key long, first int, passage long"))
    # the starts are shuffled once, and counted where they meet
    single = (passages.withColumn("times", F.count("*").over(Window.partitionBy("passage"))).where("times > 1")
              .select("row_key", "first", (F.col("first") + length).alias("last")))
    return whole.unionByName(single)


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """What stays of every text once all bytes inside a repeated passage of `length` bytes are removed.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining bytes) and text, the
    remaining bytes without parts of characters that a cut has split. A passage counts as repeated if it also starts
    anywhere else, in the same text too, overlapping or not; all occurrences go. A null text counts as empty, and texts
    shorter than `length` stay whole. Repeated rows are copies of each other.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = repeated_spans(texts, length).groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches):
        for rows, data, offsets in text_chunks(batches):
            results = []
            for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                text, first, last = data[begin:end], rows.column("first")[i].values, rows.column("last")[i].values
                removed, runs = 0, 0
                if first is not None and len(first):
                    depth = np.bincount(np.asarray(first), minlength=len(text) + 1) - np.bincount(np.asarray(last), minlength=len(text) + 1)
                    gone = np.cumsum(depth)[:len(text)] > 0
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = text[~gone]
                kept = text.tobytes()
                results.append((end - begin, removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x) for x in zip(*results))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return (texts.join(spans, "row_key", "left").select(F.col("doc_id").cast("long"), "text", "spans.first", "spans.last")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"))
