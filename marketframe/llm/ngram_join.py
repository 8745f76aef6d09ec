"""Similarity join of documents on their sets of word n-grams, with an exact Jaccard threshold.

All n-grams of the corpus have one global order, by their hash. The order is cut into fragments; a pair's common
n-grams are counted in each fragment on its own, and the partial counts are summed per pair.

Which pairs get counted:

1. Documents with the same set are one node, so copies never meet as pairs.
2. Every set has 64 band keys, each a hash of four minima of the set under random orders. Two sets with similarity s
   share a key with probability s**4 each; at 0.75 a pair without a common key is one in 30 billion.
3. Sets that keys connect form a cluster. A cluster is cut into blocks of bounded size, and every pair of blocks is
   counted in one task, which returns no more links than it needs to connect what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.words import LOWER, WHITE_SPACE, find_words, mix, text_chunks
from marketframe.session import materialize

BANDS, ROWS_PER_BAND = 64, 4
FRAGMENTS = 8
#: About so many sets, and n-grams in them, make a block.
BLOCK_SETS, BLOCK_GRAMS = 256, 1 << 20

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS_PER_BAND, dtype=np.uint32)
_PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int):
    """The sorted distinct n-gram hashes of each text in turn; a shorter text is one n-gram, one without words none."""
    words = find_words(data, offsets, WHITE_SPACE, LOWER)
    cuts = np.searchsorted(words.text, np.arange(len(offsets)))
    grams = np.full(max(len(words.hash) - n + 1, 0), n, np.uint64)
    for place in range(n):
        grams += words.hash[place:place + len(grams)] * _PLACES[place]
    grams = mix(grams)
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first >= n:
            yield np.unique(grams[first:last - n + 1])
        elif last > first:
            yield mix(np.array([(words.hash[first:last] * _PLACES[:last - first]).sum(dtype=np.uint64)
                                + np.uint64(last - first)], np.uint64))
        else:
            yield grams[:0]


def _band_keys(grams: np.ndarray) -> np.ndarray:
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(short), 1024):
        np.minimum(least, (short[first:first + 1024, None] * _FACTORS + _SHIFTS).min(0), out=least)
    rows = least.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    return mix((rows * _PLACES[:ROWS_PER_BAND]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _set_id(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), flat.view(np.int64))


def ngram_sets(documents: DataFrame, n: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) of every document; equal sets have equal `set_id`, empty ones null."""
    def sets(batches):
        for rows, data, offsets in text_chunks(batches):
            sizes, ids, bands = [], [], []
            for grams in _ngram_sets(data, offsets, n):
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
                bands.append(_band_keys(grams) if len(grams) else grams[:0])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(bands)],
                                             ["doc_id", "n_shingles", "set_id", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _texts_to_sets(documents: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(set_id, grams) of the sets in `wanted` (doc_id, set_id)."""
    def cut(batches):
        for rows, data, offsets in text_chunks(batches):
            # a repeated doc_id may stand for another text, whose set isn't asked for here
            found = [(set_id, grams) for set_id, grams in zip(rows.column("set_id").to_pylist(), _ngram_sets(data, offsets, n))
                     if len(grams) and _set_id(grams) == set_id]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), _lists([x[1] for x in found])],
                                             ["set_id", "grams"])

    return (documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_id", "text")
            .mapInArrow(cut, "set_id long, grams array<long>"))


def _spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect them all: partial overlaps by fragment, summed per pair."""
    size = np.array([len(x) for x in sets], np.int64)
    row, grams = np.repeat(np.arange(len(sets)), size), np.concatenate(sets).view(np.uint64)
    fragment = grams >> np.uint64(61)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for part in range(FRAGMENTS):
        here = np.flatnonzero(fragment == part)
        _, column, count = np.unique(grams[here], return_inverse=True, return_counts=True)
        repeated = count > 1
        column_of = np.cumsum(repeated) - 1
        inside = repeated[column]
        rows, columns = row[here][inside], column_of[column[inside]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        for first in range(0, int(repeated.sum()), 4096):
            low, high = np.searchsorted(columns, (first, first + 4096))
            present = np.zeros((len(sets), 4096), np.float32)
            present[rows[low:high], columns[low:high] - first] = 1
            common += present @ present.T
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    links, waiting = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            near = reached.pop()
            fresh = np.flatnonzero(linked[near] & waiting)
            waiting[fresh] = False
            links += [(int(ids[near]), int(ids[x])) for x in fresh]
            reached += fresh.tolist()
    return links


def _block_links(percent: int):
    """Counts each run of rows with the same (cluster, low, high); batches may cut a run anywhere."""
    def count(batches):
        key, ids, sets = None, [], []
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)) for c in ("cluster", "low", "high")], 1)
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(keys) else []
            grams, links = batch.column("grams"), []
            for first, last in zip(starts, [*starts[1:], len(keys)]):
                if key != tuple(keys[first]):
                    links += _spanning_links(np.array(ids), sets, percent) if len(ids) > 1 else []
                    key, ids, sets = tuple(keys[first]), [], []
                ids += batch.column("set_id")[first:last].to_pylist()
                sets += [np.array(grams[i].values) for i in range(first, last)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
        links = _spanning_links(np.array(ids), sets, percent) if len(ids) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return count


def near_duplicates(documents: DataFrame, percent: int = 75, n: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` / 100 or more: doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that links reach from a document, itself included. Words are runs of anything
    but white space with ASCII letters lower-cased. A text of fewer than `n` words is one n-gram; a null text or one
    without words has an empty set, links with nothing and keeps its own doc_id. Every input row gives one row, repeated
    ones included; a row with a null doc_id belongs to the group of rows with the same set, if there are any, but adds no links.
    Other columns of `documents` don't matter.
    """
    sets = materialize(ngram_sets(documents, n))
    nodes = materialize(sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    keys = nodes.select("set_id", F.explode("bands").alias("key"))
    first = keys.groupBy("key").agg(F.min("set_id").alias("lead"), F.count("*").alias("sets")).where("sets > 1")
    near = keys.join(first.drop("sets"), "key").where("lead <> set_id").select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    clusters = connected_components(near).toDF("set_id", "cluster").join(nodes.select("set_id", "doc_id", "n_shingles"), "set_id")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    # a set goes to every pair of blocks that has its own
    placed = materialize(
        clusters.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "set_id", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    grams = _texts_to_sets(documents, placed.select("doc_id", "set_id").distinct(), n)
    links = (grams.join(placed.drop("doc_id"), "set_id").repartition("cluster", "low", "high")
             .sortWithinPartitions("cluster", "low", "high").select("cluster", "low", "high", "set_id", "grams")
             .mapInArrow(_block_links(percent), "a long, b long"))
    groups = connected_components(links)

    members = nodes.select("set_id", "doc_id").join(groups.toDF("set_id", "component"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    named = members.join(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    return (sets.select("doc_id", "n_shingles", "set_id").join(named.select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame, percent: int = 75, n: int = 5) -> DataFrame:
    """`documents` with one row of each group of near duplicates, the one with the smallest doc_id.

    Of rows with equal doc_id one stays. Rows without doc_id all stay.
    """
    groups = near_duplicates(documents.where("doc_id IS NOT NULL"), percent, n)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    named = documents.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(documents.columns).unionByName(documents.where("doc_id IS NULL"))
