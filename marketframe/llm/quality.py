"""Quality grades of texts by ordinal regression on hashed text features.

The model is a cumulative-link (proportional odds) regression: one weight vector over hashed features gives a
latent score s, and ordered thresholds t_1 < t_2 < ... give P(grade >= k) = sigmoid(s - t_k). The tail probability
selects documents, and the sum of all tails is the expected grade.

Features are the words themselves, their shapes (`Aa`, `a,`, `A!`), and repeats of the word before; each counts with
the square root of its share of the text's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.words import LOWER, WHITE_SPACE, find_words, hash_ranges, text_chunks

#: Hashed feature space, and the most labelled rows that a fit reads.
BUCKETS = 1 << 18
TRAINING_ROWS = 6000

_REPEAT, _EMPTY = BUCKETS - 1, BUCKETS - 2
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[48:58], _SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = 48, 65, 97, 97


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature bucket and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one row per score."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds[None, :], -30, 30)))


def hashed_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of every distinct feature of every text; a text without words has one feature only."""
    words = find_words(data, offsets, WHITE_SPACE, LOWER)
    texts = len(offsets) - 1
    counts = np.bincount(words.text, minlength=texts)
    shape = _SHAPES[data]
    first = np.zeros(len(data), bool)
    first[words.start] = True
    kept = first.copy()
    kept[1:] |= shape[1:] != shape[:-1]
    place = np.concatenate(([0], np.cumsum(kept)))
    shapes = hash_ranges(shape[kept], place[words.start], np.maximum(place[words.end], place[words.start] + 1))
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    wordless = np.flatnonzero(counts == 0)
    text = np.concatenate((words.text, words.text, words.text[again], wordless))
    room = np.uint64(_EMPTY)
    bucket = np.concatenate((words.hash % room, (shapes ^ np.uint64(0x5BD1E995)) % room,
                             np.full(len(again), _REPEAT, np.uint64), np.full(len(wordless), _EMPTY, np.uint64)))
    key, count = np.unique(text.astype(np.int64) * BUCKETS + bucket.astype(np.int64), return_counts=True)
    text = key // BUCKETS
    return text, key % BUCKETS, np.sqrt(count / np.maximum(counts[text], 1))


def fit_ordinal(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, grade: np.ndarray,
                steps: int = 250, decay: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood with a small ridge penalty, by Adam over all rows.

    Buckets seen in fewer than three rows keep weight 0. Grades count from 0; the highest that occurs sets the number
    of thresholds. With a single grade (or no row) every text gets that grade.
    """
    weights = np.zeros(BUCKETS)
    top = int(grade.max()) if len(grade) else 0
    if len(np.unique(grade)) < 2:
        return OrdinalModel(weights, np.full(max(top, 1), -30.0 if top else 30.0))
    known = np.bincount(bucket, minlength=BUCKETS)[bucket] >= 3
    used, column = np.unique(bucket[known], return_inverse=True)
    row, value = row[known], value[known]
    share = np.array([(grade >= k).mean() for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    start = -np.log(share / (1 - share))
    # thresholds are a first value and log gaps, so that they stay in order
    state = np.concatenate((np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    n, rows = len(used), np.arange(len(grade))
    for step in range(1, steps + 1):
        gaps = np.exp(state[n + 1:])
        bounds = np.concatenate(([-np.inf], state[n] + np.concatenate(([0.0], np.cumsum(gaps))), [np.inf]))
        score = np.bincount(row, value * state[column], minlength=len(grade))
        low, high = sigmoid(score - bounds[grade]), sigmoid(score - bounds[grade + 1])
        low, high = np.where(grade == 0, 1.0, low), np.where(grade == top, 0.0, high)
        mass = np.maximum(low - high, 1e-9)
        d_low, d_high = low * (1 - low) / mass, high * (1 - high) / mass
        slope = np.zeros((len(grade), top))
        slope[rows[grade > 0], grade[grade > 0] - 1] += d_low[grade > 0]
        slope[rows[grade < top], grade[grade < top]] -= d_high[grade < top]
        by_bound = slope.sum(0) / len(grade)
        gradient = np.concatenate((
            np.bincount(column, value * (d_high - d_low)[row], minlength=n) / len(grade) + decay * state[:n],
            [by_bound.sum()], gaps * np.cumsum(by_bound[::-1])[::-1][1:]))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        state -= 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = state[:n]
    return OrdinalModel(weights, state[n] + np.concatenate(([0.0], np.cumsum(np.exp(state[n + 1:])))))


def train_quality(documents: DataFrame, ratings: DataFrame, max_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on `ratings` (doc_id, grade) and the texts they name.

    At most `max_rows` ratings are read, those with the smallest hash of doc_id; so a rerun takes the same ones.
    Ratings without doc_id, grade or document are left out.
    """
    sample = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
              .where("doc_id IS NOT NULL AND grade >= 0").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))

    def features(batches):
        for rows, data, offsets in text_chunks(batches):
            text, bucket, value = hashed_features(data, offsets)
            cuts = np.searchsorted(text, np.arange(len(offsets)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("grade"), pa.ListArray.from_arrays(cuts.astype(np.int32), bucket.astype(np.int32)),
                 pa.ListArray.from_arrays(cuts.astype(np.int32), value.astype(np.float32))],
                ["grade", "bucket", "value"])

    table = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows ids
             .select("grade", "text").mapInArrow(features, "grade int, bucket array<int>, value array<float>").toArrow())
    lists = table.column("bucket").combine_chunks()
    sizes = np.asarray(lists.value_lengths()) if len(table) else np.empty(0, np.int64)
    return fit_ordinal(np.repeat(np.arange(len(table)), sizes), np.asarray(lists.flatten()).astype(np.int64),
                       np.asarray(table.column("value").combine_chunks().flatten()).astype(float),
                       np.asarray(table.column("grade")).astype(np.int64))


def _tails(model: OrdinalModel, data: np.ndarray, offsets: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    text, bucket, value = hashed_features(data, offsets)
    tails = model.tails(np.bincount(text, value * model.weights[bucket], minlength=len(offsets) - 1))
    return tails, tails[:, min(at_least, tails.shape[1]) - 1]


def grade_documents(documents: DataFrame, model: OrdinalModel, at_least: int = 1, threshold: float = 0.5) -> DataFrame:
    """Expected grade and tail probability of every document: doc_id, expected_grade, tail_probability, selected.

    A document is selected if P(grade >= `at_least`) reaches `threshold`. Null and empty texts are graded by the
    feature "no words". Other columns of `documents` don't matter.
    """
    def score(batches):
        for rows, data, offsets in text_chunks(batches):
            tails, tail = _tails(model, data, offsets, at_least)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(tails.sum(1)), pa.array(tail),
                                              pa.array(tail >= threshold)],
                                             ["doc_id", "expected_grade", "tail_probability", "selected"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, expected_grade double, tail_probability double, selected boolean")


def select_documents(documents: DataFrame, model: OrdinalModel, at_least: int = 1, threshold: float = 0.5) -> DataFrame:
    """The rows of `documents` that `grade_documents` selects, with their columns as they are."""
    def select(batches):
        for rows, data, offsets in text_chunks(batches):
            yield rows.filter(pa.array(_tails(model, data, offsets, at_least)[1] >= threshold))

    return documents.mapInArrow(select, documents.schema)
