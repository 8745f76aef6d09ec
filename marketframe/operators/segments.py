"""Moments of every stretch of a series, from which those of any training set are added up.

The validation splits of an asset all train on its rows up to some point. Their ends cut the series into
segments, and each row is summarized once, in its segment: count, means, extremes and co-moments of
features and target. Any training set is the first few segments, merged. So rows are read once however
many models are fitted, a task merges what it reads of an asset, and only summaries are shuffled.

Rows with different features missing are summarized apart (``missing`` has a bit for each column). So a
gap can later be filled with a training median, whose value depends on the split.
"""

from __future__ import annotations

import copy
import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.schemas import MODEL_FEATURES
from marketframe.session import materialize

K = len(MODEL_FEATURES)
COLUMNS = [*MODEL_FEATURES, "target"]
WIDTH = len(COLUMNS)
HOLDOUT = -1
# Trains on all labelled rows and tests on none.
FULL = -2
N_FOLDS = 5
SPLITS = (HOLDOUT, *range(N_FOLDS))
# Summaries that a task holds at once.
MAX_HELD = 2048
_PAIRS = np.triu_indices(WIDTH)
SUMS = ("symbol string, n_rows long, segment int, missing long, n long, mean array<double>, low array<double>, "
        "high array<double>, moments array<double>")


def train_end(split: int, n: Column) -> Column:
    """Number of the last training row of a split, for ``n`` labelled rows."""
    if split == FULL:
        return n
    if split == HOLDOUT:
        return n - F.floor((n + 4) / 5)
    return n - (N_FOLDS - split) * F.floor(n / 6)


def last_segment(split: int, n: Column) -> Column:
    """Number of the last segment that the split trains on."""
    return functools.reduce(operator.add, [(train_end(s, n) < train_end(split, n)).cast("int") for s in SPLITS])


def _segment() -> Column:
    n = F.col("n_rows") - 1
    passed = [(F.col("row_num") > end).cast("int") for end in (*[train_end(s, n) for s in SPLITS], n)]
    return functools.reduce(operator.add, passed)


def merge(n: np.ndarray, mean: np.ndarray, moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Count, mean and co-moments of several groups of rows together."""
    total = n.sum()
    centre = n @ mean / total
    apart = mean - centre
    return total, centre, moments.sum(0) + (apart * n[:, None]).T @ apart


def _summaries(held: dict) -> pa.RecordBatch:
    """(symbol, n_rows, segment, missing) -> (n, mean, low, high, moments) as rows."""
    keys, values = zip(*held.items())
    symbol, n_rows, segment, missing = zip(*keys)
    n, mean, low, high, moments = zip(*values)
    return pa.RecordBatch.from_arrays(
        [pa.array(symbol, pa.string()), pa.array(n_rows), pa.array(segment, pa.int32()), pa.array(missing), pa.array([int(x) for x in n]),
         *[pa.array(list(x)) for x in (mean, low, high)], pa.array([m[_PAIRS] for m in moments])],
        [part.split()[0] for part in SUMS.split(", ")])


def _summarize(batches):
    held = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([np.asarray(batch.column(c).fill_null(np.nan)) for c in COLUMNS])
        absent = np.isnan(rows)
        rows[absent] = 0.0
        names = batch.column("symbol").dictionary_encode()
        keys = np.column_stack([names.indices.fill_null(-1).to_numpy(zero_copy_only=False), np.asarray(batch.column("n_rows")),
                                np.asarray(batch.column("segment")), absent @ (1 << np.arange(WIDTH))])
        order = np.lexsort(keys.T)
        keys, rows = keys[order], rows[order]
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist() + [len(keys)]
        symbols = names.dictionary.to_pylist()
        for begin, end in zip(edges, edges[1:]):
            own, (name, *rest) = rows[begin:end], keys[begin].tolist()
            mean = own.mean(0)
            apart = own - mean
            found = (float(len(own)), mean, own.min(0), own.max(0), apart.T @ apart)
            key = (symbols[name] if name >= 0 else None, *rest)
            if key in held:
                old = held[key]
                n, mean, moments = merge(*[np.array([old[i], found[i]]) for i in (0, 1, 4)])
                found = (n, mean, np.minimum(old[2], found[2]), np.maximum(old[3], found[3]), moments)
            held[key] = found
        if len(held) >= MAX_HELD:
            yield _summaries(held)
            held.clear()
    if held:
        yield _summaries(held)


def segment_sums(rows: DataFrame, segment: Column | None = None) -> DataFrame:
    """Summaries of model rows, one or a few per (symbol, segment, missing). The newest row, without target, is a segment too.

    ``segment`` numbers the segments, from 0 in time order, where others than those of the validation splits are wanted.
    """
    number = _segment() if segment is None else segment
    chosen = rows.select("symbol", F.col("n_rows").cast("long"), number.cast("int").alias("segment"), *COLUMNS)
    return materialize(chosen.mapInArrow(_summarize, SUMS))


def whole_sums(sums: DataFrame) -> DataFrame:
    """``sums`` with the segments of an asset merged as far as a task has them, where segments don't matter."""
    def merged(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            own, groups = Sums(pa.Table.from_batches([batch])), {}
            for i, key in enumerate(zip(*[batch.column(c).to_pylist() for c in ("symbol", "n_rows", "missing")])):
                groups.setdefault(key, []).append(i)
            found = {}
            for (symbol, n_rows, missing), at in groups.items():
                n, mean, moments = merge(own.n[at], own.mean[at], own.moments[at])
                found[symbol, n_rows, 0, missing] = n, mean, own.low[at].min(0), own.high[at].max(0), moments
            yield _summaries(found)
    return sums.mapInArrow(merged, SUMS)


class Sums:
    """The summaries of one asset as arrays; values of missing columns are 0."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        matrix = lambda name: np.asarray(table.column(name).combine_chunks().flatten()).reshape(len(table), -1)
        self.segment = np.asarray(table.column("segment"))
        self.n = np.asarray(table.column("n")).astype(float)
        self.present = (np.asarray(table.column("missing"))[:, None] >> np.arange(WIDTH)) & 1 == 0
        self.mean, self.low, self.high = matrix("mean"), matrix("low"), matrix("high")
        self.moments = np.zeros((len(table), WIDTH, WIDTH))
        self.moments[:, _PAIRS[0], _PAIRS[1]] = self.moments[:, _PAIRS[1], _PAIRS[0]] = matrix("moments")

    def up_to(self, last: int) -> Sums:
        """The summaries of the segments up to ``last`` alone."""
        part, chosen = copy.copy(self), self.segment <= last
        for name, values in vars(self).items():
            setattr(part, name, values[chosen])
        return part


def correlations(sums: Sums) -> np.ndarray:
    """|r| of every two features over the rows that have both; NaN for under two rows or a constant feature."""
    both = sums.present[:, :K, None] & sums.present[:, None, :K]
    mean, weight = sums.mean[:, :K, None], sums.n[:, None, None] * both
    n = weight.sum(0)
    with np.errstate(invalid="ignore", divide="ignore"):
        apart = np.where(both, mean - (weight * mean).sum(0) / n, 0.0)  # of the first feature of each pair
        spread = (np.einsum("pii->pi", sums.moments[:, :K, :K])[:, :, None] * both + weight * apart ** 2).sum(0)
        together = (sums.moments[:, :K, :K] * both + weight * apart * apart.transpose(0, 2, 1)).sum(0)
        found = np.abs(together / np.sqrt(spread * spread.T))
    varies = np.where(both, sums.low[:, :K, None], np.inf).min(0) < np.where(both, sums.high[:, :K, None], -np.inf).max(0)
    return np.where((n >= 2) & varies & varies.T, found, np.nan)


def fit_ridge(sums: Sums, last: int, keep: np.ndarray, medians: np.ndarray, alpha: float) -> dict:
    """The ridge model trained on the segments up to ``last``, gaps filled with ``medians``; arrays are 26 wide.

    Features that ``keep`` leaves out, or without a training value, get coefficient 0.
    """
    train = sums.segment <= last
    present, weight = sums.present[train][:, :K], sums.n[train]
    used = keep & present.any(0)
    mean = sums.mean[train].copy()
    mean[:, :K] = np.where(present, mean[:, :K], np.nan_to_num(medians))
    n, mean, moments = merge(weight, mean, sums.moments[train])
    low, high = np.where(present, sums.low[train][:, :K], np.inf).min(0), np.where(present, sums.high[train][:, :K], -np.inf).max(0)
    flat = ~(low < high)
    mean[:K] = np.where(flat & present.any(0), low, mean[:K])
    scale = np.where(flat, 1.0, np.sqrt(np.diag(moments)[:K] / n))
    fitted = np.flatnonzero(used & ~flat)
    coefficients = np.zeros(K)
    if len(fitted):
        z = moments[np.ix_(fitted, fitted)] / np.outer(scale[fitted], scale[fitted])
        coefficients[fitted] = np.linalg.solve(z + alpha * np.eye(len(fitted)), moments[fitted, K] / scale[fitted])
    return {"used": used, "means": mean[:K], "scales": scale, "coefficients": coefficients, "intercept": mean[K]}
