"""Toxicity scores of texts by a factorization machine over hashed terms.

A linear model adds up the weights of single words; a factorization machine also gives every pair of terms a weight,
the product of their learned factor vectors, and so can tell an insult beside a group's name from either alone.

Terms are the words of a text (runs of letters and digits, ASCII letters lower-cased) and the first 3 to 8 bytes of
each, as 64-bit hashes. The model knows the terms whose shares among toxic and other texts differ more than chance
explains, by a likelihood ratio test.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.words import LOWER, NON_ALPHANUMERIC, find_words, hash_ranges, text_chunks
from marketframe.session import materialize

#: The most labelled rows that a fit reads, the most terms that a model knows, and the factors of each.
TRAINING_ROWS, MAX_TERMS, FACTORS = 20_000, 2048, 4
#: Likelihood ratio from which a term counts; chance alone reaches it for about one term in ten thousand.
LEAST_RATIO = 15.0

_PREFIXES = range(3, 9)
_SLOTS = 1 << 20


@dataclass(frozen=True)
class FactorizationMachine:
    """`terms` in rising order with a weight and a factor vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Probability for each of `texts` texts from distinct (text, term index) pairs."""
        return _sigmoid(_margins(text, term, texts, self.bias, self.weights, self.factors)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(text, term, texts, bias, weights, factors):
    """Margins, and the factor sums that the gradient needs too."""
    sums = np.stack([np.bincount(text, factors[term, f], minlength=texts) for f in range(factors.shape[1])], 1)
    own = np.bincount(text, (factors ** 2).sum(1)[term], minlength=texts)
    return bias + np.bincount(text, weights[term], minlength=texts) + ((sums ** 2).sum(1) - own) / 2, sums


def text_terms(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None):
    """Distinct (text, term) pairs of a chunk. With `wanted` (sorted terms), only those, as indexes into it."""
    words = find_words(data, offsets, NON_ALPHANUMERIC, LOWER)
    folded = LOWER[data]
    texts, terms = [words.text], [words.hash]
    for length in _PREFIXES:
        longer = np.flatnonzero(words.end - words.start > length)
        texts.append(words.text[longer])
        terms.append(hash_ranges(folded, words.start[longer], words.start[longer] + length) ^ np.uint64(length))
    text, term = np.concatenate(texts), np.concatenate(terms)
    if wanted is not None:
        slots = np.zeros(_SLOTS, bool)
        slots[wanted % np.uint64(_SLOTS)] = True
        likely = slots[term % np.uint64(_SLOTS)]
        text, term = text[likely], term[likely]
        place = np.minimum(np.searchsorted(wanted, term), max(len(wanted) - 1, 0))
        found = wanted[place] == term if len(wanted) else np.zeros(len(term), bool)
        text, term = text[found], place[found]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    return text[new], term[new]


def fit_machine(text: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: np.ndarray, factors: int = FACTORS,
                steps: int = 300, decay: float = 5e-5) -> FactorizationMachine:
    """Least log loss with a ridge penalty (factors 20 times that of weights), by Adam over all rows; factors start from a fixed seed."""
    n = len(terms)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    sizes = (1, n, n * factors)
    state = np.concatenate(([np.log(share / (1 - share))], np.zeros(n),
                            np.random.default_rng(7).normal(0, 0.02, n * factors)))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    if not len(toxic):
        steps = 0
    for step in range(1, steps + 1):
        bias, weights, flat = np.split(state, np.cumsum(sizes)[:-1])
        vectors = flat.reshape(n, factors)
        margin, sums = _margins(text, term, len(toxic), bias[0], weights, vectors)
        error = (_sigmoid(margin) - toxic) / len(toxic)
        by_term = np.bincount(term, error[text], minlength=n)
        pairs = np.stack([np.bincount(term, (error * sums[:, f])[text], minlength=n) for f in range(factors)], 1)
        gradient = np.concatenate(([error.sum()], by_term + decay * weights,
                                   (pairs - by_term[:, None] * vectors + 20 * decay * vectors).ravel()))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        state = state - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    bias, weights, flat = np.split(state, np.cumsum(sizes)[:-1])
    return FactorizationMachine(terms, float(bias[0]), weights, flat.reshape(n, factors))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on `labels` (doc_id, toxic 0 or 1) and the texts they name.

    At most `max_rows` labels are read, those with the smallest hash of doc_id. Labels without doc_id, class or
    document are left out; without any, every text scores one half.
    """
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    texts = materialize(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows ids
                        .select("toxic", "text"))

    def terms_of(batches):
        for rows, data, offsets in text_chunks(batches):
            text, term = text_terms(data, offsets)
            toxic = np.asarray(rows.column("toxic"))[text]
            terms, place = np.unique(term, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(place, toxic, len(terms)).astype(np.int64)),
                                              pa.array(np.bincount(place, minlength=len(terms)).astype(np.int64))],
                                             ["term", "toxic", "texts"])

    known = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = known.get(1, 0), known.get(0, 0)
    # likelihood ratio of "this term's share differs between the classes" against "it doesn't"
    rest, rate = F.col("texts") - F.col("toxic"), F.col("texts") / max(toxic + clean, 1)
    ratio = 2 * (F.col("toxic") * F.log(F.greatest(F.col("toxic"), F.lit(1e-9)) / (rate * toxic + 1e-9))
                 + rest * F.log(F.greatest(rest, F.lit(1e-9)) / (rate * clean + 1e-9)))
    chosen = (texts.mapInArrow(terms_of, "term long, toxic long, texts long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).withColumn("ratio", ratio)
              .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "term").limit(MAX_TERMS).select("term").toArrow())
    terms = np.sort(np.asarray(chosen.column("term")).astype(np.int64).view(np.uint64))

    def rows_of(batches):
        for rows, data, offsets in text_chunks(batches):
            text, term = text_terms(data, offsets, terms)
            cuts = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.ListArray.from_arrays(cuts, term.astype(np.int32))],
                                             ["toxic", "terms"])

    table = texts.mapInArrow(rows_of, "toxic int, terms array<int>").toArrow()
    lists = table.column("terms").combine_chunks()
    sizes = np.asarray(lists.value_lengths()) if len(table) else np.empty(0, np.int64)
    return fit_machine(np.repeat(np.arange(len(table)), sizes), np.asarray(lists.flatten()).astype(np.int64),
                       np.asarray(table.column("toxic")).astype(float), terms)


def score_toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """Score of every document: doc_id, score (0 to 1), predicted (1 if the score reaches `threshold`, else 0).

    Null and empty texts have no terms and get the score of the bias alone. Only `text` goes into a score.
    """
    def score(batches):
        for rows, data, offsets in text_chunks(batches):
            text, term = text_terms(data, offsets, model.terms)
            scores = model.scores(text, term, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
