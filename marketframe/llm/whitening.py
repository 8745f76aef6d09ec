"""Whitens embeddings: projects them on their strongest directions and scales each to variance one.

The directions are found by Chebyshev-filtered subspace iteration, which never forms the covariance matrix. Each step is one
pass over the vectors: every task multiplies its centred rows with a narrow block of directions, and Spark adds up the
products. A polynomial of several such steps damps all directions weaker than the block, then a QR and a Rayleigh-Ritz step
order what is left. This goes on until the remaining error of every wanted direction is down to rounding.

Vectors are first rounded to whole steps. So their sums are exact, in whatever order tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored

STEPS = 64
ZERO = 1_000_000
#: Each round of the filter multiplies by the covariance so many times.
DEGREE = 10
MAX_ROUNDS = 40
#: Errors of a certified direction, as shares of the largest variance: small enough at once, or once they stop falling.
TOLERANCE, ROUNDING = 1e-14, 1e-10


class Whitening(NamedTuple):
    """Distinct vectors `n` and their `sums`, the directions as columns, their variances, that of all dimensions together,
    and how far the covariance of the whitened vectors is from the identity."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_steps(vector: str, steps: int = STEPS) -> Column:
    """`vector` in whole numbers, of `steps` a unit; null if it is null or has a null, endless or far too large entry."""
    fits = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0 ** 52 / steps))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + ZERO))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _summed(vectors: DataFrame, product: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """The sum of `product` (a matrix of `width` columns) over all vectors. Only sums by task are shuffled."""
    def add_up(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + product(_rows(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["row", "sums"])

    added = (vectors.select("x").mapInArrow(add_up, f"row int, sums array<{kind}>").groupBy("row")
             .agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")).toPandas())  # one row a dimension
    return np.stack(added.sort_values("row")["sums"].to_numpy())


def fit_whitening(vectors: DataFrame, components: int = 16, block: int | None = None, seed: int = 1) -> Whitening | None:
    """Fit the `components` strongest directions of the vectors `x` (whole numbers, all of one length, each once).

    `block` directions are iterated, three times as many as asked for by default. Directions without variance are left out;
    without any, as for a single vector, there is no result.
    """
    n = vectors.count()
    if not n or not len(vectors.first()["x"]):
        return None
    sums = _summed(vectors, lambda x: x.sum(0)[:, None], 1, "long")[:, 0]
    total = float(_summed(vectors, lambda x: (_centred(x, n, sums) ** 2).sum(0)[:, None], 1).sum()) / n
    if not total:
        return None
    size = min(block or 3 * components, len(sums))

    def multiply(directions: np.ndarray) -> np.ndarray:
        def product(x):
            rows = _centred(x, n, sums)
            return rows.T @ (rows @ directions)
        return _summed(vectors, product, directions.shape[1]) / n

    found, error = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(sums), size)))[0], np.inf
    for _ in range(MAX_ROUNDS):
        image = multiply(found)
        variances, turn = np.linalg.eigh((found.T @ image + image.T @ found) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        found, image = found @ turn, image @ turn
        last, error = error, np.linalg.norm(image - found * variances, axis=0)[:components].max()
        if error <= TOLERANCE * variances[0] or last / 2 < error <= ROUNDING * variances[0]:
            break
        # Chebyshev polynomial that stays small from 0 to the weakest direction of the block, and grows beyond
        middle = max(variances[-1], 1e-10 * variances[0]) / 2
        scale = first = middle / (variances[0] - middle)
        before, now = found, (image - middle * found) * scale / middle
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, 2 * following / middle * (multiply(now) - middle * now) - scale * following * before
            scale = following
        found = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError(f"directions not found in {MAX_ROUNDS} rounds: error {error:.3g} of {variances[0]:.3g}")
    strong = variances[:components] > 1e-13 * total
    found, variances = found[:, :components][:, strong], variances[:components][strong]

    def covariance(x):
        rows = _centred(x, n, sums) @ (found / np.sqrt(variances))
        return rows.T @ rows
    identity_error = float(np.abs(_summed(vectors, covariance, len(variances)) / n - np.eye(len(variances))).max())
    return Whitening(n, sums, found, variances, total, identity_error)


def whiten(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector along the strongest directions of all distinct vectors, one row for each direction.

    Returns the id, component (from 1, strongest first), n (distinct vectors), deviation (sum over dimensions of the squared
    distance from the mean, times n squared, exact; null beyond 64 bits), whitened, explained (the direction's share of all
    variance) and identity_error (see `Whitening`). Vectors that are null or have a null, endless or far too large entry take
    no part. Vectors of another length are whitened among themselves. Repeated rows stay, but count once in the fit.
    """
    rows = embeddings.select(F.col(id_column), whole_steps(vector).alias("x")).where("x IS NOT NULL")
    distinct = stored(rows.select("x").distinct())
    lengths = [r[0] for r in distinct.select(F.size("x")).distinct().collect()]  # one, unless vectors of several kinds are mixed
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    id_type = rows.schema[id_column].dataType.simpleString()
    result = rows.sparkSession.createDataFrame([], f"`{id_column}` {id_type}, {schema}")
    for length in sorted(lengths):
        model = fit_whitening(distinct.where(F.size("x") == length), components)
        if model:
            result = result.unionByName(_projected(rows.where(F.size("x") == length), model, f"`{id_column}` {id_type}, {schema}"))
    return result


def _projected(rows: DataFrame, model: Whitening, schema: str) -> DataFrame:
    count = len(model.variances)

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, whole = _rows(batch), model.sums // model.n
            centred = _centred(x, model.n, model.sums)
            distance = model.n * (x - whole) - (model.sums - whole * model.n)
            fits = (centred ** 2).sum(1) * float(model.n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((distance * distance).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            of_component = lambda values: pa.array(np.tile(values, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), of_component(np.arange(1, count + 1, dtype=np.int32)), of_component(np.full(count, model.n)),
                 deviation.take(each), pa.array((centred @ (model.directions / np.sqrt(model.variances))).ravel()),
                 of_component(model.variances / model.total), of_component(np.full(count, model.identity_error))],
                [batch.schema.names[0], "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
