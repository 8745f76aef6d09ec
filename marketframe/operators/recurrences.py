"""Exponential moving averages evaluated with window sums instead of a row-by-row loop.

The recursion e(1) = x(1), e(n) = (1 - a) e(n-1) + a x(n) unrolls, with q = 1 - a and
rows numbered i = 1, 2, ... from the start of a block, to

    e(i) = q^i * sum_{j <= i} w(j) * x(j) * q^-j,    w(1) = 1, w(j > 1) = a,

a running sum that Spark evaluates in one pass per (series, block) inside the JVM.
q^-i grows without bound, so a block may hold at most ``max_block_rows(span)`` rows.
Each block is seeded with the first row of its halo instead of the true state; the
halo is ``settle_rows(span)`` rows long, after which the seed's weight q^halo is
below 1e-20 and the values equal those of the unsplit recursion to double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# ln of the largest power of 1/q kept in a running sum (1e300, below the double limit).
_LN_SCALE_LIMIT = math.log(1e300)
# ln(1e20): how far a wrong seed must decay before a row's value is used.
_LN_SETTLE = math.log(1e20)


def alpha(span: float) -> float:
    """Smoothing factor of an exponential average of the given span: 2 / (span + 1)."""
    if span < 1:
        raise ValueError("span must be at least 1")
    return 2.0 / (span + 1.0)


def settle_rows(span: float) -> int:
    """Rows after which a seed error has decayed below 1e-20 of its size."""
    a = alpha(span)
    return 0 if a >= 1.0 else int(math.ceil(_LN_SETTLE / -math.log1p(-a)))


def max_block_rows(span: float) -> int:
    """Longest run of rows whose running sum stays finite."""
    a = alpha(span)
    return 1 << 30 if a >= 1.0 else int(math.floor(_LN_SCALE_LIMIT / -math.log1p(-a)))


def block_start(x: Column, w: Window) -> Column:
    """The first value of ``x`` in each block, the ``base`` that ``ema`` needs as a column of its own."""
    return F.first(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def ema(x: Column, span: float, local_index: Column, w: Window, base: Column) -> Column:
    """Exponential average of ``x`` seeded with the value on ``local_index`` 1 of each window partition.

    ``w`` must be an ordered window over one block; ``local_index`` counts its rows from 1. What is
    averaged is the distance from ``base``, so that first rows and flat series come out exact.
    """
    a = alpha(span)
    if a >= 1.0:
        return x
    q = 1.0 - a
    weight = F.when(local_index == 1, F.lit(1.0)).otherwise(F.lit(a))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return base + F.pow(F.lit(q), local_index) * F.sum(weight * (x - base) * F.pow(F.lit(q), -local_index)).over(running)
