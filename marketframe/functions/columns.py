"""Scalar column expressions: NaN cleanup, guarded division, the trading decision rule, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative gap between forecast and last price above which the decision leaves HOLD.
DECISION_THRESHOLD = 0.01


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Missing values arrive both as NULL and as NaN; Spark orders NaN above every number, so map it to NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode raises on a plain division by zero)."""
    return F.try_divide(_col(num), _col(den))


def decision(predicted: str | Column, last: str | Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """BUY if the relative gap (predicted - last) / last exceeds threshold, SELL below -threshold, else HOLD.

    Comparisons are strict. A missing or NaN price, or a last price of 0, gives NULL: no data is not a signal.
    """
    p, last_ = nan_to_null(predicted), nan_to_null(last)
    gap = F.try_divide(p - last_, last_)
    return (F.when(gap.isNull(), F.lit(None).cast("string"))
            .when(gap > F.lit(threshold), F.lit("BUY"))
            .when(gap < F.lit(-threshold), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, as NumPy's round does on the scaled binary value."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def sign(c: str | Column) -> Column:
    """-1, 0 or 1; zero is its own sign."""
    return F.signum(_col(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
