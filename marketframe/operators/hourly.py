"""Indicators as hourly runs first computed them.

Every hour the collector computes the indicators of each asset over its last 30 days and stores the rows it hasn't stored
yet. So a row keeps the values of the first run that saw it: averages start 30 days before that run, and points that
landed later play no part.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators import indicators, recurrences, series
from marketframe.schemas import INDICATOR_COLUMNS

HOUR = 3_600_000_000
BATCH = 30 * 24 * HOUR
# Runs of an asset with more landed rows than ROWS_AT_ONCE are computed together by stretches of this length; each row is
# needed in at most four of them. Those of a smaller one are computed all together.
STRETCH = BATCH // 3
ROWS_AT_ONCE = 20_000
# Most cells (runs x rows) computed at once, unless a single run has more rows.
CELLS = 250_000
# Rows before a new one that its indicators depend on; the weight of older ones in the averages is below 1e-20.
REACH = sum(recurrences.settle_rows(span) for span in indicators.MACD_SPANS)


def batch_indicators(points: DataFrame) -> DataFrame:
    """One row per (symbol, ts) of landed points, with the indicators of the first hourly run that stored it.

    A run at a full hour sees the first landing of every point landed by then and takes the 30 days up to that hour. A
    point that lands after it has left those 30 days is in no run's batch. Such a backfilled point gets the batch of its
    own hour, computed again from what has landed when it arrives. A point without a landing time counts as landed last.
    """
    valid = (series.clean_points(points).where(F.col("price").isNotNull())
             .withColumn("fetched_at", F.coalesce("fetched_at", F.lit("9999-12-31").cast("timestamp"))))
    first = valid.groupBy("symbol", "ts").agg(*[F.min_by(c, "fetched_at").alias(c) for c in ("price", "volume")],
                                              F.min("fetched_at").alias("landed"))
    hour = lambda micros: F.ceil(micros / F.lit(HOUR)).cast("long") * F.lit(HOUR)
    timed = (first.select("symbol", F.unix_micros("ts").alias("at"), "price", "volume", F.unix_micros("landed").alias("landed"))
             .withColumn("known", hour(F.greatest("landed", "at")))
             .withColumn("run", F.when(F.col("at") > F.col("known") - BATCH, F.col("known")).otherwise(hour(F.col("at")))))
    stretch = lambda micros: F.floor(micros / F.lit(STRETCH))
    large = points.groupBy("symbol").agg((F.count(F.lit(1)) > ROWS_AT_ONCE).alias("large")).where("large")
    stretches = F.when(F.col("large"), F.sequence(stretch(F.col("at")), stretch(F.col("at") + BATCH)))
    spread = (timed.where("at IS NOT NULL").join(F.broadcast(large), "symbol", "left")
              .withColumn("stretch", F.explode(F.coalesce(stretches, F.array(F.lit(0).cast("long")))))
              .withColumn("own", F.col("large").isNull() | (F.col("stretch") == stretch(F.col("run")))).drop("large"))
    values = ", ".join(f"{c} double" for c in ["price", "volume", *INDICATOR_COLUMNS])
    computed = spread.groupBy("symbol", "stretch").applyInArrow(_first_values, f"symbol string, at long, {values}")
    return computed.select("symbol", F.timestamp_micros("at").alias("ts"), "price", "volume", *INDICATOR_COLUMNS)


def _first_values(rows: pa.Table) -> pa.Table:
    """The own rows of one asset's stretch, each with the indicators of its run's batch.

    Averages and windows look back over ``REACH`` rows, so of a long batch only its new rows and those before them are
    computed. The extremes of each batch come from those of its hours.
    """
    rows = rows.sort_by("at")
    at, landed, known, run, price = (rows[c].to_numpy() for c in ("at", "landed", "known", "run", "price"))
    own = np.flatnonzero(rows["own"].to_numpy())
    runs, of = np.unique(np.stack([run[own], known[own]], axis=1), axis=0, return_inverse=True)
    lowest, highest = _extremes(runs, at, np.maximum(landed, at), price)
    out = np.full((len(INDICATOR_COLUMNS), len(own)), np.nan)
    width, held = 0, []
    for piece in _pieces(runs, own, of.reshape(-1), at, landed):
        if held and (len(held) + 1) * max(width, len(piece[1])) > CELLS:
            _compute(held, price, lowest, highest, out)
            width, held = 0, []
        width = max(width, len(piece[1]))
        held.append(piece)
    if held:
        _compute(held, price, lowest, highest, out)
    kept = rows.select(["symbol", "at", "price", "volume"]).take(pa.array(own))
    for name, column in zip(INDICATOR_COLUMNS, out):
        kept = kept.append_column(name, pa.array(column, from_pandas=True))
    return kept


def _extremes(runs: np.ndarray, at: np.ndarray, since: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest price of each run's batch; ``since`` is when a row was first there to be seen.

    A batch is 720 whole hours. Per hour, the extremes of what was known at each run's time are running ones.
    """
    hour = -(-at // HOUR)
    ends = runs[:, 0] // HOUR
    lowest, highest = np.full(len(runs), np.inf), np.full(len(runs), -np.inf)
    order = np.argsort(runs[:, 1], kind="stable")
    hours = BATCH // HOUR
    first, count = hour.min(), int(hour.max() - hour.min()) + 1
    low, high = np.full(count, np.inf), np.full(count, -np.inf)
    seen, by_time = 0, np.argsort(since, kind="stable")
    arrived = np.searchsorted(since[by_time], runs[order, 1], "right")
    for i, until in zip(order, arrived):
        new = by_time[seen:until]
        np.minimum.at(low, hour[new] - first, price[new])
        np.maximum.at(high, hour[new] - first, price[new])
        seen = max(seen, until)
        begin, end = max(0, ends[i] - hours + 1 - first), ends[i] + 1 - first
        lowest[i], highest[i] = low[begin:end].min(), high[begin:end].max()
    return lowest, highest


def _pieces(runs: np.ndarray, own: np.ndarray, of: np.ndarray, at: np.ndarray, landed: np.ndarray
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The parts of each run's batch to compute: new rows close together, and up to ``REACH`` rows of the batch before them.

    Yields the run, the rows of the part, which own rows are new in it, and their places in the part.
    """
    by_run = np.argsort(of, kind="stable")
    edges = np.searchsorted(of[by_run], np.arange(len(runs) + 1))
    oldest = np.searchsorted(at, runs[:, 0] - BATCH, "right")
    for i, known in enumerate(runs[:, 1]):
        mine = by_run[edges[i]:edges[i + 1]]
        apart = np.flatnonzero(np.diff(own[mine]) > REACH) + 1 if len(mine) > 1 else ()
        for new in np.split(mine, apart) if len(apart) else (mine,):
            first, last, back = own[new[0]], own[new[-1]], REACH
            while True:
                low = max(oldest[i], first - back)
                batch = low + np.flatnonzero(landed[low:last + 1] <= known)
                before = np.searchsorted(batch, first)
                if before >= REACH or low == oldest[i]:
                    break
                back *= 2
            batch = batch[max(0, before - REACH):]
            yield i, batch, new, np.searchsorted(batch, own[new])


def _compute(pieces: list, price: np.ndarray, lowest: np.ndarray, highest: np.ndarray, out: np.ndarray) -> None:
    """Fill in the indicators of the new rows of several parts of batches at once."""
    run, sizes = np.array([p[0] for p in pieces]), np.array([len(p[1]) for p in pieces])
    filled = np.arange(sizes.max()) < sizes[:, None]
    prices = np.zeros(filled.shape)
    prices[filled] = price[np.concatenate([p[1] for p in pieces])]
    values = batch_values(prices, lowest[run], highest[run])
    line = np.repeat(np.arange(len(pieces)), [len(p[2]) for p in pieces])
    new, place = np.concatenate([p[2] for p in pieces]), np.concatenate([p[3] for p in pieces])
    for i, name in enumerate(INDICATOR_COLUMNS):
        out[i, new] = values[name][line, place]


def _trailing(values: np.ndarray, rows: int, before: float) -> list[np.ndarray]:
    """For each place of each batch its last ``rows`` values, oldest first, as one array for each; places before the first row hold ``before``."""
    padded = np.pad(values, ((0, 0), (rows - 1, 0)), constant_values=before)
    return [padded[:, i:i + values.shape[1]] for i in range(rows)]


def _average(values: np.ndarray, span: float) -> np.ndarray:
    """Exponential average along each batch, seeded with its first value."""
    out, a = values.copy(), recurrences.alpha(span)
    for i in range(1, values.shape[1]):
        out[:, i] = out[:, i - 1] + a * (values[:, i] - out[:, i - 1])
    return out


def batch_values(price: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> dict[str, np.ndarray]:
    """The stored indicators of many batches at once, with the formulas of ``indicators``.

    ``price`` has one batch per row, oldest price first. What follows a batch's last price is never looked at by the
    places before it. ``lowest`` and ``highest`` are each batch's extremes.
    """
    number = np.arange(1, price.shape[1] + 1)
    full = lambda values, rows: np.where(number >= rows, values, np.nan)
    delta = np.diff(price, axis=1, prepend=price[:, :1])
    gain, loss = (sum(_trailing(np.maximum(d, 0.0), indicators.RSI_PERIOD, 0.0)) for d in (delta, -delta))
    rows = np.minimum(number, indicators.RSI_PERIOD)
    rsi = 100 - 100 / (1 + gain / rows / (loss / rows + indicators.EPS))
    low = functools.reduce(np.minimum, _trailing(rsi, indicators.STOCH_PERIOD, np.inf))
    high = functools.reduce(np.maximum, _trailing(rsi, indicators.STOCH_PERIOD, -np.inf))

    if indicators.ADX_PERIOD != indicators.RSI_PERIOD:
        gain, loss = (sum(_trailing(np.maximum(d, 0.0), indicators.ADX_PERIOD, 0.0)) for d in (delta, -delta))
    up, down = gain / indicators.ADX_PERIOD, loss / indicators.ADX_PERIOD
    dx = np.abs(up - down) / (up + down + indicators.EPS) * 100

    short, long_, signal = indicators.MACD_SPANS
    macd = _average(price, short) - _average(price, long_)
    macd_signal = _average(macd, signal)

    recent = _trailing(price, indicators.BOLLINGER_PERIOD, 0.0)
    mean = np.stack(recent, axis=2).mean(axis=2)
    sma = full(mean, indicators.BOLLINGER_PERIOD)
    width = indicators.BOLLINGER_WIDTH * np.sqrt(sum((values - mean) ** 2 for values in recent) / (indicators.BOLLINGER_PERIOD - 1))
    levels = {name: np.broadcast_to((lowest + (highest - lowest) * ratio)[:, None], price.shape)
              for name, ratio in indicators.FIBONACCI_LEVELS}
    return {"rsi": rsi, "macd": macd, "macd_signal": macd_signal, "macd_histogram": macd - macd_signal,
            "sma": sma, "upper_band": sma + width, "lower_band": sma - width,
            "adx": full(sum(_trailing(dx, indicators.ADX_PERIOD, 0.0)) / indicators.ADX_PERIOD, 2 * indicators.ADX_PERIOD - 1),
            "stoch_rsi": full((rsi - low) / (high - low + indicators.EPS) * 100, indicators.STOCH_PERIOD), **levels}
