"""Technical indicators per series row, for any number of series in one job.

Every function keeps the collector's formulas, including the non-textbook ones:
RSI uses simple (not Wilder) means over partial windows, the directional index uses
closes only, and Fibonacci levels span the whole series, later rows included.
Windows count rows, not days. Series are laid out by ``layout`` so that no series,
however long, is computed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import layout, recurrences
from marketframe.schemas import INDICATOR_COLUMNS

EPS = 1e-10
# Fibonacci retracement ratios and the names of the levels they give, low to high.
FIBONACCI_LEVELS = [("fibo_23", 0.236), ("fibo_38", 0.382), ("fibo_50", 0.5), ("fibo_61", 0.618), ("fibo_78", 0.786)]

RSI_PERIOD = 14
STOCH_PERIOD = 14
BOLLINGER_PERIOD = 20
BOLLINGER_WIDTH = 2.0
SMA_PERIOD = 20
EMA_SPAN = 20
MACD_SPANS = (12, 26, 9)
ADX_PERIOD = 14
VOLUME_PERIOD = 14


@dataclass(frozen=True)
class Layout:
    """A blocked series frame and how to window over it."""

    frame: DataFrame
    window: Window
    rows_per_block: int
    halo: int

    @property
    def local_index(self) -> Column:
        """Row number within the extended block (halo included), from 1."""
        return F.col("row_num") - layout.block_start(self.rows_per_block, self.halo) + 1


def lay_out(series: DataFrame, reach: int = 0, ema_spans: Sequence[Sequence[float]] = (),
            keys: Sequence[str] = ("symbol",), rows_per_block: int | None = None,
            series_aggs: dict | None = None, whole: bool = False) -> Layout:
    """Number and block ``series`` for windows reaching ``reach`` rows back and the given EMA chains.

    ``ema_spans`` lists chains of exponential averages applied one after another (MACD's
    signal is a span-9 average of a span-12/26 difference, the chain ((12, 26), (9,))).
    With ``whole``, each series stays in one task (see ``layout.by_length``).
    """
    halo = reach
    limit = layout.ROWS_PER_BLOCK
    for chain in ema_spans:
        halo = max(halo, sum(max(recurrences.settle_rows(s) for s in stage) for stage in chain))
        for stage in chain:
            for s in stage:
                limit = min(limit, recurrences.max_block_rows(s))
    block = rows_per_block or (limit - halo if ema_spans else limit)
    if block <= halo:
        raise ValueError("block too short for the requested halo")
    numbered = layout.number_rows(series, keys, series_aggs=series_aggs, whole=whole)
    return Layout(layout.blocked(numbered, block, halo, keys=keys, whole=whole), layout.block_window(keys), block, halo)


def add_price_changes(df: DataFrame, w: Window) -> DataFrame:
    """delta from the previous row (NULL on row 1), gain = positive delta else 0, loss = -negative delta else 0."""
    delta = F.col("price") - F.lag("price").over(w)
    return (df.withColumn("delta", delta)
            .withColumn("gain", F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0.0)))
            .withColumn("loss", F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0.0))))


def add_rsi(df: DataFrame, w: Window, period: int = RSI_PERIOD) -> DataFrame:
    """RSI from plain means of gain and loss over the last ``period`` rows, shorter windows at the start."""
    frame = layout.trailing(w, period)
    g, l_ = F.avg("gain").over(frame), F.avg("loss").over(frame)
    return df.withColumn("rsi", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / (l_ + F.lit(EPS))))


def add_stoch_rsi(df: DataFrame, w: Window, period: int = STOCH_PERIOD) -> DataFrame:
    """Where RSI sits within its range over the last ``period`` rows, 0 to 100; NULL before row ``period``."""
    frame = layout.trailing(w, period)
    lo, hi = F.min("rsi").over(frame), F.max("rsi").over(frame)
    value = (F.col("rsi") - lo) / (hi - lo + F.lit(EPS)) * F.lit(100.0)
    return df.withColumn("stoch_rsi", F.when(F.col("row_num") >= period, value))


def add_sma(df: DataFrame, w: Window, period: int = SMA_PERIOD, out: str = "sma", col: str = "price") -> DataFrame:
    """Mean of ``col`` over the last ``period`` rows, NULL until ``period`` rows exist."""
    return df.withColumn(out, F.when(F.col("row_num") >= period, F.avg(col).over(layout.trailing(w, period))))


def add_bollinger(df: DataFrame, w: Window, period: int = BOLLINGER_PERIOD, width: float = BOLLINGER_WIDTH
                  ) -> DataFrame:
    """sma and bands at sma +- width * sample standard deviation over the last ``period`` rows."""
    frame = layout.trailing(w, period)
    full = F.col("row_num") >= period
    sd = F.stddev_samp("price").over(frame)
    return (df.withColumn("sma", F.when(full, F.avg("price").over(frame)))
            .withColumn("_sd", F.when(full, sd))
            .withColumn("upper_band", F.col("sma") + F.lit(width) * F.col("_sd"))
            .withColumn("lower_band", F.col("sma") - F.lit(width) * F.col("_sd"))
            .drop("_sd"))


def add_adx(df: DataFrame, w: Window, period: int = ADX_PERIOD) -> DataFrame:
    """Close-only directional index: dx from full-window means of gain and loss, adx its ``period``-row mean."""
    frame = layout.trailing(w, period)
    pos, neg = F.avg("gain").over(frame), F.avg("loss").over(frame)
    dx = F.abs(pos - neg) / (pos + neg + F.lit(EPS)) * F.lit(100.0)
    return (df.withColumn("dx", F.when(F.col("row_num") >= period, dx))
            .withColumn("adx", F.when(F.col("row_num") >= 2 * period - 1, F.avg("dx").over(frame))))


def add_volume_average(df: DataFrame, w: Window, period: int = VOLUME_PERIOD, out: str = "volume_avg"
                       ) -> DataFrame:
    """Mean volume over the last ``period`` rows, only when all of them have a volume."""
    frame = layout.trailing(w, period)
    return df.withColumn(out, F.when(F.count("volume").over(frame) == period, F.avg("volume").over(frame)))


def add_fibonacci(df: DataFrame, lo: str = "_lo", hi: str = "_hi") -> DataFrame:
    """Five retracement levels lo + (hi - lo) * r from the series' lowest and highest price."""
    for name, ratio in FIBONACCI_LEVELS:
        df = df.withColumn(name, F.col(lo) + (F.col(hi) - F.col(lo)) * F.lit(ratio))
    return df


def add_ema(df: DataFrame, lay: Layout, span: float = EMA_SPAN, col: str = "price", out: str = "ema"
            ) -> DataFrame:
    based = df.withColumn("_base", recurrences.block_start(F.col(col), lay.window))
    return based.withColumn(out, recurrences.ema(F.col(col), span, lay.local_index, lay.window, F.col("_base"))).drop("_base")


def add_macd(df: DataFrame, lay: Layout, spans: tuple[float, float, float] = MACD_SPANS) -> DataFrame:
    """macd = ema(short) - ema(long); macd_signal = ema(signal) of macd; histogram = their difference."""
    short, long_, signal = spans
    idx = lay.local_index
    price = F.col("price")
    base = F.col("_base")
    macd = recurrences.ema(price, short, idx, lay.window, base) - recurrences.ema(price, long_, idx, lay.window, base)
    return (df.withColumn("_base", recurrences.block_start(price, lay.window)).withColumn("macd", macd)
            .withColumn("_base", recurrences.block_start(F.col("macd"), lay.window))
            .withColumn("macd_signal", recurrences.ema(F.col("macd"), signal, idx, lay.window, base))
            .withColumn("macd_histogram", F.col("macd") - F.col("macd_signal")).drop("_base"))


# Rows a row-count indicator reaches back: a 30-row mean looks 29 rows back; the
# directional index and stochastic RSI stack two 14-row windows on a one-row difference.
def reach_of(*periods: int, stacked: int = 0) -> int:
    base = max([p - 1 for p in periods] + [0])
    return max(base, 2 * (stacked - 1) + 1 if stacked else 0)


def _finish(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return layout.own_rows(df).select("symbol", "ts", *cols)


def price_changes(series: DataFrame) -> DataFrame:
    lay = lay_out(series, reach=1)
    return _finish(add_price_changes(lay.frame, lay.window), ["price", "delta", "gain", "loss"])


def rsi_series(series: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    lay = lay_out(series, reach=period)
    df = add_rsi(add_price_changes(lay.frame, lay.window), lay.window, period)
    return _finish(df, ["rsi"])


def stoch_rsi_series(series: DataFrame, period: int = STOCH_PERIOD) -> DataFrame:
    lay = lay_out(series, reach=reach_of(stacked=period))
    df = add_price_changes(lay.frame, lay.window)
    df = add_stoch_rsi(add_rsi(df, lay.window, period), lay.window, period)
    return _finish(df, ["stoch_rsi"])


def bollinger_bands(series: DataFrame, period: int = BOLLINGER_PERIOD, width: float = BOLLINGER_WIDTH
                    ) -> DataFrame:
    lay = lay_out(series, reach=period - 1)
    return _finish(add_bollinger(lay.frame, lay.window, period, width), ["sma", "upper_band", "lower_band"])


def sma_series(series: DataFrame, period: int = SMA_PERIOD) -> DataFrame:
    lay = lay_out(series, reach=period - 1)
    return _finish(add_sma(lay.frame, lay.window, period), ["sma"])


def ema_series(series: DataFrame, span: float = EMA_SPAN) -> DataFrame:
    lay = lay_out(series, ema_spans=[[(span,)]])
    return _finish(add_ema(lay.frame, lay, span), ["ema"])


def macd_series(series: DataFrame, spans: tuple[float, float, float] = MACD_SPANS) -> DataFrame:
    lay = lay_out(series, ema_spans=[[(spans[0], spans[1]), (spans[2],)]])
    return _finish(add_macd(lay.frame, lay, spans), ["macd", "macd_signal", "macd_histogram"])


def adx_series(series: DataFrame, period: int = ADX_PERIOD) -> DataFrame:
    lay = lay_out(series, reach=reach_of(stacked=period))
    df = add_adx(add_price_changes(lay.frame, lay.window), lay.window, period)
    return _finish(df, ["dx", "adx"])


def volume_average(series: DataFrame, period: int = VOLUME_PERIOD) -> DataFrame:
    lay = lay_out(series, reach=period - 1)
    return _finish(add_volume_average(lay.frame, lay.window, period), ["volume_avg"])


def fibonacci_levels(series: DataFrame) -> DataFrame:
    numbered = layout.number_rows(series, series_aggs={"_lo": ("min", "price"), "_hi": ("max", "price")})
    return add_fibonacci(numbered).select("symbol", "ts", *[n for n, _ in FIBONACCI_LEVELS])


def indicators(series: DataFrame, rows_per_block: int | None = None, keys: Sequence[str] = ("symbol",), whole: bool = False,
               also: Sequence[str] = ()) -> DataFrame:
    """All fourteen stored indicators (plus price and volume) per series row, in one blocked pass.

    ``keys`` identifies a series; adding a batch id computes every batch separately. With ``whole``, each stays in one task.
    Columns in ``also`` are returned as they are.
    """
    lay = lay_out(series, reach=reach_of(BOLLINGER_PERIOD, stacked=max(STOCH_PERIOD, ADX_PERIOD)),
                  ema_spans=[[MACD_SPANS[:2], MACD_SPANS[2:]]], rows_per_block=rows_per_block, keys=keys, whole=whole,
                  series_aggs={"_lo": ("min", "price"), "_hi": ("max", "price")})
    w = lay.window
    df = add_price_changes(lay.frame, w)
    df = add_rsi(df, w)
    df = add_macd(df, lay)
    df = add_bollinger(df, w)
    df = add_adx(df, w)
    df = add_stoch_rsi(df, w)
    df = add_fibonacci(df)
    extra = [k for k in keys if k != "symbol"]
    return layout.own_rows(df).select("symbol", *extra, "ts", "price", "volume", *INDICATOR_COLUMNS, *also)


def rsi_and_bands(series: DataFrame) -> DataFrame:
    """RSI and Bollinger bands per row in one blocked pass (no exponential averages, so a short halo)."""
    lay = lay_out(series, reach=max(BOLLINGER_PERIOD - 1, RSI_PERIOD))
    df = add_rsi(add_price_changes(lay.frame, lay.window), lay.window)
    df = add_bollinger(df, lay.window)
    return layout.own_rows(df).select("symbol", "ts", "price", "rsi", "sma", "upper_band", "lower_band")
