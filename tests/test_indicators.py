import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import features, indicators as ind

EXAMPLE = [10.0, 12.0, 11.0, 14.0, 14.0, 13.0]


def series_df(spark, prices_by_symbol, volumes=None):
    rows = []
    for symbol, prices in prices_by_symbol.items():
        for i, p in enumerate(prices):
            v = None if volumes is None else volumes.get(symbol, [None] * len(prices))[i]
            rows.append((symbol, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(p), v))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double")


def column(df, name, symbol="a"):
    return [r[name] for r in df.where(f"symbol = '{symbol}'").orderBy("ts").collect()]


def approx(values, expected, tol=1e-4):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        assert (v is None and e is None) or v == pytest.approx(e, abs=tol), (values, expected)


def test_worked_example_period_three(spark):
    s = series_df(spark, {"a": EXAMPLE})
    approx(column(ind.rsi_series(s, 3), "rsi"), [0, 100, 66.6667, 83.3333, 75, 75])
    approx(column(ind.stoch_rsi_series(s, 3), "stoch_rsi"), [None, None, 66.6667, 50, 50, 0])
    bands = ind.bollinger_bands(s, 3)
    approx(column(bands, "upper_band"), [None, None, 13, 15.3884, 16.4641, 14.8214])
    approx(column(bands, "lower_band"), [None, None, 9, 9.2783, 9.5359, 12.5120])
    adx = ind.adx_series(s, 3)
    approx(column(adx, "dx"), [None, None, 33.3333, 66.6667, 50, 50])
    approx(column(adx, "adx"), [None, None, None, None, 50, 55.5556])
    approx(column(features.change_percent_series(s), "change_percent"), [None, 20, -8.3333, 27.2727, 0, -7.1429])
    fibs = ind.fibonacci_levels(s).where("symbol = 'a'").first()
    approx([fibs[f"fibo_{k}"] for k in (23, 38, 50, 61, 78)], [10.944, 11.528, 12, 12.472, 13.144])


def test_ema_and_macd_match_the_recursion_exactly_enough(spark):
    s = series_df(spark, {"a": EXAMPLE})
    approx(column(ind.ema_series(s, 3), "ema"), [10, 11, 11, 12.5, 13.25, 13.125], tol=1e-12)
    macd = ind.macd_series(s, (3, 7, 3))
    approx(column(macd, "macd"), [0, 0.5, 0.375, 1.03125, 1.1484375, 0.798828125], tol=1e-12)
    approx(column(macd, "macd_signal"), [0, 0.25, 0.3125, 0.671875, 0.91015625, 0.8544921875], tol=1e-12)


def test_flat_series_and_null_volume(spark):
    s = series_df(spark, {"a": [5.0] * 30}, volumes={"a": [1.0] * 10 + [None] + [1.0] * 19})
    out = ind.indicators(s).where("symbol = 'a'").orderBy("ts").collect()
    assert out[-1]["rsi"] == 0 and out[-1]["stoch_rsi"] == 0 and out[-1]["adx"] == 0
    assert all(out[-1][f] == 5.0 for f in ("fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78"))
    vol = column(ind.volume_average(s), "volume_avg")
    assert vol[13] is None and vol[23] is None and vol[24] == 1.0


def random_walks(spark, seed=3, n=2600):
    rng = np.random.default_rng(seed)
    frames = []
    for symbol, length in (("hot", n), ("small", 35), ("tiny", 1)):
        ts = pd.to_datetime("2024-01-01") + pd.to_timedelta(np.cumsum(rng.integers(1, 5000, length)), unit="s")
        vol = rng.uniform(1, 9, length)
        vol[rng.random(length) < 0.02] = np.nan
        frames.append(pd.DataFrame({"symbol": symbol, "ts": ts, "price": 100 + np.cumsum(rng.normal(0, 1, length)),
                                    "volume": vol}))
    pdf = pd.concat(frames)
    df = spark.createDataFrame(pdf).selectExpr("symbol", "cast(ts as timestamp) ts", "price",
                                               "case when isnan(volume) then null else volume end volume")
    return pdf, df


def ema(x, span):
    return x.ewm(span=span, adjust=False).mean()


def test_blocked_layout_equals_pandas_on_a_long_series(spark):
    pdf, df = random_walks(spark)
    got = ind.indicators(df, rows_per_block=900).toPandas().sort_values(["symbol", "ts"])
    hot = got[got.symbol == "hot"].reset_index(drop=True)
    px = pdf[pdf.symbol == "hot"]["price"].reset_index(drop=True)
    macd = ema(px, 12) - ema(px, 26)
    np.testing.assert_allclose(hot["macd"], macd, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(hot["macd_signal"], ema(macd, 9), rtol=1e-9, atol=1e-9)
    d = px.diff()
    g, l_ = d.clip(lower=0).fillna(0), (-d).clip(lower=0).fillna(0)
    rsi = 100 - 100 / (1 + g.rolling(14, min_periods=1).mean() / (l_.rolling(14, min_periods=1).mean() + 1e-10))
    np.testing.assert_allclose(hot["rsi"], rsi, rtol=1e-9, atol=1e-9)
    sma = px.rolling(20).mean()
    np.testing.assert_allclose(hot["sma"], sma, rtol=1e-9, atol=1e-9)


def test_series_do_not_affect_each_other(spark):
    _, df = random_walks(spark)
    alone = ind.indicators(df.where("symbol = 'small'")).toPandas().sort_values("ts").reset_index(drop=True)
    mixed = ind.indicators(df).where("symbol = 'small'").toPandas().sort_values("ts").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone, mixed)


def test_results_ignore_input_order_and_partitioning(spark):
    _, df = random_walks(spark, seed=11, n=400)
    base = ind.indicators(df).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    shuffled = df.repartition(7).orderBy(F.rand(5))
    again = ind.indicators(shuffled).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(base, again, check_exact=False, rtol=1e-12, atol=1e-12)


def test_rsi_stays_within_bounds(spark):
    _, df = random_walks(spark, seed=13, n=300)
    out = ind.rsi_and_bands(df).toPandas()
    assert out["rsi"].between(0, 100).all()


def test_indicator_view_fills_only_rsi_and_adx(spark):
    from marketframe.operators.signals import indicator_view
    from marketframe.schemas import INDICATOR_COLUMNS
    full = dict(symbol="a", ts=dt.datetime(2024, 1, 1), price=9.0, volume=1.0, **{c: float(i + 1) for i, c in enumerate(INDICATOR_COLUMNS)})
    empty = {**full, "symbol": "b", **{c: None for c in INDICATOR_COLUMNS}, "macd": 5.0}
    table = "symbol string, ts timestamp, price double, volume double, " + ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
    rows = {r["symbol"]: r.asDict() for r in indicator_view(spark.createDataFrame([tuple(x.values()) for x in (full, empty)], table)).collect()}
    stored = {c: full[c] for c in rows["a"]}
    assert rows["a"] == {**stored, "macd_histogram": full["macd"] - full["macd_signal"]} != stored
    assert {c: v for c, v in rows["b"].items() if v is not None} == {
        "symbol": "b", "ts": full["ts"], "price": 9.0, "rsi": 0.0, "adx": 0.0, "macd": 5.0}
