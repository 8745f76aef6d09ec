"""Forecast evaluation, exact medians of repeated values, and history lines, on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from marketframe.operators import evaluation, forecast, history

UTC = dt.timezone.utc


def _at(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


def test_backtest_holds_through_hold_decisions_and_counts_trades(spark):
    rows = [  # price, next price, forecast: BUY, HOLD, SELL, BUY
        ("a", _at(1), 100.0, 110.0, 120.0), ("a", _at(1, 5), 110.0, 121.0, 110.0),
        ("a", _at(2), 121.0, 60.0, 100.0), ("a", _at(4), 60.0, 66.0, 70.0),
        ("never", _at(1), 10.0, 20.0, 10.0), ("zero", _at(1), 0.0, 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "symbol string, ts timestamp, price double, target double, predicted double")
    got = {r["symbol"]: r for r in evaluation.backtest_signals(scored).collect()}
    a = got["a"]
    assert (a["n_test"], a["buys"], a["sells"], a["holds"], a["trades"]) == (4, 2, 1, 1, 3)
    assert a["strategy_return"] == pytest.approx((1.1 * 1.1 * 1.1 - 1) * 100)
    assert a["hold_return"] == pytest.approx((66 / 100 - 1) * 100)
    assert (got["never"]["strategy_return"], got["never"]["hold_return"]) == (0.0, pytest.approx(100.0))
    assert got["zero"]["strategy_return"] is None and got["zero"]["hold_return"] is None


def test_exact_medians_of_constant_and_repeated_values(spark):
    rng = np.random.default_rng(5)
    n = 4000
    x = rng.normal(size=(n, forecast.K))
    x[:, 0] = 7.0
    x[:, 1] = np.repeat([1.0, 2.0], n // 2)  # the median lies between the two values
    x[:, 2] = rng.integers(0, 3, n)
    rows = spark.createDataFrame([("a", r) for r in x.tolist()], "symbol string, x array<double>")
    got = {r["i"]: r["median"] for r in forecast.exact_medians(rows, ["symbol"]).collect()}
    assert [got[i] for i in range(forecast.K)] == np.median(x, axis=0).tolist()


def test_history_lines_are_read_by_position_or_rejected_with_a_reason(spark):
    rest = ";".join(["1"] * 14)
    lines = [f"SYMBOL;TS;PRICE;VOLUME;{rest}", f'"a;b";"2024-05-01 02:00:00+02";1.5;NaN;{rest}', f"a;2024-05-01 00:00:00+00;;1;{rest}",
             f"a;0000-00-00 00:00:00+00;1;1;{rest}", f"a;2024-05-01 00:00:00+00;n/a;1;{rest}", "a;2024-05-01", None]
    rows = [(i, "f", _at(1), i, line) for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "line_id long, file string, exported_at timestamp, line_no int, line string")
    got = history.parse_history_lines(table).orderBy("line_id").selectExpr("symbol", "unix_seconds(ts) at", "price", "volume", "reason").collect()
    assert tuple(got[0]) == ("a;b", int(dt.datetime(2024, 5, 1, tzinfo=UTC).timestamp()), 1.5, None, None)
    assert [r["reason"] for r in got[1:]] == ["missing_value", "unreadable_value", "unreadable_value", "field_count", "field_count"]
