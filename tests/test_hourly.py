"""Indicators as first stored by hourly runs, against whole batches computed one by one. The prices are made up."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.operators import hourly, indicators, series
from marketframe.schemas import INDICATOR_COLUMNS

START, DAY, HOUR = dt.datetime(2024, 1, 1), dt.timedelta(days=1), dt.timedelta(hours=1)


def test_every_point_has_the_values_of_its_first_run(spark):
    rng = random.Random(3)
    rows = []
    for i in range(240):  # four a day, landing up to two days later, some landed again with another price
        ts = START + i * DAY / 4
        landed = ts + rng.random() * 2 * DAY
        rows.append(("a", ts, 100 + rng.random(), 1.0, landed))
        if i % 5 == 0:
            rows.append(("a", ts, 200.0, 1.0, landed + DAY))
    late = START + 30 * DAY + HOUR / 2
    rows.append(("a", late, 105.0, None, late + 90 * DAY))
    points = spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double, fetched_at timestamp")
    found = {r["ts"]: r for r in hourly.batch_indicators(points).collect()}
    assert len(found) == 241
    first = {}
    for _, ts, _, _, landed in rows:
        first[ts] = min(landed, first.get(ts, landed))
    full_hour = lambda t: t if t == t.replace(minute=0, second=0, microsecond=0) else t.replace(minute=0, second=0, microsecond=0) + HOUR
    for ts in (START, START + 10 * DAY, START + 45 * DAY, START + 59 * DAY, late):
        known = full_hour(first[ts])
        run = full_hour(ts) if ts == late else known
        landed = series.import_price_history(points.where(F.col("fetched_at") <= F.lit(known)))
        batch = landed.where((F.col("ts") > F.lit(run - 30 * DAY)) & (F.col("ts") <= F.lit(run)))
        expected = indicators.indicators(batch).where(F.col("ts") == F.lit(ts)).first()
        for name in ("price", "volume", *INDICATOR_COLUMNS):
            assert found[ts][name] == (expected[name] if expected[name] is None else pytest.approx(expected[name], rel=1e-9, abs=1e-9)), (ts, name)


def test_a_run_of_a_large_asset_costs_its_new_rows_not_its_whole_batch(spark, monkeypatch):
    rng, computed = random.Random(5), []
    minute = 60_000_000
    at = [i * 5 * minute for i in range(12 * 24 * 20)]  # 20 days, every five minutes
    landed = [t + (25 * 24 * hourly.HOUR if i % 500 == 7 else 0) for i, t in enumerate(at)]
    known = [-(-t // hourly.HOUR) * hourly.HOUR for t in landed]
    price = [100 + rng.random() for _ in at]
    rows = pa.table({"symbol": ["a"] * len(at), "at": at, "price": price, "volume": price, "landed": landed, "known": known,
                     "run": known, "own": [True] * len(at)})
    whole = hourly.batch_values
    monkeypatch.setattr(hourly, "batch_values", lambda prices, *extremes: computed.append(prices.size) or whole(prices, *extremes))
    found = hourly._first_values(rows).to_pylist()
    assert sum(computed) < len(set(known)) * (hourly.REACH + 100)
    for i in (3, 40, 2007, 3000, len(at) - 1):
        batch = [p for p, t, seen in zip(price, at, landed) if seen <= known[i] and known[i] - hourly.BATCH < t <= known[i]]
        place = sum(seen <= known[i] and known[i] - hourly.BATCH < t < at[i] for t, seen in zip(at, landed))
        expected = whole(np.array([batch]), np.array([min(batch)]), np.array([max(batch)]))
        for name in INDICATOR_COLUMNS:
            value = expected[name][0, place]
            assert found[i][name] == (None if np.isnan(value) else pytest.approx(value, rel=1e-9, abs=1e-9)), (i, name)
