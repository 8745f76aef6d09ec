"""Forecasts redone at earlier times equal the batch forecast on tables that end there."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import features, forecast, layout, walk_forward
from marketframe.session import materialize

UTC = dt.timezone.utc
BEGIN = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark):
    """Random walks made up for the test: a long one, one that ends early, one too short, one with missing volumes."""
    rng, rows = np.random.default_rng(5), []
    for symbol, n in (("long", 200), ("ended", 75), ("short", 35), ("gaps", 150)):
        price = 50 + np.cumsum(rng.normal(0, 1, n))
        for i in range(n):
            volume = None if symbol == "gaps" and i % 50 == 3 else float(rng.uniform(1e6, 1e9))
            rows.append((symbol, BEGIN + dt.timedelta(days=i), float(price[i]), volume))
    sentiment = [((BEGIN + dt.timedelta(days=i)).date(), int(rng.integers(10, 90)), "Fear") for i in range(40, 200)]
    return (materialize(spark.createDataFrame(rows, schemas.SERIES_TABLE)),
            materialize(spark.createDataFrame(sentiment, schemas.SENTIMENT_TABLE)))


def test_equals_the_batch_forecast_of_that_time(tables):
    series, sentiment = tables
    times = walk_forward.month_starts(dt.date(2024, 1, 1), dt.date(2024, 8, 1))
    found = walk_forward.walk_forward(series, sentiment, times)
    assert found.schema.simpleString() == series.sparkSession.createDataFrame([], walk_forward.RESULT).schema.simpleString()
    got = {(r["as_of"].replace(tzinfo=UTC), r["symbol"]): r for r in found.collect()}
    assert {t for t, _ in got} == set(times[2:])  # there is no sentiment before 10 February
    prices = {(r["symbol"], r["ts"].replace(tzinfo=UTC)): r["price"] for r in series.collect()}
    for time in (times[3], times[5], times[7]):
        earlier = features.price_table(series.where(F.col("ts") < F.lit(time)), sentiment.where(F.col("date") < F.lit(time.date())))
        rows = materialize(forecast.model_rows(earlier))
        kept = forecast.prune_correlated_features(forecast.feature_correlations(rows))
        expected = {r["symbol"]: r for r in forecast.forecast(rows, kept).where("status = 'ok'").collect()}
        assert {s for t, s in got if t == time} == set(expected)
        for symbol, row in expected.items():
            mine = got[time, symbol]
            for column in ("predicted_price", "last_price", "mae_test"):
                assert mine[column] == pytest.approx(row[column], rel=1e-8), (time, symbol, column)
            assert mine["decision"] == row["decision"] and mine["ts"].replace(tzinfo=UTC) < time
            assert mine["actual_price"] == prices.get((symbol, time))


def test_later_rows_change_nothing_but_the_actual_price(tables):
    series, sentiment = tables
    time = dt.datetime(2024, 5, 1, tzinfo=UTC)
    later = series.withColumn("price", F.when(F.col("ts") >= F.lit(time), F.col("price") * 7).otherwise(F.col("price")))
    one, other = ({r["symbol"]: r.asDict() for r in walk_forward.walk_forward(s, sentiment, [time]).collect()} for s in (series, later))
    assert set(one) == set(other) and one["long"]["actual_price"] * 7 == pytest.approx(other["long"]["actual_price"])
    for symbol in one:
        for column in ("ts", "last_price", "decision"):
            assert one[symbol][column] == other[symbol][column]
        assert one[symbol]["predicted_price"] == pytest.approx(other[symbol]["predicted_price"], rel=1e-9)


def test_without_sentiment_nothing_is_forecast(tables):
    series, sentiment = tables
    assert walk_forward.walk_forward(series, sentiment.limit(0), [dt.datetime(2024, 5, 1, tzinfo=UTC)]).collect() == []


def test_a_series_spread_over_tasks_gives_the_same(tables, monkeypatch):
    series, sentiment = tables
    times = walk_forward.month_starts(dt.date(2024, 4, 1), dt.date(2024, 7, 1))
    rows = materialize(forecast.model_rows(features.price_table(series, sentiment)))
    whole = sorted(walk_forward.forecasts_at(rows, times).collect())
    monkeypatch.setattr(layout, "ROWS_PER_BLOCK", 20)
    parts = sorted(walk_forward.forecasts_at(rows, times).collect())
    assert len(whole) == len(parts) > 8
    for a, b in zip(whole, parts):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_rows_stored_by_asset_are_not_shuffled(tables, spark):
    series, sentiment = tables
    times = walk_forward.month_starts(dt.date(2024, 4, 1), dt.date(2024, 7, 1))
    rows = forecast.store_model_rows(series, lambda points, whole: features.price_table(points, sentiment, whole=whole))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = walk_forward.forecasts_at(rows, times)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the assets' counts and the models, each with one row or a few per asset
    assert plan.count("Exchange hashpartitioning(symbol") <= 3
    assert "Exchange hashpartitioning(symbol" in plan and "_part" not in plan
