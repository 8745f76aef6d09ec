import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions.columns import nan_to_null
from marketframe.operators import forecast, layout, live, segments, tuning
from tests import forecast_brute_force as ref


def synthetic_price_table(seed=7):
    """A small 28-column price table of random walks with the dependencies real indicators have."""
    rng = np.random.default_rng(seed)
    frames = []
    for symbol, n in (("alpha", 80), ("beta", 10), ("delta", 5), ("gamma", 45)):
        price = 50 + np.cumsum(rng.normal(0, 1, n))
        f = pd.DataFrame({"symbol": symbol, "ts": [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]})
        f["price"] = price
        for c in schemas.PRICE_TABLE_COLUMNS[3:]:
            f[c] = rng.normal(0, 1, n) * rng.uniform(0.5, 5) + rng.uniform(-3, 3)
        f["volume"] = rng.uniform(1e6, 1e9, n)
        f["macd_histogram"] = f["macd"] - f["macd_signal"]
        f["sma"] = (f["upper_band"] + f["lower_band"]) / 2
        f["sma_7"] = f["price"] + rng.normal(0, 0.01, n)  # strongly correlated with price: pruned
        for level, r in (("fibo_23", 0.236), ("fibo_38", 0.382), ("fibo_50", 0.5), ("fibo_61", 0.618),
                         ("fibo_78", 0.786)):
            f[level] = price.min() + (price.max() - price.min()) * r
        f["fear_greed_7d"] = 40.0
        f.loc[:2, "rsi"] = np.nan  # warm-up rows lack a required feature
        if symbol == "delta":  # two usable rows, one of them with a gap: too few comes first
            f.loc[3, "sma_30"] = np.nan
        if symbol == "gamma":
            f.loc[10:12, "sma_30"] = np.nan  # an optional feature with gaps
            f.loc[20, "volume_avg_30d"] = np.nan
        frames.append(f)
    return pd.concat(frames, ignore_index=True)


@pytest.fixture(scope="module")
def table(spark):
    pdf = synthetic_price_table()
    sdf = spark.createDataFrame(pdf.astype({c: float for c in schemas.PRICE_TABLE_COLUMNS[2:]}),
                                schema=schemas.PRICE_TABLE)
    sdf = sdf.select("symbol", "ts", *[nan_to_null(c).alias(c) for c in schemas.PRICE_TABLE_COLUMNS[2:]])
    return pdf, sdf


def test_ridge_arrays_match_numpy(table):
    pdf, sdf = table
    expected = ref.batch(pdf)
    rows = forecast.model_rows(sdf)
    kept = forecast.prune_correlated_features(forecast.feature_correlations(rows))
    models = {r["symbol"]: r for r in forecast.used_arrays(forecast.fit_models(rows, kept, [forecast.HOLDOUT])).collect()}
    for symbol, exp in expected.items():
        if exp["status"] != "ok":
            assert symbol not in models
            continue
        m = exp["model"]
        assert models[symbol]["features"] == m["features"]
        for key in ("medians", "means", "scales", "coefficients"):
            np.testing.assert_allclose(models[symbol][key], m[key], rtol=1e-8, atol=1e-10)
        assert models[symbol]["intercept"] == pytest.approx(m["intercept"], rel=1e-12)


@pytest.mark.parametrize("rows_per_block", [layout.ROWS_PER_BLOCK, 20])
def test_tuned_models_match_numpy(table, monkeypatch, rows_per_block):
    pdf, sdf = table
    monkeypatch.setattr(layout, "ROWS_PER_BLOCK", rows_per_block)
    expected = ref.tuned(pdf, tuning.ALPHAS)
    rows = forecast.model_rows(sdf)
    kept = forecast.prune_correlated_features(forecast.feature_correlations(rows))
    models = tuning.forecast_next(rows, tuning.tuned_models(rows, kept))
    got = {r["symbol"]: r for r in forecast.used_arrays(models, ["alpha", "mae_cv", "n_rows", "last_price", "predicted_price"]).collect()}
    assert set(got) == set(expected)
    for symbol, exp in expected.items():
        row = got[symbol]
        assert (row["alpha"], row["n_rows"] - 1, row["features"]) == (exp["alpha"], exp["n"], exp["model"]["features"])
        for key in ("medians", "means", "scales", "coefficients"):
            np.testing.assert_allclose(row[key], exp["model"][key], rtol=1e-8, atol=1e-10)
        assert row["mae_cv"] == pytest.approx(exp["mae_cv"], rel=1e-8)
        assert row["predicted_price"] == pytest.approx(exp["predicted_price"], rel=1e-8)


def test_live_forecast_matches_lstsq(table):
    pdf, sdf = table
    expected = ref.live(pdf)
    got = {r["symbol"]: r for r in live.forecast_live(sdf).collect()}
    for symbol, exp in expected.items():
        row = got[symbol]
        assert row["status"] == exp["status"], symbol
        if exp["status"] == "ok":
            assert row["predicted_price"] == pytest.approx(round(exp["predicted"], 2), abs=0.011)
            assert row["model_mae"] == pytest.approx(round(exp["mae"], 2), abs=0.011)


def test_scoring_spreads_one_asset_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_BLOCK", 50)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(1000).selectExpr("'hot' symbol", "CAST(id + 1 AS INT) row_num")
        models = spark.createDataFrame([("hot", 1000, 2.5)], "symbol string, n_rows long, intercept double")
        joined = layout.join_series(rows, models)
        by_task = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert sum(r["count"] for r in by_task) == 1000 and len(by_task) > 2


def test_profiles_count_missing_features(table):
    pdf, sdf = table
    counts = {(r["symbol"], r["feature"]): r for r in forecast.null_profile(sdf).collect()}
    gamma = pdf[pdf.symbol == "gamma"]
    assert len(counts) == 4 * len(schemas.MODEL_FEATURES)
    for feature in ("rsi", "sma_30", "price"):
        assert counts["gamma", feature]["null_count"] == gamma[feature].isna().sum()
    assert (counts["gamma", "rsi"]["rows_before"], counts["gamma", "rsi"]["rows_after"]) == (45, 42)
    empty = sdf.withColumn("rsi", F.when(F.col("symbol") != "alpha", F.col("rsi"))).withColumn("sma_14", F.when(F.col("symbol") != "beta", F.col("sma_14")))
    found = {r["symbol"]: (r["missing_required"], r["empty_optional"]) for r in forecast.check_columns(empty).collect()}
    assert found == {"alpha": (["rsi"], []), "beta": ([], ["sma_14"]), "gamma": ([], []), "delta": ([], [])}


def test_the_next_price_is_found_across_parts_of_a_long_series(spark):
    series = spark.range(200).select(
        F.when(F.col("id") < 20, "short").otherwise("long").alias("symbol"), F.timestamp_seconds(F.col("id") * 86_400).alias("ts"),
        F.when(F.col("id") % 7 > 0, F.col("id")).alias("price"))
    for whole_up_to in (0, 50):
        found = layout.number_rows(series, following={"target": "price"}, whole_up_to=whole_up_to)
        rows = {(r["symbol"], r["row_num"]): r for r in found.withColumn("task", F.spark_partition_id()).collect()}
        for i in range(200):
            name, first, n = ("short", 0, 20) if i < 20 else ("long", 20, 180)
            row, after = rows[name, i - first + 1], i + 1
            assert (row["n_rows"], row["price"]) == (n, i if i % 7 else None)
            assert row["target"] == (after if after % 7 and after - first < n else None)


def test_segments_merged_for_correlations_keep_all_moments(spark):
    """The values are made up."""
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([("a", i + 1, 60, *map(float, rng.random(segments.WIDTH))) for i in range(60)],
                                 ["symbol", "row_num", "n_rows", *segments.COLUMNS])
    sums = segments.segment_sums(rows.coalesce(1))
    whole = segments.whole_sums(sums)
    assert whole.count() == 1 < sums.count()
    a, b = (segments.correlations(segments.Sums(s.toArrow())) for s in (sums, whole))
    assert np.allclose(a, b, atol=1e-12)
