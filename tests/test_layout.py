"""Short series in one task each, long ones cut up: the same rows either way, with few shuffles. All prices are made up."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from marketframe.operators import features, forecast, indicators, layout, live, series

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _points(spark):
    lengths = {"long": 150, "short": 60, "other": 45}
    rows = [(name, START + dt.timedelta(days=i), 10.0 + math.sin(i * len(name)) + i / 50, float(i % 7 + 1), START + dt.timedelta(days=400 + copy))
            for name, n in lengths.items() for i in range(n) for copy in range(1 + i % 2)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double, fetched_at timestamp").repartition(3)


def _sentiment(spark):
    days = [(START.date() + dt.timedelta(days=i), 40 + i, "Fear") for i in range(40)]
    return spark.createDataFrame(days, "date date, value int, classification string")


def _plain(df):
    rounded = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    columns = sorted(df.columns)
    return sorted([tuple(rounded(r[c]) for c in columns) for r in df.collect()], key=str)


def _model_rows(points, senti, most):
    return layout.by_length(points, lambda part, whole: forecast.model_rows(
        features.price_table(series.import_price_history(part), senti, whole=whole), whole=whole), most)


def test_series_kept_whole_give_the_rows_of_series_cut_up(spark):
    points, senti = _points(spark), _sentiment(spark)
    cut = forecast.model_rows(features.price_table(series.import_price_history(points), senti))
    expected = _plain(cut)
    assert len(expected) > 100
    assert _plain(_model_rows(points, senti, 100)) == expected  # one long series, two short ones
    assert _plain(_model_rows(points, senti, 1000)) == expected


def test_short_series_are_shuffled_once(spark):
    rows = _model_rows(_points(spark), _sentiment(spark), 1000)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1


def test_later_steps_by_asset_need_no_shuffle(spark):
    points, senti = _points(spark), _sentiment(spark)
    prices = lambda part, whole: features.price_table(series.import_price_history(part), senti, whole=whole)
    rows = forecast.store_model_rows(points, prices)
    assert _plain(rows.drop("whole")) == _plain(_model_rows(points, senti, 1000))
    models = spark.createDataFrame([(name, split, 1000, split + 0.5) for name in ("long", "short") for split in (-1, 0)],
                                   "symbol string, split int, n_rows long, intercept double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = layout.join_series(forecast.memberships(rows, [-1, 0]), models, ["symbol", "split"])
        plan = rows.where("whole").groupBy("symbol").applyInArrow(lambda table: table, rows.schema)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        # only the models are shuffled
        assert joined.where("whole")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        live_joined = layout.join_series(live._rows_with_role(rows), models.where("split = 0").drop("split"))
        assert live_joined.where("whole")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert joined.where("intercept != split + 0.5").count() == 0
        expected = forecast.memberships(rows, [-1, 0]).where("symbol != 'other'").count()
        assert joined.count() == expected > 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_models_of_series_stored_whole_and_cut_up_agree(spark, monkeypatch):
    points, senti = _points(spark), _sentiment(spark)
    prices = lambda part, whole: features.price_table(series.import_price_history(part), senti, whole=whole)
    found = []
    for most, block in ((1000, 1000), (100, 1000), (100, 100)):  # the long series is whole, stored apart, and also cut up by the fit
        rows = forecast.store_model_rows(points, prices, most)
        monkeypatch.setattr(layout, "ROWS_PER_BLOCK", block)
        assert {r["whole"] for r in rows.select("whole").distinct().collect()} == ({True} if most == 1000 else {True, False})
        kept = forecast.prune_correlated_features(forecast.feature_correlations(rows))
        result = {r["symbol"]: r for r in forecast.forecast(rows, kept).collect()}
        found.append({name: (r["status"], r["n_features"], *[round(r[c], 6) for c in ("predicted_price", "mae_test", "mae_cv_mean")])
                      for name, r in result.items()})
        monkeypatch.undo()
    assert found[0] == found[1] == found[2] and len(found[0]) == 3


def _many_series(spark):
    rows = [(f"s{k}", START + dt.timedelta(days=i), 10.0 + math.sin(i * k) + i / 50, float(i % 7 + 1), START + dt.timedelta(days=400))
            for k in range(60) for i in range(45)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double, fetched_at timestamp")


def test_tasks_stay_small_however_many_series(spark, monkeypatch):
    monkeypatch.setattr(layout, "POINTS_PER_TASK", 90)
    kept = layout.by_length(_many_series(spark), lambda part, whole: part)
    tasks = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    # 30 tasks for 60 series: a few may meet in one, but never most of them
    assert sum(tasks) == 60 * 45 and max(tasks) <= 8 * 45


def test_buckets_of_stored_series_grow_with_the_points(spark, monkeypatch):
    monkeypatch.setattr(layout, "POINTS_PER_TASK", 90)
    senti = _sentiment(spark)
    stored = forecast.store_model_rows(_many_series(spark), lambda part, whole: features.price_table(
        series.import_price_history(part), senti, whole=whole))
    files = stored.groupBy(F.input_file_name().alias("file")).agg(F.count_distinct("symbol").alias("n")).collect()
    # each of the 30 tasks writes one bucket
    assert 15 < len(files) <= 30 and max(r["n"] for r in files) <= 8
