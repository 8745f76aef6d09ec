import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.plans import tables
from marketframe.session import scratch_path
from marketframe.streaming import landings

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_insert_if_absent_keeps_first_write_and_is_idempotent(spark):
    store = tables.Table(spark, scratch_path(spark, "t_insert"), schemas.SERIES_TABLE, sort_by=["symbol", "ts"])
    batch = spark.createDataFrame(
        [("a", T0, 1.0, None, T0 + dt.timedelta(hours=2)), ("a", T0, 9.0, 5.0, T0 + dt.timedelta(hours=1)),
         ("b", T0, 2.0, 3.0, T0)],
        "symbol string, ts timestamp, price double, volume double, fetched_at timestamp")
    tables.insert_if_absent(store, batch, ["symbol", "ts"], arrival=["fetched_at"])
    revised = spark.createDataFrame([("a", T0, 100.0, 1.0, T0 + dt.timedelta(days=1))], batch.schema)
    tables.insert_if_absent(store, revised, ["symbol", "ts"], arrival=["fetched_at"])
    tables.insert_if_absent(store, batch, ["symbol", "ts"], arrival=["fetched_at"])
    got = {r["symbol"]: (r["price"], r["volume"]) for r in store.read().collect()}
    assert got == {"a": (9.0, 5.0), "b": (2.0, 3.0)}


def test_upsert_overwrites_only_feature_columns_even_with_nulls(spark):
    store = tables.Table(spark, scratch_path(spark, "t_upsert"), schemas.PRICE_TABLE, sort_by=["symbol", "ts"])
    first = spark.createDataFrame([("a", T0, 10.0, 1.0, 50.0, 7.0)],
                                  "symbol string, ts timestamp, price double, volume double, rsi double, sma_7 double")
    tables.insert_if_absent(store, first, ["symbol", "ts"])
    incoming = spark.createDataFrame(
        [("a", T0, 99.0, 2.0, 1.0, None), ("b", T0, 5.0, 1.0, 2.0, 3.0)],
        "symbol string, ts timestamp, price double, volume double, rsi double, sma_7 double")
    out = tables.upsert_columns(store, incoming, ["symbol", "ts"], schemas.FEATURE_COLUMNS)
    rows = {r["symbol"]: r for r in out.collect()}
    assert rows["a"]["price"] == 10.0 and rows["a"]["rsi"] == 50.0 and rows["a"]["sma_7"] is None
    assert rows["b"]["price"] == 5.0 and rows["b"]["rsi"] == 2.0 and rows["b"]["sma_7"] == 3.0
    again = tables.upsert_columns(store, incoming, ["symbol", "ts"], schemas.FEATURE_COLUMNS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _chart(pid, symbol, fetched, points, status=200, body=None):
    if body is None:
        body = json.dumps({"prices": [[int(t.timestamp() * 1000), p] for t, p in points],
                           "total_volumes": [[int(t.timestamp() * 1000), 1.0] for t, _ in points]})
    return (pid, symbol, fetched, status, body)


def test_chart_parsing_of_odd_payloads(spark):
    """Made-up payloads covering the dirty shapes a collector receives."""
    from marketframe.sources import payloads
    rows = [
        _chart(1, "a", T0, [(T0, 1.0), (T0 + dt.timedelta(days=1), 2.0)]),
        _chart(2, "a", T0, [], body='{"prices":[[1704067200000,1.0]],"total_volumes":[]}'),
        _chart(3, "a", T0, [], body='{"prices":[[1704067200000,1.0]'),
        _chart(4, "a", T0, [], status=429, body='{"status":{"error_code":429}}'),
        _chart(5, "a", T0, [], body='{"prices":[],"market_caps":[],"total_volumes":[]}'),
        _chart(6, "a", T0, [], body='{"prices":[[1704067200000,null]],"total_volumes":[[1704067200000,null]]}'),
        _chart(7, "a", T0, [], body="<html>upstream error</html>"),
    ]
    df = spark.createDataFrame(rows, schemas.LANDED["chart_payloads"])
    points = payloads.parse_market_chart(df).orderBy("payload_id", "position").collect()
    assert [(r["payload_id"], r["position"], r["price"]) for r in points] == [(1, 1, 1.0), (1, 2, 2.0), (6, 1, None)]
    reasons = {r["payload_id"]: r["reason"] for r in payloads.quarantine_chart_payloads(df).collect()}
    assert reasons == {2: "length_mismatch", 3: "invalid_json", 4: "status", 5: "empty", 7: "invalid_json"}


@pytest.mark.parametrize("predicted,last,expected", [
    (110.0, 100.0, "BUY"), (90.0, 100.0, "SELL"), (100.5, 100.0, "HOLD"), (101.0, 100.0, "HOLD"),
    (99.0, 100.0, "HOLD"), (5.0, 0.0, None), (None, 100.0, None), (float("nan"), 100.0, None)])
def test_decision_rule(spark, predicted, last, expected):
    from marketframe.functions.columns import decision
    df = spark.createDataFrame([(predicted, last)], "p double, l double")
    assert df.select(decision("p", "l").alias("d")).first()["d"] == expected


def test_history_csv_import_by_position_is_idempotent(spark, tmp_path):
    from marketframe.sources import csv_files
    path = tmp_path / "history.csv"
    header = "a,b,c,d," + ",".join(f"x{i}" for i in range(14))  # header names are ignored: columns go by position
    rows = ["coin,2024-01-01T00:00:00Z,10.5,3,50,1,10,0.5,0.5,11,9,20,40,1,2,3,4,5",
            "coin,2024-01-02T00:00:00Z,11.5,,55,1,10,0.5,0.5,11,9,20,40,1,2,3,4,5"]
    path.write_text("\n".join([header, *rows]).replace(",", ";") + "\n")  # the exports' separator
    store = tables.Table(spark, scratch_path(spark, "t_hist"), schemas.PRICE_TABLE, sort_by=["symbol", "ts"])
    for _ in range(2):
        tables.insert_if_absent(store, csv_files.read_history_csv(spark, str(path)), ["symbol", "ts"])
    got = store.read().orderBy("ts").collect()
    assert [(r["symbol"], r["price"], r["volume"], r["sma"], r["sma_7"]) for r in got] == [
        ("coin", 10.5, 3.0, 10.0, None), ("coin", 11.5, None, 10.0, None)]


def test_month_partitioned_upsert_rewrites_only_touched_months(spark):
    store = tables.Table(spark, scratch_path(spark, "t_months"), schemas.PRICE_TABLE, sort_by=["symbol", "ts"],
                         month_column="ts")
    jan, feb = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)
    cols = "symbol string, ts timestamp, price double, volume double, rsi double, sma_7 double"
    tables.insert_if_absent(store, spark.createDataFrame([("a", jan, 1.0, 1.0, 10.0, 1.0),
                                                          ("a", feb, 2.0, 1.0, 20.0, 2.0)], cols), ["symbol", "ts"])
    jan_files = sorted(f for f in store.read().inputFiles() if "_month=2024-01" in f)
    out = tables.upsert_columns(store, spark.createDataFrame([("a", feb, 9.0, 9.0, 99.0, 7.0),
                                                              ("b", feb, 3.0, 1.0, 5.0, 6.0)], cols),
                                ["symbol", "ts"], schemas.FEATURE_COLUMNS)
    rows = {(r["symbol"], r["ts"].month): (r["price"], r["rsi"], r["sma_7"]) for r in out.collect()}
    assert rows == {("a", 1): (1.0, 10.0, 1.0), ("a", 2): (2.0, 20.0, 7.0), ("b", 2): (3.0, 5.0, 6.0)}
    assert sorted(f for f in store.read().inputFiles() if "_month=2024-01" in f) == jan_files


def _series(spark, rows):
    return spark.createDataFrame([(symbol, T0 + dt.timedelta(days=day), price, None) for symbol, day, price in rows], schemas.SERIES_TABLE)


def test_open_reader_and_failed_write_see_whole_versions(spark):
    store = tables.Table(spark, scratch_path(spark, "t_versions"), schemas.SERIES_TABLE, sort_by=["symbol", "ts"], month_column="ts", buckets=4)
    store.append(_series(spark, [("a", 0, 1.0), ("a", 40, 2.0), ("b", 0, 3.0)]))
    opened = store.read()
    tables.upsert_columns(store, _series(spark, [("a", 0, 9.0)]), ["symbol", "ts"], ["price"])
    assert sorted(r["price"] for r in opened.collect()) == [1.0, 2.0, 3.0]
    assert sorted(r["price"] for r in store.read().collect()) == [2.0, 3.0, 9.0]
    broken = _series(spark, [("a", 0, 7.0)]).withColumn("price", F.expr("raise_error('made up for the test')").cast("double"))
    with pytest.raises(Exception):
        store.replace_months(broken)
    assert sorted(r["price"] for r in store.read().collect()) == [2.0, 3.0, 9.0]


def test_second_of_two_writers_is_refused(spark):
    store = tables.Table(spark, scratch_path(spark, "t_writers"), schemas.SERIES_TABLE, sort_by=["symbol", "ts"])
    number, manifest = store.manifest()
    store.append(_series(spark, [("a", 0, 1.0)]))
    with pytest.raises(RuntimeError):
        store._commit(number, manifest)
    assert store.read().count() == 1


def test_one_symbol_is_read_from_its_own_bucket(spark):
    store = tables.Table(spark, scratch_path(spark, "t_buckets"), schemas.SERIES_TABLE, sort_by=["symbol", "ts"], buckets=8)
    assert store.read_key("s1").count() == 0
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        hot = spark.range(200_000).select(F.lit("hot").alias("symbol"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
                                          F.rand(1).alias("price"), F.lit(None).cast("double").alias("volume"))
        store.append(hot.unionByName(_series(spark, [(f"s{i}", day, 1.0) for i in range(40) for day in range(5)])))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert store.read_key("s1").count() == 5 and store.read_key("hot").count() == 200_000
    opened = lambda key: {r[0] for r in store.read_key(key).select(F.input_file_name()).distinct().collect()}
    assert len(opened("s1")) == 1 and len(opened("hot")) > 1
    plan = store.read_key("s1")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_bucket", plan)


def test_crowded_months_are_rewritten_as_one_folder(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    store = tables.Table(spark, scratch_path(spark, "t_crowded"), schemas.SERIES_TABLE, sort_by=["symbol", "ts"], month_column="ts")
    for i in range(3):
        store.append(_series(spark, [("a", i, float(i)), *([("a", 40, 9.0)] if not i else [])]))
    assert {month: len(folders) for month, folders in store.manifest()[1]["folders"].items()} == {"2024-01": 1, "2024-02": 1}
    assert sorted(r["price"] for r in store.read().collect()) == [0.0, 1.0, 2.0, 9.0]


def test_ticks_are_the_same_in_any_order_of_landing(spark):
    """Made-up landings of overlapping pulls, some fetched earlier but landing later, read in two runs of the stream."""
    schema = schemas.LANDED["price_points"]
    pulls = []
    for pull in range(4):
        fetched = T0 + dt.timedelta(days=10 + pull)
        rows = [dict(symbol=s, ts=T0 + dt.timedelta(days=pull + i), price=100.0 * pull + i, volume=None if i == 2 else float("nan"), fetched_at=fetched)
                for s in ("a", "b") for i in range(8)]
        rows.append(dict(symbol="a", ts=T0, price=float("nan"), volume=1.0, fetched_at=T0))
        pulls.append([tuple(r.get(f) for f in schema.fieldNames()) for r in rows])
    results = []
    for order in ((0, 1, 2, 3), (3, 1, 0, 2)):
        folder, root = tempfile.mkdtemp(prefix="ticks-"), scratch_path(spark, "t_ticks")
        store = tables.Table(spark, f"{root}/ticks", schemas.TICKS, sort_by=["symbol", "ts"], month_column="ts")
        for n, pull in enumerate(order):
            part = os.path.join(folder, f"tmp{n}")
            spark.createDataFrame(pulls[pull], schema).coalesce(1).write.parquet(part)
            src, = [f for f in os.listdir(part) if f.endswith(".parquet")]
            os.rename(os.path.join(part, src), os.path.join(folder, f"price_points-{n}.parquet"))
            if n % 2:  # each run starts the stream again
                found = landings.dedup_ticks_stream(spark, folder, store, f"{root}/ckpt", max_files_per_trigger=1)
        results.append(sorted(found.collect()))
    assert results[0] == results[1]
    assert [(r["symbol"], r["price"]) for r in results[0] if r["symbol"] == "a"] == [
        ("a", p) for p in [*map(float, range(8)), 107.0, 207.0, 307.0]]
    assert all(r["volume"] is None for r in results[0])


def test_a_new_export_replaces_the_last_one(spark):
    from marketframe.plans.exports import SeriesExport
    export = SeriesExport(spark, scratch_path(spark, "t_export"))
    series = spark.createDataFrame([("a", T0, 1.5, None), ("b", T0, 2.0, 3.0)], schemas.SERIES_TABLE)
    assert export.read().collect() == [] and export.folder() is None
    first = export.replace(series)
    export.replace(series.where("symbol = 'b'"))
    assert [r["symbol"] for r in export.read().collect()] == ["b"]
    assert sorted(first.collect()) == sorted(series.collect())  # a reader of the last export can finish
    with pytest.raises(Exception):
        export.replace(series.withColumn("price", F.raise_error(F.lit("broken off")).cast("double")))
    assert [r["symbol"] for r in export.read().collect()] == ["b"]


def test_an_asset_is_exported_as_one_file_unless_it_is_large(spark, tmp_path):
    from marketframe.sources import csv_files
    series = spark.range(900).select(
        F.when(F.col("id") < 190, "small").otherwise("large").alias("symbol"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 86_400).alias("ts"),
        F.col("id").cast("double").alias("price"), F.lit(None).cast("double").alias("volume"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        csv_files.write_series_csv(series, str(tmp_path / "export"), rows_per_file=200)
    finally:
        spark.conf.set(coalesce, "true")
    assert len(list((tmp_path / "export" / "symbol=small").glob("*.csv"))) == 1
    assert 1 < len(list((tmp_path / "export" / "symbol=large").glob("*.csv"))) <= 4
    assert sorted(csv_files.read_series_csv(spark, str(tmp_path / "export")).collect()) == sorted(series.collect())


def test_hourly_runs_are_the_same_in_any_batches(spark, sf_small):
    """The files arrive in one batch, or in three, newest first, with a stop after each."""
    from marketframe.streaming import arrivals
    landed = spark.read.parquet(os.path.join(sf_small, "payload_arrivals.parquet")).toPandas().sort_values("arrived_at", ascending=False)
    reports = []
    for parts in (1, 3):
        folder, root = tempfile.mkdtemp(prefix="arrivals-"), scratch_path(spark, "t_arrivals")
        for n in range(parts):
            landed.iloc[n * len(landed) // parts:(n + 1) * len(landed) // parts].to_parquet(
                os.path.join(folder, f"payload_arrivals-{n}.parquet"), coerce_timestamps="us", index=False)
            stores = arrivals.stores_under(spark, root)
            report = arrivals.replay_hourly_runs(spark, folder, stores, f"{root}/checkpoint")
        reports.append(sorted(report.collect()))
        assert sum(r["points_added"] for r in reports[-1]) == stores.prices.read().count()
        assert sum(r["unusable"] for r in reports[-1]) == stores.unusable.read().count() > 0
    assert reports[0] == reports[1]
