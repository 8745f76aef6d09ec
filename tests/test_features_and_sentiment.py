import datetime as dt

from marketframe import schemas
from marketframe.operators import features, sentiment


def series_df(spark, n, symbol="a"):
    rows = [(symbol, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(10 + i % 5), 1.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, price double, volume double")


def sentiment_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SENTIMENT_TABLE)


def test_empty_sentiment_keeps_every_row_with_nulls(spark):
    s = series_df(spark, 5)
    empty = sentiment_df(spark, [])
    attached = sentiment.attach_sentiment(s, empty).collect()
    assert len(attached) == 5 and all(r["fear_greed_value"] is None for r in attached)
    avg = sentiment.sentiment_average(empty).collect()
    assert len(avg) == 1 and all(v is None for v in avg[0])
    assert sentiment.attach_sentiment_averages(s, empty).count() == 5
    assert sentiment.latest_sentiment(empty).count() == 0


def test_sentiment_average_honours_lengths_and_asof_ignores_later_dates(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), i, "Fear") for i in range(40)]
    table = sentiment_df(spark, days)
    avg = sentiment.sentiment_average(table).first()
    assert (avg["fear_greed_7d"], avg["fear_greed_14d"], avg["fear_greed_30d"]) == (36.0, 32.5, 24.5)
    s = spark.createDataFrame([("a", dt.datetime(2024, 1, 3, 12)), ("a", dt.datetime(2023, 12, 31))],
                              "symbol string, ts timestamp")
    got = {r["ts"].day: (r["fear_greed_7d"], r["fear_greed_30d"])
           for r in sentiment.attach_sentiment_asof(s.withColumn("price", s.ts.cast("double")), table).collect()}
    assert got == {3: (1.0, 1.0), 31: (None, None)}


def test_feature_job_keeps_rows_from_the_thirtieth(spark):
    s = series_df(spark, 31)
    senti = sentiment_df(spark, [(dt.date(2024, 1, 1), 50, "Neutral")])
    kept = features.build_features(s, senti).orderBy("ts").collect()
    assert [r["ts"].day for r in kept] == [30, 31]
    assert all(r["fear_greed_7d"] == 50.0 for r in kept)
