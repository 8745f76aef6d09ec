"""The batch forecast as it would have been made at earlier times, beside the price that followed.

At each time of forecast only earlier rows count. The model columns of a row look back alone, with two exceptions: the
Fibonacci levels and the sentiment averages belong to the whole series. Both are the same on all rows of an asset, and a
constant column has no weight in a model. So one price table serves every time of forecast.

An asset's training sets all begin with its first row. Their ends, and the ends of what is known at each time, cut the
series into segments, which are summarized once (see ``segments``). So rows are read once for all models, and a row is
scored only by the few models that test on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import decision
from marketframe.operators import features, forecast, layout, segments
from marketframe.operators.forecast import CORRELATION_LIMIT, K, MIN_LABELLED_ROWS, RIDGE_ALPHA
from marketframe.schemas import MODEL_FEATURES
from marketframe.session import materialize

_MODELS = ("symbol string, origin int, n_rows long, medians array<double>, used array<boolean>, means array<double>, "
           "scales array<double>, coefficients array<double>, intercept double")
RESULT = ("as_of timestamp, symbol string, ts timestamp, last_price double, predicted_price double, decision string, "
          "mae_test double, actual_price double")


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight UTC of the first day of each month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.datetime(m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in months]


def _train_end(known: Column) -> Column:
    """Last training row of the holdout split when ``known`` rows are known, the newest of them without a next price."""
    return segments.train_end(segments.HOLDOUT, known - 1)


def _fit(sums: pa.Table, series: pa.Table) -> pa.Table:
    """One asset's model for each time of forecast at which enough rows were known."""
    found = []
    for asset in series.to_pylist() if len(sums) else []:
        own, cuts = segments.Sums(sums), np.array(asset["cuts"])
        for origin, (known, end) in enumerate(zip(asset["known"], asset["ends"])):
            if known <= MIN_LABELLED_ROWS:
                continue
            related = segments.correlations(own.up_to(int((cuts < known).sum())))
            keep = ~(np.triu(related, 1) > CORRELATION_LIMIT).any(0)
            model = segments.fit_ridge(own, int((cuts < end).sum()), keep, np.full(K, np.nan), RIDGE_ALPHA)
            found.append({"symbol": asset["symbol"], "origin": origin, "n_rows": known, "medians": [None] * K,
                          **{name: np.asarray(value).tolist() for name, value in model.items()}})
    schema = pa.schema([("symbol", pa.string()), ("origin", pa.int32()), ("n_rows", pa.int64()), ("medians", pa.list_(pa.float64())),
                        ("used", pa.list_(pa.bool_())), *[(c, pa.list_(pa.float64())) for c in ("means", "scales", "coefficients")],
                        ("intercept", pa.float64())])
    return pa.Table.from_pylist(found, schema)


def next_prices(series: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """(symbol, origin, actual_price): the first price at or after each of the sorted ``times``, numbered from 0."""
    passed = F.size(F.filter(F.array(*[F.lit(t) for t in times]), lambda t: t <= F.col("ts")))
    first = series.withColumn("_passed", passed).where("_passed > 0").groupBy("symbol", "_passed").agg(
        F.min("ts").alias("ts"), F.min_by("price", "ts").alias("price"))
    each = first.withColumn("origin", F.explode(F.sequence(F.lit(0), F.col("_passed") - 1)))
    return each.groupBy("symbol", "origin").agg(F.min_by("price", "ts").alias("actual_price"))


def forecasts_at(rows: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """(symbol, origin, ts, last_price, predicted_price, mae_test) of model rows at each of the sorted ``times``, numbered from 0.

    ``rows`` must have a value for every model feature, as those of a computed price table do.
    """
    known = F.array(*[F.count_if(F.col("ts") < F.lit(t)) for t in times])
    enough = F.filter("known", lambda n: n > MIN_LABELLED_ROWS)
    assets = materialize(rows.groupBy("symbol").agg(known.alias("known"), F.max("n_rows").alias("n_rows"))
                         .withColumn("ends", F.transform("known", _train_end))
                         .withColumn("cuts", F.array_sort(F.array_distinct(F.concat(enough, F.transform(enough, _train_end)))))
                         .where(F.size("cuts") > 0))
    placed = layout.join_series(rows, assets)
    sums = segments.segment_sums(placed, F.size(F.filter("cuts", lambda end: end < F.col("row_num"))))
    models = materialize(sums.groupBy("symbol").cogroup(assets.groupBy("symbol")).applyInArrow(_fit, _MODELS))

    # a model scores its test rows and the newest row known to it
    origins = F.transform("known", lambda n, i: F.struct(i.alias("origin"), n.alias("known"), _train_end(n).alias("end")))
    scoring = F.filter(origins, lambda o: (o["known"] > MIN_LABELLED_ROWS) & (F.col("row_num") > o["end"]) & (F.col("row_num") <= o["known"]))
    members = placed.select("symbol", "ts", "row_num", "price", "target", F.array(*MODEL_FEATURES).alias("x"), F.explode(scoring).alias("_o"),
                            *[c for c in rows.columns if c == "whole"])
    members = members.select("*", "_o.origin", (F.col("row_num") == F.col("_o.known")).alias("newest")).drop("_o")
    scored = layout.join_series(members, models, ["symbol", "origin"]).withColumn("predicted", forecast.predicted_price())
    newest = {"ts": "ts", "last_price": "price", "predicted_price": "predicted"}
    return scored.groupBy("symbol", "origin").agg(
        *[F.max(F.when(F.col("newest"), F.col(c))).alias(name) for name, c in newest.items()],
        F.avg(F.when(~F.col("newest"), F.abs(F.col("target") - F.col("predicted")))).alias("mae_test"))


def walk_forward(series: DataFrame, sentiment_table: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """For each of ``times`` and each asset with enough earlier rows, the forecast made then; columns as in ``RESULT``.

    ``ts`` and ``last_price`` are of the row that is forecast from. ``actual_price`` is the first price at or after the time,
    NULL where the series has ended. ``mae_test`` is the error over the last fifth of the labelled rows known then. Before the
    first sentiment reading nothing is forecast, as models need its average.
    """
    begun = sentiment_table.agg(F.min("date")).first()[0]
    times = [t for t in sorted(times) if begun is not None and begun < t.astimezone(dt.timezone.utc).date()]
    if not times:
        return series.sparkSession.createDataFrame([], RESULT)
    rows = forecast.store_model_rows(series, lambda points, whole: features.price_table(points, sentiment_table, whole=whole))
    forecasts = forecasts_at(rows, times)
    return (forecasts.join(next_prices(series, times), ["symbol", "origin"], "left")
            .select(F.get(F.array(*[F.lit(t) for t in times]), F.col("origin")).alias("as_of"), "symbol", "ts", "last_price", "predicted_price",
                    decision("predicted_price", "last_price").alias("decision"), "mae_test", "actual_price"))
