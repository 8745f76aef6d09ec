"""Models for use after validation: the best ridge strength of each asset, fitted on its whole history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import forecast
from marketframe.operators.segments import FULL, N_FOLDS

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
# Errors closer than this share of an asset's mean price count as equal.
TOLERANCE = 1e-9


def tuned_models(rows: DataFrame, kept: DataFrame, alphas: Sequence[float] = ALPHAS, sums: DataFrame | None = None) -> DataFrame:
    """One model per asset, trained on all labelled rows with the ``alpha`` of the smallest mean error over the folds.

    Of equally good strengths the largest is taken. ``mae_cv`` is its error. All strengths of all folds are fitted from the
    same segment sums, so more of them add solves, but no reading of rows.
    """
    folds = range(N_FOLDS)
    models = forecast.fit_models(rows, kept, [FULL, *folds], alphas=alphas, sums=sums)
    scored = forecast.score(forecast.memberships(rows, folds), models.where(F.col("split") != FULL))
    by_fold = scored.groupBy("symbol", "alpha", "split").agg(F.avg(F.abs(F.col("target") - F.col("predicted"))).alias("mae"))
    errors = by_fold.groupBy("symbol", "alpha").agg(F.avg("mae").alias("mae_cv"))
    asset = Window.partitionBy("symbol")  # a row for each alpha
    # the intercept of a model is the mean target of its training rows
    good = F.col("mae_cv") <= F.min("mae_cv").over(asset) + TOLERANCE * F.abs("intercept")
    return (models.where(F.col("split") == FULL).join(errors, ["symbol", "alpha"]).withColumn("_good", good).where("_good")
            .withColumn("_rank", F.row_number().over(asset.orderBy(F.desc("alpha")))).where("_rank = 1").drop("_good", "_rank"))


def forecast_next(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``models`` with the price of each asset's newest row and the forecast of the one after it."""
    newest = forecast.anchor_rows(rows).withColumnRenamed("price", "last_price")
    return models.join(newest, "symbol").withColumn("predicted_price", forecast.predicted_price()).drop("x", "ts")
