"""How good the forecasts are: logged forecasts against outcomes, trading on them, and models against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import decision, nan_to_null, sign
from marketframe.operators import forecast, live
from marketframe.operators.timeline import with_nearest_event


def forecast_scorecard(log: DataFrame, series: DataFrame) -> DataFrame:
    """Per asset and model version: how far logged forecasts were from the next price, and from the promised error.

    Repeated log rows count once. A forecast is scored against the first price later than it; one without such a
    price, or without a predicted price, counts in ``forecasts`` only.
    """
    numbers = ["predicted_price", "last_price", "model_mae"]
    logged = log.withColumns({c: nan_to_null(c) for c in numbers}).distinct().withColumn("logged", F.lit(True))
    rows = logged.unionByName(series.select("symbol", "ts", "price"), allowMissingColumns=True)
    price = F.when(F.col("logged").isNull(), F.struct("ts", "price"))
    scored = with_nearest_event(rows, "symbol", price, later=True, name="next").where("logged")
    error = F.abs(F.col("next.price") - F.col("predicted_price"))
    same = (sign(F.col("next.price") - F.col("last_price")) == sign(F.col("predicted_price") - F.col("last_price")))
    return scored.groupBy("symbol", "model_version").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count(error).alias("scored"), F.avg(error).alias("mae"),
        F.avg(F.when(error.isNotNull(), F.col("model_mae"))).alias("mae_promised"),
        F.avg(same.cast("double")).alias("direction_share"))


def backtest_signals(scored: DataFrame) -> DataFrame:
    """Per asset: the return of buying and selling as the model says over its test rows, against holding.

    ``scored`` has symbol, ts, price, target (the next price) and predicted. An asset starts out not held; HOLD and
    missing decisions keep the state. Returns are in percent, without fees, and NULL if a test row has price 0.
    """
    rows = scored.withColumn("decision", decision("predicted", "price"))
    order = F.when(F.col("decision").isin("BUY", "SELL"), F.struct("ts", (F.col("decision") == "BUY").alias("held")))
    rows = with_nearest_event(rows, "symbol", order, later=False, name="before")
    before = F.coalesce("before.held", F.lit(False))
    held = F.when(F.col("decision") == "BUY", True).when(F.col("decision") == "SELL", False).otherwise(before)
    growth = F.try_divide("target", "price")
    percent = lambda factor: F.when(F.count_if(F.col("price") == 0) == 0, (F.product(factor) - 1) * 100)
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.count_if(F.col("decision") == d).alias(f"{d.lower()}s") for d in ("BUY", "SELL", "HOLD")],
        F.count_if(held != before).alias("trades"),
        percent(F.when(held, growth).otherwise(F.lit(1.0))).alias("strategy_return"), percent(growth).alias("hold_return"))


def forecast_last_labelled(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast each asset from its newest row whose next price is known, beside that price."""
    anchors = forecast.anchor_rows(rows, "last_labelled")
    hold = models.where(F.col("split") == forecast.HOLDOUT)
    ok = forecast.series_min_rows(rows).where(F.col("status") == "ok").select("symbol")
    predicted = anchors.join(hold, "symbol").join(ok, "symbol").withColumn("predicted_price", forecast.predicted_price())
    return predicted.select("symbol", "ts", F.col("price").alias("last_price"), "predicted_price",
                            F.col("target").alias("actual_price"),
                            decision("predicted_price", "price").alias("decision"))


def compare_models(scored: DataFrame, price_table: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per asset: test error of the ridge model, the live model and an unchanged price, and the best of them.

    ``scored`` holds the ridge model's test rows, ``rows`` the model rows if stored already. Equal errors go to the simpler model.
    """
    errors = scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("target") - F.col("predicted"))).alias("mae_ridge"),
        F.avg(F.abs(F.col("target") - F.col("price"))).alias("mae_unchanged"))
    status, fitted = live.evaluated(price_table, rows)
    ols = status.where(F.col("status") == "ok").join(fitted, "symbol").select("symbol", F.col("mae").alias("mae_ols"))
    least = F.least("mae_unchanged", "mae_ridge", "mae_ols")
    best = F.coalesce(*[F.when(F.col(f"mae_{m}") == least, F.lit(m)) for m in ("unchanged", "ridge", "ols")])
    return errors.join(ols, "symbol", "left").select("symbol", "n_test", "mae_ridge", "mae_ols", "mae_unchanged",
                                                     best.alias("best"))
