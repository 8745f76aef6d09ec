"""On-demand least-squares forecast per asset, on raw (unscaled, unpruned) features.

Raw features differ in scale by many orders of magnitude (volumes against oscillators),
so the normal equations X'X would lose the small ones. The fit instead uses a
tall-skinny QR: every Arrow batch reduces its rows of [1 | X | y] to a small triangular
factor R with numpy, and factors are merged by stacking and re-factoring, first within
hash buckets and then per asset, so no asset's rows are ever held together. The block
of R after the ones column is the factor of the centred data, from which the
minimum-norm least-squares coefficients follow by SVD with the usual rank cutoff
(singular values below max(rows, features) * machine epsilon * the largest are zero).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import decision, round_half_even
from marketframe.operators import forecast, layout
from marketframe.schemas import MODEL_FEATURES, OPTIONAL_FEATURES
from marketframe.session import materialize, store_rows

K = len(MODEL_FEATURES)
WIDTH = K + 2  # ones column, features, target
MERGE_BUCKETS = 256
_FACTOR = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("bucket", T.IntegerType()),
                        T.StructField("r", T.ArrayType(T.DoubleType())), T.StructField("rows", T.LongType())])
_MODEL = T.StructType([T.StructField("symbol", T.StringType()),
                       T.StructField("coefficients", T.ArrayType(T.DoubleType())),
                       T.StructField("intercept", T.DoubleType()), T.StructField("rank", T.IntegerType()),
                       T.StructField("n_train", T.LongType())])


def _square(r: np.ndarray) -> np.ndarray:
    out = np.zeros((WIDTH, WIDTH))
    out[:r.shape[0], :] = r[:WIDTH]
    return out


def _factor_batches(batches):
    """One triangular factor of [1 | X | y] per (Arrow batch, asset)."""
    for pdf in batches:
        for symbol, g in pdf.groupby("symbol", sort=False):
            x = np.vstack(g["x"].to_numpy()).astype(float)
            a = np.column_stack([np.ones(len(g)), x, g["target"].to_numpy(dtype=float)])
            r = _square(np.linalg.qr(a, mode="r"))
            bucket = int(g["row_num"].iloc[0]) % MERGE_BUCKETS
            yield pd.DataFrame({"symbol": [symbol], "bucket": [np.int32(bucket)], "r": [r.ravel()],
                                "rows": [np.int64(len(g))]})


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    stacked = np.vstack([np.asarray(r, dtype=float).reshape(WIDTH, WIDTH) for r in pdf["r"]])
    r = _square(np.linalg.qr(stacked, mode="r"))
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "bucket": [np.int32(0)], "r": [r.ravel()],
                         "rows": [np.int64(pdf["rows"].sum())]})


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    merged = _merge(pdf)
    r = np.asarray(merged["r"].iloc[0]).reshape(WIDTH, WIDTH)
    n = int(merged["rows"].iloc[0])
    r11, r1x, r1y = r[0, 0], r[0, 1:K + 1], r[0, K + 1]
    x_mean, y_mean = r1x / r11, r1y / r11
    rxx, rxy = r[1:K + 1, 1:K + 1], r[1:K + 1, K + 1]
    u, s, vt = np.linalg.svd(rxx)
    cutoff = max(n, K) * np.finfo(float).eps * (s[0] if s.size else 0.0)
    keep = s > cutoff
    b = vt[keep].T @ ((u[:, keep].T @ rxy) / s[keep])
    return pd.DataFrame({"symbol": [merged["symbol"].iloc[0]], "coefficients": [b.tolist()],
                         "intercept": [float(y_mean - x_mean @ b)], "rank": [np.int32(keep.sum())],
                         "n_train": [np.int64(n)]})


def live_status(price_table: DataFrame, rows: DataFrame) -> DataFrame:
    """Per symbol of the price table: status and the 26-wide mask of features the live fit uses."""
    missing = forecast.check_columns(price_table).select(
        "symbol", (F.size("missing_required") > 0).alias("_missing"))
    profile = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_kept"),
                                         *[F.count(f).alias(f"_c_{f}") for f in OPTIONAL_FEATURES])
    used = F.array(*[F.lit(True) if f not in OPTIONAL_FEATURES else (F.col(f"_c_{f}") > 0) for f in MODEL_FEATURES])
    partly_null = F.lit(False)
    for f in OPTIONAL_FEATURES:
        partly_null = partly_null | ((F.col(f"_c_{f}") > 0) & (F.col(f"_c_{f}") < F.col("_kept")))
    status = (F.when(F.col("_missing"), F.lit("missing_required"))
              .when(F.coalesce(F.col("_kept"), F.lit(0)) - 1 < 2, F.lit("too_few_rows"))
              .when(F.coalesce(partly_null, F.lit(False)), F.lit("null_feature"))
              .otherwise(F.lit("ok")))
    return missing.join(profile, "symbol", "left").select("symbol", status.alias("status"), used.alias("used"),
                                                          F.col("_kept").alias("n_rows"))


def _rows_with_role(rows: DataFrame) -> DataFrame:
    """Model rows with their features as an array, gaps as 0, and their part in the fit.

    An asset is fitted if its optional features are either complete or missing throughout. These then form columns of
    zeros, which get coefficient 0, so no row needs to know which features its asset uses.
    """
    n = F.col("n_rows") - 1
    n_test = F.floor((n + 4) / 5)
    role = (F.when(F.col("row_num") == F.col("n_rows"), F.lit("newest"))
            .when(F.col("row_num") <= n - n_test, F.lit("train")).otherwise(F.lit("test")))
    x = F.array(*[F.coalesce(f, F.lit(0.0)) for f in MODEL_FEATURES])
    return rows.select("symbol", "ts", "row_num", "price", "target", x.alias("x"), role.alias("role"),
                       *[c for c in rows.columns if c == "whole"])


def fit_ols(rows_with_role: DataFrame) -> DataFrame:
    """Minimum-norm least squares with intercept per symbol, on its train rows (26-wide, unused = 0)."""
    train = rows_with_role.where(F.col("role") == "train").select("symbol", "row_num", "x", "target")
    factors = train.mapInPandas(_factor_batches, _FACTOR)
    merged = factors.groupBy("symbol", "bucket").applyInPandas(_merge, _FACTOR)
    return merged.groupBy("symbol").applyInPandas(_solve, _MODEL)


def _predict(df: DataFrame) -> DataFrame:
    dot = F.aggregate(F.zip_with("x", "coefficients", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return df.withColumn("predicted", F.col("intercept") + dot)


def evaluated(price_table: DataFrame, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Each symbol's status, and per fitted symbol the test MAE, the forecast of its newest row and that row's price.

    ``rows`` are the model rows of ``price_table``, if stored already; they are read several times.
    """
    rows = store_rows(forecast.model_rows(price_table), "model_rows") if rows is None else rows
    status = materialize(live_status(price_table, rows))
    roles = _rows_with_role(rows)
    models = fit_ols(roles).join(status.where(F.col("status") == "ok").select("symbol", "n_rows"), "symbol")
    scored = _predict(layout.join_series(roles.where(F.col("role") != "train"), models))
    return status, scored.groupBy("symbol").agg(
        F.avg(F.when(F.col("role") == "test", F.abs(F.col("target") - F.col("predicted")))).alias("mae"),
        F.max(F.when(F.col("role") == "newest", F.col("predicted"))).alias("predicted"),
        F.max(F.when(F.col("role") == "newest", F.col("price"))).alias("last_price"))


def forecast_live(price_table: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per symbol: status, forecast of the newest kept row and test MAE (both rounded), decision."""
    status, per_symbol = evaluated(price_table, rows)
    ok = F.col("status") == "ok"
    return status.join(per_symbol, "symbol", "left").select(
        "symbol", "status",
        F.when(ok, round_half_even("predicted")).alias("predicted_price"),
        F.when(ok, decision("predicted", "last_price")).alias("decision"),
        F.when(ok, round_half_even("mae")).alias("model_mae"))


def ols_models(price_table: DataFrame) -> DataFrame:
    """The live models themselves: used features, coefficients, intercept, rank and training rows."""
    rows = forecast.model_rows(price_table)
    status = live_status(price_table, rows)
    models = fit_ols(_rows_with_role(rows)).join(status.where(F.col("status") == "ok"), "symbol")
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])

    def used_only(values):
        return F.filter(F.arrays_zip(values.alias("v"), F.col("used").alias("u")), lambda e: e["u"]).getField("v")

    return models.select("symbol", used_only(names).alias("features"),
                         used_only(F.col("coefficients")).alias("coefficients"), "intercept", "rank", "n_train")
