"""Per-asset next-price regression: labelled rows, validation splits, ridge fits, scores and metrics.

All assets and all splits (the holdout split and five expanding folds) are fitted in
one job. Rows are never grouped into one task per asset: correlations and models come from
summaries of the segments that the splits cut a series into (see ``segments``), and medians
and scores join rows by part of a series, so a hot asset spreads over all tasks. Only the
summaries of an asset meet in one task, where each model is a 26 x 26 solve.

Features are carried as a 26-wide array in the fixed model order, with a per-model
mask of the features in use, so every asset can keep a different subset.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import decision
from marketframe.operators import layout, segments
from marketframe.operators.segments import HOLDOUT, N_FOLDS, SPLITS
from marketframe.session import materialize, store_rows, store_whole
from marketframe.schemas import MODEL_FEATURES, OPTIONAL_FEATURES, REQUIRED_FEATURES

K = len(MODEL_FEATURES)
MIN_LABELLED_ROWS = 10
RIDGE_ALPHA = 1.0
CORRELATION_LIMIT = 0.9
# Relative rank error of the approximate quantile sketch that bounds the exact-median search.
MEDIAN_SKETCH_ACCURACY = 1_000


def _all_present(cols) -> Column:
    return functools.reduce(operator.and_, [F.col(c).isNotNull() for c in cols])


def _x() -> Column:
    return F.array(*[F.col(f) for f in MODEL_FEATURES])


def _feature_names() -> Column:
    return F.array(*[F.lit(f) for f in MODEL_FEATURES])


# ---- labelled rows and data profiles ------------------------------------------------------

def model_rows(price_table: DataFrame, whole: bool = False) -> DataFrame:
    """Rows with all required features, and target = price of the next such row of the asset.

    Also carries ``row_num`` (1 = oldest) and ``n_rows``. Rows are numbered and look up the next
    one in the same pass, so these wide rows are shuffled once, and no long asset is one task. With ``whole``, each
    asset is in one task already, and nothing is shuffled.
    """
    rows = price_table.where(_all_present(REQUIRED_FEATURES)).select("symbol", "ts", *MODEL_FEATURES)
    return layout.number_rows(rows, following={"target": "price"}, whole_up_to=layout.ROWS_PER_BLOCK, whole=whole)


def store_model_rows(points: DataFrame, price_table: Callable[[DataFrame, bool], DataFrame], whole_up_to: int | None = None
                     ) -> DataFrame:
    """Model rows of the price table that ``price_table(points, whole)`` computes (see ``layout.by_length``), stored in one pass with it.

    Column ``whole`` is true for short series, which are stored so that later steps by asset need no shuffle.
    """
    # as many buckets as tasks, so that each task writes one
    tasks = layout.task_count(points.sparkSession, points.count())

    def stored(part: DataFrame, whole: bool) -> DataFrame:
        rows = model_rows(price_table(part, whole), whole=whole)
        kept = store_whole(rows, "model_rows", tasks) if whole else store_rows(rows, "model_rows")
        return kept.withColumn("whole", F.lit(whole))

    return layout.by_length(points, stored, whole_up_to, tasks)


def _whole(rows: DataFrame) -> list[str]:
    """The column that tells which series are stored whole, if ``rows`` have it (see ``layout.join_series``)."""
    return [c for c in rows.columns if c == "whole"]


def null_profile(price_table: DataFrame) -> DataFrame:
    """Per (symbol, feature): rows missing it, rows of the asset, and rows with all required features."""
    wide = price_table.groupBy("symbol").agg(
        *[F.count_if(F.col(f).isNull()).alias(f) for f in MODEL_FEATURES],
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(_all_present(REQUIRED_FEATURES)).alias("rows_after"))
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("null_count")) for f in MODEL_FEATURES])
    return (wide.select("symbol", "rows_before", "rows_after", F.explode(entries).alias("_e"))
            .select("symbol", "_e.feature", "_e.null_count", "rows_before", "rows_after"))


def check_columns(price_table: DataFrame) -> DataFrame:
    """Per symbol, required and optional features with no value at all, in model order."""
    counts = price_table.groupBy("symbol").agg(*[F.count(f).alias(f) for f in MODEL_FEATURES])

    def empty(names):
        return F.array_compact(F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in names]))

    return counts.select("symbol", empty(REQUIRED_FEATURES).alias("missing_required"),
                         empty(OPTIONAL_FEATURES).alias("empty_optional"))


def series_min_rows(rows: DataFrame) -> DataFrame:
    """Labelled rows per symbol and whether the batch forecast has enough of them."""
    return (rows.groupBy("symbol").agg(F.count("target").alias("n"))
            .withColumn("status", F.when(F.col("n") >= MIN_LABELLED_ROWS, "ok").otherwise("too_few_rows")))


# ---- correlations and pruning -------------------------------------------------------------

def feature_correlations(rows: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """|Pearson r| of every ordered feature pair per symbol over rows where both exist.

    NULL when fewer than two rows qualify or either feature is constant over them (minimum equals maximum). ``sums`` are
    the segment sums of ``rows``, if known already.
    """
    first, second = np.triu_indices(K, 1)
    names = pa.array(MODEL_FEATURES)

    def correlate(key, summaries):
        found = segments.correlations(segments.Sums(summaries))[first, second]
        return pa.table({"symbol": pa.array([key[0].as_py()] * len(first), pa.string()), "feature_a": names.take(pa.array(first)),
                         "feature_b": names.take(pa.array(second)), "abs_corr": pa.array(found, from_pandas=True)})

    return segments.whole_sums(segments.segment_sums(rows) if sums is None else sums).groupBy("symbol").applyInArrow(
        correlate, "symbol string, feature_a string, feature_b string, abs_corr double")


def prune_correlated_features(correlations: DataFrame, limit: float = CORRELATION_LIMIT) -> DataFrame:
    """Drop a feature when any earlier one, kept or dropped, has |r| above ``limit`` with it."""
    dropped = (correlations.groupBy("symbol")
               .agg(F.collect_set(F.when(F.col("abs_corr") > limit, F.col("feature_b"))).alias("_dropped")))
    return dropped.select("symbol", F.filter(_feature_names(), lambda f: ~F.array_contains("_dropped", f))
                          .alias("features"))


# ---- splits -------------------------------------------------------------------------------

def labelled(rows: DataFrame) -> DataFrame:
    """Rows with a target, of symbols with enough of them; ``n`` is the symbol's labelled count."""
    return (rows.where(F.col("target").isNotNull()).withColumn("n", (F.col("n_rows") - 1).cast("long"))
            .where(F.col("n") >= MIN_LABELLED_ROWS))


def _role(split: int) -> Column:
    """'train' or 'test' for rows of the split: the holdout tests on all rows after the training ones, a fold on a sixth."""
    end = segments.train_end(split, F.col("n"))
    tested = F.lit(True) if split < 0 else F.col("row_num") <= end + F.floor(F.col("n") / 6)
    return F.when(F.col("row_num") <= end, F.lit("train")).when(tested, F.lit("test"))


def holdout_split(rows: DataFrame) -> DataFrame:
    """Last ceil(n / 5) labelled rows of each asset are the test set; nothing is shuffled."""
    return labelled(rows).select("symbol", "ts", "row_num", _role(HOLDOUT).alias("split"))


def expanding_folds(rows: DataFrame) -> DataFrame:
    """Five expanding folds: fold k trains on rows 1..n-(5-k)t and tests on the next t, t = n // 6."""
    entries = F.array(*[F.struct(F.lit(k).alias("fold"), _role(k).alias("role")) for k in range(N_FOLDS)])
    member = labelled(rows).select("symbol", "ts", "row_num",
                                   F.explode(F.filter(entries, lambda e: e["role"].isNotNull())).alias("_m"))
    return member.select("symbol", F.col("_m.fold").alias("fold"), "ts", "row_num", F.col("_m.role").alias("role"))


def memberships(rows: DataFrame, splits: Sequence[int] = SPLITS) -> DataFrame:
    """Every labelled row once per split it belongs to: split -1 is the holdout, 0..4 the folds.

    The explode runs inside the scan stage, so it multiplies work, not shuffled data.
    """
    entries = F.array(*[F.struct(F.lit(k).alias("split"), _role(k).alias("role")) for k in splits])
    return (labelled(rows)
            .select("symbol", "ts", "row_num", "price", "target", _x().alias("x"), *_whole(rows),
                    F.explode(F.filter(entries, lambda e: e["role"].isNotNull())).alias("_m"))
            .select("symbol", F.col("_m.split").alias("split"), F.col("_m.role").alias("role"),
                    "ts", "row_num", "price", "target", "x", *_whole(rows)))


# ---- medians ------------------------------------------------------------------------------

def exact_medians(values: DataFrame, groups: list[str], accuracy: int = MEDIAN_SKETCH_ACCURACY) -> DataFrame:
    """Exact median of ``x[i]`` per group and feature index, without holding a group in one task.

    A quantile sketch (partial aggregate) brackets each median between two values a few
    ranks apart. The brackets are joined to the rows once, as one wide row per group;
    each row then adds to per-feature counts of values below its bracket (a plain
    aggregate) and emits only the values inside a bracket. Equal values are counted first,
    so ranking sees each value once; where both ends of a bracket agree, that is the median.
    With a column ``row_num``, the brackets are joined by part of a series, so that a hot one spreads over tasks.
    Groups whose bracket misses a middle rank (the sketch's error bound makes this
    exceptional) are recomputed exactly on their own.
    """
    eps = 1.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - 3 * eps), min(1.0, 0.5 + 3 * eps)
    bounds = values.groupBy(*groups).agg(
        *[F.percentile_approx(F.col("x")[i], F.array(F.lit(lo_p), F.lit(hi_p)), accuracy).alias(f"_q{i}")
          for i in range(K)],
        *[F.count(F.col("x")[i]).alias(f"_m{i}") for i in range(K)],
        (F.max("row_num") if "row_num" in values.columns else F.lit(0)).alias("n_rows"))
    bounds = materialize(bounds.select(*groups, "n_rows", F.array(*[F.col(f"_q{i}")[0] for i in range(K)]).alias("lo"),
                                       F.array(*[F.col(f"_q{i}")[1] for i in range(K)]).alias("hi"),
                                       F.array(*[F.col(f"_m{i}") for i in range(K)]).alias("m")))
    rows = layout.join_series(values, bounds, groups) if "row_num" in values.columns else values.join(bounds, groups)
    below = rows.groupBy(*groups).agg(*[F.count_if(F.col("x")[i] < F.col("lo")[i]).alias(f"_b{i}")
                                        for i in range(K)])
    counts = (below.join(bounds, groups)
              .select(*groups, F.posexplode(F.arrays_zip(
                  F.array(*[F.col(f"_b{i}") for i in range(K)]).alias("below"), F.col("m").alias("m")))
                  .alias("i", "_c"))
              .select(*groups, "i", F.col("_c.below").alias("below"), F.col("_c.m").alias("m"))
              .where(F.col("m") > 0))
    inside = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(K - 1)),
                    lambda i: F.struct(i.alias("i"), F.col("x")[i].alias("v"),
                                       ((F.col("lo")[i] < F.col("hi")[i]) & F.col("x")[i].between(F.col("lo")[i], F.col("hi")[i]))
                                       .alias("in"))),
        lambda e: F.coalesce(e["in"], F.lit(False)))
    candidates = rows.select(*groups, F.explode(inside).alias("_e")).select(*groups, "_e.i", "_e.v")
    in_order = Window.partitionBy(*groups, "i").orderBy("v")
    ranked = (candidates.groupBy(*groups, "i", "v").agg(F.count(F.lit(1)).alias("_times"))
              .withColumn("_last", F.sum("_times").over(in_order)))
    middle = [F.floor((F.col("m") + 1) / 2) - F.col("below"), F.floor(F.col("m") / 2) + 1 - F.col("below")]
    at = [F.max(F.when((k > F.col("_last") - F.col("_times")) & (k <= F.col("_last")), F.col("v"))) for k in middle]
    picked = ranked.join(counts, [*groups, "i"]).groupBy(*groups, "i").agg(((at[0] + at[1]) / 2).alias("median"))
    ends = bounds.select(*groups, F.posexplode(F.arrays_zip("lo", "hi")).alias("i", "_b"))
    settled = ends.where("_b.lo = _b.hi").select(*groups, "i", F.col("_b.lo").alias("median"))
    good = picked.where(F.col("median").isNotNull()).unionByName(settled)
    good = materialize(good)
    missed = materialize(counts.join(good, [*groups, "i"], "left_anti").select(*groups, "i"))
    # Only groups with a missed bracket are exploded again (normally none).
    retry = values.join(missed.select(*groups).distinct(), groups, "left_semi")
    long = retry.select(*groups, F.posexplode("x").alias("i", "v")).where(F.col("v").isNotNull())
    fallback = long.join(missed, [*groups, "i"]).groupBy(*groups, "i").agg(F.median("v").alias("median"))
    return good.unionByName(fallback)


def approx_medians(values: DataFrame, groups: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate medians per group and feature index (rank error at most 1 / accuracy of the count)."""
    wide = values.groupBy(*groups).agg(
        *[F.percentile_approx(F.col("x")[i], F.lit(0.5), accuracy).alias(f"_m{i}") for i in range(K)])
    return (wide.select(*groups, F.posexplode(F.array(*[F.col(f"_m{i}") for i in range(K)])).alias("i", "median"))
            .where(F.col("median").isNotNull()))


# ---- fitting ------------------------------------------------------------------------------

def _mask_of(kept: DataFrame) -> DataFrame:
    """symbol -> 26 booleans, true for the features pruning keeps."""
    return kept.select("symbol", F.transform(_feature_names(), lambda f: F.array_contains("features", f))
                       .alias("keep"))


def _wide(long: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """(groups, i, value) rows -> one 26-wide array per group, NULL where absent."""
    return (long.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("i", value))).alias("_m"))
            .select(*groups, F.transform(F.sequence(F.lit(0), F.lit(K - 1)), lambda i: F.col("_m")[i]).alias(out)))


def _asset_medians(splits: Sequence[int]):
    """Medians of one asset's training rows, for the holdout and the whole history and, if values are missing, for each fold."""
    def medians(key, rows):
        x = np.column_stack([rows.column(f).fill_null(np.nan).to_numpy() for f in MODEL_FEATURES])
        row_num, ends = rows.column("row_num").to_numpy(), rows.column("ends")[0].as_py()
        gaps = np.isnan(x)
        found = []
        for split, end in zip(splits, ends):
            if split < 0 or (gaps.any(0) & ~gaps.all(0)).any():
                train = row_num <= end
                values = np.median(x[train], axis=0)
                for i in np.flatnonzero(gaps[train].any(0)):
                    known = x[train & ~gaps[:, i], i]
                    values[i] = np.median(known) if len(known) else np.nan
                found.append((split, values))
        return pa.table({"symbol": pa.array([key[0].as_py()] * len(found), pa.string()), "split": pa.array([k for k, _ in found], pa.int32()),
                         "medians": pa.array([pa.array(v, from_pandas=True).to_pylist() for _, v in found], pa.list_(pa.float64()))})
    return medians


def _train_medians(rows: DataFrame, sums: DataFrame, splits: Sequence[int], exact: bool) -> DataFrame:
    """(symbol, split, medians) over training rows: for the holdout and the whole history always, for folds where gaps need filling.

    Assets of one block of rows are sorted whole, each in its group. Longer ones, and all if approximate, go by sketches.
    """
    groups, size = ["symbol", "split"], layout.ROWS_PER_BLOCK
    schema = "symbol string, split int, medians array<double>"
    # series stored whole apart from others, as only they need no shuffle
    apart = lambda members: [members.where("whole"), members.where("NOT whole")] if _whole(members) else [members]
    union = functools.partial(functools.reduce, DataFrame.unionByName)
    if not exact:
        train = memberships(rows, splits).where(F.col("role") == "train")
        return union([_wide(approx_medians(part.select(*groups, "x"), groups), groups, "median", "medians") for part in apart(train)])
    # the newest row counts too: a gap there is filled as well
    ends = F.array(*[segments.train_end(k, F.col("n_rows") - 1).cast("long") for k in splits])
    short = rows.where((F.col("n_rows") > MIN_LABELLED_ROWS) & (F.col("n_rows") < size))
    found = union([part.select("symbol", "row_num", ends.alias("ends"), *MODEL_FEATURES).groupBy("symbol")
                   .applyInArrow(_asset_medians(splits), schema) for part in apart(short)])
    long = sums.where(F.col("n_rows") >= size)
    if long.isEmpty():
        return found
    features = F.lit((1 << K) - 1)
    gaps = F.bit_or("missing").bitwiseAND(F.bitwise_not(F.bit_and("missing"))).bitwiseAND(features) != 0
    wanted = long.groupBy("symbol").agg(gaps.alias("_gaps"), F.max("n_rows").alias("n_rows"))
    members = layout.join_series(memberships(rows.where(F.col("n_rows") >= size).drop("whole"), splits), wanted)
    train = members.where((F.col("role") == "train") & (F.col("_gaps") | (F.col("split") < 0)))
    return found.unionByName(_wide(exact_medians(train.select(*groups, "row_num", "x"), groups), groups, "median", "medians"))


def _z(x: Column, pre_medians: Column, means: Column, scales: Column, used: Column) -> Column:
    filled = F.zip_with(x, pre_medians, lambda v, m: F.coalesce(v, m))
    centred = F.zip_with(filled, means, lambda v, m: v - m)
    scaled = F.zip_with(centred, scales, lambda v, s: v / s)
    return F.zip_with(scaled, used, lambda v, u: F.when(u, v).otherwise(F.lit(0.0)))


_MODEL = ("symbol string, split int, alpha double, n_rows long, medians array<double>, used array<boolean>, means array<double>, "
          "scales array<double>, coefficients array<double>, intercept double")


def fit_models(rows: DataFrame, kept: DataFrame, splits: Sequence[int] = SPLITS, alphas: Sequence[float] = (RIDGE_ALPHA,), exact: bool = True,
               sums: DataFrame | None = None) -> DataFrame:
    """One ridge model per (symbol, split) and strength in ``alphas``: preprocessing arrays, coefficients and intercept (26 wide).

    A feature is used when pruning keeps it and it has a training value; gaps are filled with the training median, then
    centred by the training mean and divided by the population deviation, or by 1 when the filled column is constant.
    Medians are NULL for folds without a gap to fill. ``sums`` are the segment sums of ``rows``, if known already.
    """
    sums = segments.segment_sums(rows) if sums is None else sums
    n = F.col("n_rows") - 1
    each = F.array(*[F.struct(F.lit(k).alias("split"), segments.last_segment(k, n).alias("last")) for k in splits])
    wanted = materialize(
        sums.select("symbol", "n_rows").distinct().where(n >= MIN_LABELLED_ROWS)
        .select("symbol", "n_rows", F.explode(each).alias("_s")).select("symbol", "n_rows", "_s.split", "_s.last")
        .join(_mask_of(kept), "symbol").join(_train_medians(rows, sums, splits, exact), ["symbol", "split"], "left")
        .withColumn("medians", F.coalesce("medians", F.array_repeat(F.lit(None).cast("double"), K))))

    def fit(summaries, models):
        own, found = segments.Sums(summaries) if len(models) else None, []
        for model in models.to_pylist():
            medians = np.array(model["medians"], dtype=float)
            for alpha in alphas:
                fitted = segments.fit_ridge(own, model["last"], np.array(model["keep"]), medians, alpha)
                found.append({**model, "alpha": float(alpha), **{name: np.asarray(value).tolist() for name, value in fitted.items()}})
        return pa.Table.from_pylist(found, result).select(result.names)

    result = pa.schema([("symbol", pa.string()), ("split", pa.int32()), ("alpha", pa.float64()), ("n_rows", pa.int64()), ("medians", pa.list_(pa.float64())),
                        ("used", pa.list_(pa.bool_())), *[(c, pa.list_(pa.float64())) for c in ("means", "scales", "coefficients")],
                        ("intercept", pa.float64())])
    return materialize(sums.groupBy("symbol").cogroup(wanted.groupBy("symbol")).applyInArrow(fit, _MODEL))


def predicted_price() -> Column:
    """A model's forecast for the features ``x`` of the row it is joined to."""
    z = _z(F.col("x"), F.col("medians"), F.col("means"), F.col("scales"), F.col("used"))
    return F.col("intercept") + F.aggregate(F.zip_with(z, "coefficients", lambda a, b: a * b), F.lit(0.0),
                                            lambda acc, v: acc + v)


def score(members: DataFrame, models: DataFrame, role: str = "test") -> DataFrame:
    """Apply each (symbol, split) model to its rows of the given role."""
    groups = ["symbol", "split"]
    rows = layout.join_series(members.where(F.col("role") == role), models, groups)
    return rows.withColumn("predicted", predicted_price())


def used_arrays(models: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """A model's arrays restricted to the features in use, in model order; columns in ``also`` stay as they are."""
    def pick(c):
        return F.filter(F.arrays_zip(F.col(c).alias("v"), F.col("used").alias("u")), lambda e: e["u"]) \
            .getField("v")

    return models.select(
        "symbol", "split",
        F.filter(F.arrays_zip(_feature_names().alias("v"), F.col("used").alias("u")), lambda e: e["u"])
        .getField("v").alias("features"),
        pick("medians").alias("medians"), pick("means").alias("means"), pick("scales").alias("scales"),
        pick("coefficients").alias("coefficients"), "intercept", *also)


def metrics(scored: DataFrame) -> DataFrame:
    """Per (symbol, split): test count, MAE and directional accuracy (zero is its own sign)."""
    err = F.abs(F.col("target") - F.col("predicted"))
    hit = (F.signum(F.col("target") - F.col("price")) == F.signum(F.col("predicted") - F.col("price"))).cast("double")
    return scored.groupBy("symbol", "split").agg(F.count(F.lit(1)).alias("n_test"), F.avg(err).alias("mae"),
                                                 F.avg(hit).alias("directional_accuracy"))


def cross_validation(fold_metrics: DataFrame) -> DataFrame:
    """Mean and population deviation of the five fold MAEs per symbol."""
    folds = fold_metrics.where(F.col("split") >= 0)
    return folds.groupBy("symbol").agg(F.avg("mae").alias("mae_cv_mean"), F.stddev_pop("mae").alias("mae_cv_std"))


def anchor_rows(rows: DataFrame, anchor: str = "newest") -> DataFrame:
    """The row of each asset to forecast from: its newest, or with "last_labelled" the newest whose next price is known."""
    if anchor == "last_labelled":
        newest = F.max_by(F.struct("ts", "price", "target", _x().alias("x")), "ts")
        return rows.where(F.col("target").isNotNull()).groupBy("symbol").agg(newest.alias("_n")).select("symbol", "_n.*")
    return rows.where(F.col("target").isNull()).select("symbol", "ts", "price", _x().alias("x"))


def forecast(rows: DataFrame, correlations_kept: DataFrame, exact: bool = True) -> DataFrame:
    """The batch forecast per asset: status, model size, forecast, decision and validation metrics."""
    return forecast_from_models(rows, correlations_kept, memberships(rows), fit_models(rows, correlations_kept, exact=exact))


def forecast_from_models(rows: DataFrame, correlations_kept: DataFrame, members: DataFrame, models: DataFrame
                         ) -> DataFrame:
    """Forecast rows from already fitted holdout and fold models."""
    status = series_min_rows(rows)
    per_split = metrics(score(members, models))
    holdout = per_split.where(F.col("split") == HOLDOUT).select("symbol", F.col("mae").alias("mae_test"),
                                                                  "directional_accuracy")
    cv = cross_validation(per_split)
    hold_models = models.where(F.col("split") == HOLDOUT)
    anchor = anchor_rows(rows).join(hold_models, "symbol")
    forecasts = anchor.select("symbol", predicted_price().alias("predicted_price"), F.col("price").alias("last_price"),
                              F.aggregate("used", F.lit(0), lambda acc, u: acc + u.cast("int")).alias("_n_used"))
    pruned_count = correlations_kept.select("symbol", F.size("features").cast("int").alias("_n_kept"))
    ok = F.col("status") == "ok"
    out = (status.join(pruned_count, "symbol", "left").join(forecasts, "symbol", "left")
           .join(holdout, "symbol", "left").join(cv, "symbol", "left"))
    return out.select(
        "symbol", "status",
        F.when(ok, F.col("_n_used")).otherwise(F.col("_n_kept")).cast("int").alias("n_features"),
        F.when(ok, F.col("predicted_price")).alias("predicted_price"),
        F.when(ok, F.col("last_price")).alias("last_price"),
        F.when(ok, decision("predicted_price", "last_price")).alias("decision"),
        F.when(ok, F.col("mae_test")).alias("mae_test"),
        F.when(ok, F.col("mae_cv_mean")).alias("mae_cv_mean"),
        F.when(ok, F.col("mae_cv_std")).alias("mae_cv_std"),
        F.when(ok, F.col("directional_accuracy")).alias("directional_accuracy"))
