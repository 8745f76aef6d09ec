"""Brute-force per-asset forecast in numpy, which the distributed jobs are tested against."""

import math

import numpy as np
import pandas as pd

from marketframe.schemas import MODEL_FEATURES, OPTIONAL_FEATURES, REQUIRED_FEATURES


def model_rows(pt: pd.DataFrame) -> pd.DataFrame:
    rows = pt.dropna(subset=REQUIRED_FEATURES).sort_values(["symbol", "ts"]).copy()
    rows["target"] = rows.groupby("symbol")["price"].shift(-1)
    return rows


def kept_features(rows: pd.DataFrame) -> list[str]:
    corr = rows[MODEL_FEATURES].astype(float).corr().abs()
    dropped = set()
    for i, a in enumerate(MODEL_FEATURES):
        for b in MODEL_FEATURES[i + 1:]:
            if corr.loc[a, b] > 0.9:
                dropped.add(b)
    return [f for f in MODEL_FEATURES if f not in dropped]


def fit(train: pd.DataFrame, feats: list[str], alpha: float = 1.0):
    x = train[feats].to_numpy(dtype=float)
    has = ~np.all(np.isnan(x), axis=0)
    feats = [f for f, h in zip(feats, has) if h]
    x = x[:, has]
    med = np.nanmedian(x, axis=0)
    filled = np.where(np.isnan(x), med, x)
    mean = filled.mean(axis=0)
    scale = filled.std(axis=0)
    scale = np.where(filled.min(axis=0) == filled.max(axis=0), 1.0, scale)
    z = (filled - mean) / scale
    y = train["target"].to_numpy(dtype=float)
    zc = z - z.mean(axis=0)
    b = np.linalg.solve(zc.T @ zc + alpha * np.eye(len(feats)), zc.T @ (y - y.mean()))
    return dict(features=feats, medians=med, means=mean, scales=scale, coefficients=b, intercept=y.mean())


def predict(model, rows: pd.DataFrame) -> np.ndarray:
    x = rows[model["features"]].to_numpy(dtype=float)
    x = np.where(np.isnan(x), model["medians"], x)
    return model["intercept"] + ((x - model["means"]) / model["scales"]) @ model["coefficients"]


def batch(pt: pd.DataFrame) -> dict:
    out = {}
    for symbol, rows in model_rows(pt).groupby("symbol"):
        lab = rows[rows["target"].notna()]
        n = len(lab)
        if n < 10:
            out[symbol] = dict(status="too_few_rows", n=n, kept=kept_features(rows))
            continue
        kept = kept_features(rows)
        n_test = math.ceil(0.2 * n)
        train, test = lab.iloc[:n - n_test], lab.iloc[n - n_test:]
        model = fit(train, kept)
        pred = predict(model, test)
        y = test["target"].to_numpy()
        p0 = test["price"].to_numpy()
        t = n // 6
        maes = []
        for k in range(5):
            end = n - (5 - k) * t
            m = fit(lab.iloc[:end], kept)
            maes.append(np.mean(np.abs(lab.iloc[end:end + t]["target"].to_numpy() - predict(m, lab.iloc[end:end + t]))))
        anchor = rows.iloc[[-1]]
        out[symbol] = dict(status="ok", n=n, kept=kept, model=model, mae_test=np.mean(np.abs(y - pred)),
                           directional_accuracy=np.mean(np.sign(y - p0) == np.sign(pred - p0)),
                           mae_cv_mean=np.mean(maes), mae_cv_std=np.std(maes),
                           predicted_price=predict(model, anchor)[0], last_price=anchor["price"].iloc[0])
    return out


def tuned(pt: pd.DataFrame, alphas) -> dict:
    out = {}
    for symbol, rows in model_rows(pt).groupby("symbol"):
        lab, kept = rows[rows["target"].notna()], kept_features(rows)
        n = len(lab)
        if n < 10:
            continue
        t, errors = n // 6, {}
        for alpha in alphas:
            maes = []
            for end in (n - (5 - k) * t for k in range(5)):
                test = lab.iloc[end:end + t]
                maes.append(np.mean(np.abs(test["target"].to_numpy() - predict(fit(lab.iloc[:end], kept, alpha), test))))
            errors[alpha] = np.mean(maes)
        alpha = max(a for a, e in errors.items() if e <= min(errors.values()) + 1e-9 * lab["target"].mean())
        model = fit(lab, kept, alpha)
        out[symbol] = dict(n=n, alpha=alpha, mae_cv=errors[alpha], model=model, predicted_price=predict(model, rows.iloc[[-1]])[0])
    return out


def live(pt: pd.DataFrame) -> dict:
    out = {}
    for symbol, df in pt.sort_values(["symbol", "ts"]).groupby("symbol"):
        if any(df[f].isna().all() for f in REQUIRED_FEATURES):
            out[symbol] = dict(status="missing_required")
            continue
        df = df.dropna(subset=REQUIRED_FEATURES)
        used = REQUIRED_FEATURES + [f for f in OPTIONAL_FEATURES if not df[f].isna().all()]
        y = df["price"].shift(-1).dropna().to_numpy()
        x = df[used].iloc[:-1].to_numpy(dtype=float)
        if len(x) < 2:
            out[symbol] = dict(status="too_few_rows")
            continue
        if df[used].isna().any().any():
            out[symbol] = dict(status="null_feature")
            continue
        n = len(x)
        n_test = math.ceil(0.2 * n)
        xt, yt, xs, ys = x[:n - n_test], y[:n - n_test], x[n - n_test:], y[n - n_test:]
        xm, ym = xt.mean(axis=0), yt.mean()
        cond = max(xt.shape) * np.finfo(float).eps
        b = np.linalg.lstsq(xt - xm, yt - ym, rcond=cond)[0]
        intercept = ym - xm @ b
        mae = np.mean(np.abs(ys - (intercept + xs @ b)))
        newest = df[used].iloc[-1].to_numpy(dtype=float)
        out[symbol] = dict(status="ok", predicted=intercept + newest @ b, mae=mae, last=df["price"].iloc[-1])
    return out
