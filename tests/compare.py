"""Compare a Spark result with a DuckDB result: same columns, same rows, floats to a relative tolerance."""

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = ["assets", "price_points", "chart_payloads", "quote_payloads", "sentiment_payloads",
                 "forecast_log", "job_runs", "host_metrics", "landed_files", "history_lines", "payload_arrivals"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(s.dropna().iloc[0], "hour") \
                else pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return out


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str], rtol=1e-9, atol=1e-9):
    a, b = _normal(spark_pdf), _normal(duck_pdf)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    sort_cols = key or [c for c in a.columns if a[c].dtype != float]
    a = a.sort_values(sort_cols, kind="stable").reset_index(drop=True)
    b = b.sort_values(sort_cols, kind="stable").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            x, y = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_null = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | both_null
            assert close.all(), f"column {c}: {np.flatnonzero(~close)[:5]} spark {x[~close][:5]} duckdb {y[~close][:5]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in x]
            ys = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in y]
            xs = [v.item() if hasattr(v, "item") else v for v in xs]
            ys = [v.item() if hasattr(v, "item") else v for v in ys]
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not diff, f"column {c}: rows {diff[:5]} spark {[xs[i] for i in diff[:3]]} duckdb {[ys[i] for i in diff[:3]]}"
