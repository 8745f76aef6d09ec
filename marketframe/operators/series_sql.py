"""DuckDB statements of the series, indicator and feature jobs, over the landed tables as views.

Each constant states a job's result directly from its definition, with plain window
functions over whole series; the tests compare the Spark jobs with it.
"""

# The series: per (symbol, ts) the earliest landing with a usable price, NaN volume as NULL.
SERIES_CTE = """
series AS (
    SELECT symbol, ts, price, volume FROM (
        SELECT symbol, ts, price, CASE WHEN (lower(CAST(volume AS VARCHAR)) = 'nan') THEN NULL ELSE volume END AS volume,
               row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at) AS rn
        FROM price_points WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) = 'nan')
    ) WHERE rn = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n,
           price - lag(price) OVER (PARTITION BY symbol ORDER BY ts) AS delta
    FROM series
),
changes AS (
    SELECT *, CASE WHEN delta > 0 THEN delta ELSE 0.0 END AS gain,
              CASE WHEN delta < 0 THEN -delta ELSE 0.0 END AS loss
    FROM numbered
)"""

IMPORT_PRICE_HISTORY_SQL = f"WITH {SERIES_CTE} SELECT symbol, ts, price, volume FROM series"

VALIDATE_PRICE_ROWS_SQL = """
WITH marked AS (
    SELECT symbol, ts, CASE WHEN (lower(CAST(price AS VARCHAR)) = 'nan') THEN NULL ELSE price END AS price,
           CASE WHEN (lower(CAST(volume AS VARCHAR)) = 'nan') THEN NULL ELSE volume END AS volume, fetched_at,
           row_number() OVER (PARTITION BY symbol, ts
                              ORDER BY (price IS NULL OR (lower(CAST(price AS VARCHAR)) = 'nan')), fetched_at) AS rn
    FROM price_points
)
SELECT symbol, ts, price, volume, fetched_at,
       CASE WHEN price IS NULL THEN 'missing_price' WHEN rn > 1 THEN 'duplicate_key' END IS NULL AS valid,
       CASE WHEN price IS NULL THEN 'missing_price' WHEN rn > 1 THEN 'duplicate_key' END AS reason
FROM marked"""

PRICE_CHANGES_SQL = f"WITH {SERIES_CTE} SELECT symbol, ts, price, delta, gain, loss FROM changes"

RSI_CTE = """
rsi AS (
    SELECT *, 100.0 - 100.0 / (1.0 + avg(gain) OVER w / (avg(loss) OVER w + 1e-10)) AS rsi
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)"""

RSI_SERIES_SQL = f"WITH {SERIES_CTE}, {RSI_CTE} SELECT symbol, ts, rsi FROM rsi"

STOCH_CTE = """
stoch AS (
    SELECT *, CASE WHEN n >= 14 THEN (rsi - min(rsi) OVER w) / (max(rsi) OVER w - min(rsi) OVER w + 1e-10) * 100.0
              END AS stoch_rsi
    FROM rsi WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)"""

STOCH_RSI_SERIES_SQL = f"WITH {SERIES_CTE}, {RSI_CTE}, {STOCH_CTE} SELECT symbol, ts, stoch_rsi FROM stoch"

BANDS_CTE = """
bands AS (
    SELECT *, CASE WHEN n >= 20 THEN avg(price) OVER w END AS sma,
              CASE WHEN n >= 20 THEN avg(price) OVER w + 2.0 * stddev_samp(price) OVER w END AS upper_band,
              CASE WHEN n >= 20 THEN avg(price) OVER w - 2.0 * stddev_samp(price) OVER w END AS lower_band
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""

BOLLINGER_BANDS_SQL = f"WITH {SERIES_CTE}, {BANDS_CTE} SELECT symbol, ts, sma, upper_band, lower_band FROM bands"

SMA_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, ts, CASE WHEN n >= 20 THEN avg(price) OVER (PARTITION BY symbol ORDER BY ts
       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma FROM changes"""

ADX_CTE = """
dx AS (
    SELECT *, CASE WHEN n >= 14 THEN abs(avg(gain) OVER w - avg(loss) OVER w)
                                    / (avg(gain) OVER w + avg(loss) OVER w + 1e-10) * 100.0 END AS dx
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
adx AS (
    SELECT *, CASE WHEN n >= 27 THEN avg(dx) OVER (PARTITION BY symbol ORDER BY ts
                   ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS adx
    FROM dx
)"""

ADX_SERIES_SQL = f"WITH {SERIES_CTE}, {ADX_CTE} SELECT symbol, ts, dx, adx FROM adx"

VOLUME_AVERAGE_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, ts, CASE WHEN count(volume) OVER w = 14 THEN avg(volume) OVER w END AS volume_avg
FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

FIBONACCI_LEVELS_SQL = f"""WITH {SERIES_CTE}, ranges AS (
    SELECT *, min(price) OVER (PARTITION BY symbol) AS lo, max(price) OVER (PARTITION BY symbol) AS hi FROM series
)
SELECT symbol, ts, lo + (hi - lo) * 0.236::DOUBLE AS fibo_23, lo + (hi - lo) * 0.382::DOUBLE AS fibo_38,
       lo + (hi - lo) * 0.5::DOUBLE AS fibo_50, lo + (hi - lo) * 0.618::DOUBLE AS fibo_61,
       lo + (hi - lo) * 0.786::DOUBLE AS fibo_78
FROM ranges"""

CHANGE_PERCENT_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, ts, CASE WHEN lag(price) OVER w <> 0 THEN (price / lag(price) OVER w - 1.0) * 100.0 END
       AS change_percent
FROM series WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""

ROLLING_CTE = """
rolling AS (
    SELECT *,
      CASE WHEN count(volume) OVER w7 = 7 THEN avg(volume) OVER w7 END AS volume_avg_7d,
      CASE WHEN count(volume) OVER w14 = 14 THEN avg(volume) OVER w14 END AS volume_avg_14d,
      CASE WHEN count(volume) OVER w30 = 30 THEN avg(volume) OVER w30 END AS volume_avg_30d,
      CASE WHEN n >= 7 THEN avg(price) OVER w7 END AS sma_7,
      CASE WHEN n >= 14 THEN avg(price) OVER w14 END AS sma_14,
      CASE WHEN n >= 30 THEN avg(price) OVER w30 END AS sma_30,
      CASE WHEN lag(price) OVER w <> 0 THEN (price / lag(price) OVER w - 1.0) * 100.0 END AS change_percent
    FROM numbered
    WINDOW w AS (PARTITION BY symbol ORDER BY ts),
           w7 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)"""

VOLUME_FEATURES_SQL = f"""WITH {SERIES_CTE}, {ROLLING_CTE}
SELECT symbol, ts, volume_avg_7d, volume_avg_14d, volume_avg_30d FROM rolling"""

SMA_FEATURES_SQL = f"WITH {SERIES_CTE}, {ROLLING_CTE} SELECT symbol, ts, sma_7, sma_14, sma_30 FROM rolling"

TRAILING_BATCH_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, ts, price, volume FROM series
WHERE ts > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY AND ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'"""

SERIES_HISTORY_SQL = f"""WITH {SERIES_CTE}
SELECT CAST(n AS INTEGER) AS row_num, symbol, ts, price, volume FROM numbered WHERE symbol = 'vorlanix'"""

COVERAGE_REPORT_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows FROM series GROUP BY symbol"""

EXPORT_SERIES_CSV_SQL = IMPORT_PRICE_HISTORY_SQL

SIGNAL_ZONES_SQL = f"""WITH {SERIES_CTE}, {RSI_CTE}, {STOCH_CTE},
dxs AS (
    SELECT *, CASE WHEN n >= 14 THEN abs(avg(gain) OVER w - avg(loss) OVER w)
                                    / (avg(gain) OVER w + avg(loss) OVER w + 1e-10) * 100.0 END AS dx
    FROM stoch WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
adxs AS (
    SELECT *, CASE WHEN n >= 27 THEN avg(dx) OVER (PARTITION BY symbol ORDER BY ts
                   ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS adx
    FROM dxs
)
SELECT symbol, ts,
       CASE WHEN rsi IS NULL THEN NULL WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_zone,
       CASE WHEN stoch_rsi IS NULL THEN NULL WHEN stoch_rsi > 80 THEN 'overbought'
            WHEN stoch_rsi < 20 THEN 'oversold' ELSE 'neutral' END AS stoch_zone,
       CASE WHEN adx IS NULL THEN NULL WHEN adx > 25 THEN 'strong' ELSE 'weak' END AS trend
FROM adxs"""

LATEST_INDICATOR_SNAPSHOT_SQL = f"""WITH {SERIES_CTE}, {RSI_CTE},
bands AS (
    SELECT *, CASE WHEN n >= 20 THEN avg(price) OVER w END AS sma,
              CASE WHEN n >= 20 THEN avg(price) OVER w + 2.0 * stddev_samp(price) OVER w END AS upper_band,
              CASE WHEN n >= 20 THEN avg(price) OVER w - 2.0 * stddev_samp(price) OVER w END AS lower_band
    FROM rsi WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, price, rsi, sma, upper_band, lower_band,
       CASE WHEN upper_band IS NULL OR lower_band IS NULL THEN NULL WHEN price > upper_band THEN 'above'
            WHEN price < lower_band THEN 'below' ELSE 'inside' END AS position
FROM bands QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

# The exponential average as a fold over each row's whole history (quadratic; for tests only).
EMA_SERIES_SQL = f"""WITH {SERIES_CTE}, hist AS (
    SELECT symbol, ts, list(price) OVER (PARTITION BY symbol ORDER BY ts
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs FROM series
)
SELECT symbol, ts, list_reduce(xs, lambda acc, x: (1.0 - 2.0 / 21.0) * acc + 2.0 / 21.0 * x) AS ema FROM hist"""

# Days without a price, up to 2026-01-01; a pull made then reaches back to 2025-12-02.
MISSING_HISTORY_SQL = f"""
WITH {SERIES_CTE},
expected AS (
    SELECT DISTINCT symbol, CAST(unnest(generate_series(listed_on, least(coalesce(delisted_on, DATE '2026-01-01'), DATE '2026-01-01')
                                                        - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
    FROM assets
),
missing AS (
    SELECT symbol, day, day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INT) AS stretch
    FROM expected ANTI JOIN (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM series) USING (symbol, day)
)
SELECT symbol, min(day) AS from_date, max(day) AS to_date, count(*) AS days,
       count(*) FILTER (day > DATE '2025-12-02') AS fetchable_days
FROM missing GROUP BY symbol, stretch"""

_HISTORY_NUMBERS = ["price", "volume", "rsi", "macd", "sma", "macd_signal", "macd_histogram", "upper_band", "lower_band", "adx",
                    "stoch_rsi", "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78"]

# Exported history lines with fields of the right number and types.
HISTORY_CTE = f"""
fields AS (
    SELECT line_id, exported_at, list_transform(string_split(replace(line, '"', ''), ';'),
           lambda x: CASE WHEN lower(x) NOT IN ('', 'nan') THEN x END) AS f
    FROM history_lines WHERE line_no <> 1
),
typed AS (
    SELECT line_id, exported_at, f[1] AS symbol, TRY_CAST(f[2] AS TIMESTAMPTZ) AS ts,
           {", ".join(f"TRY_CAST(f[{i}] AS DOUBLE) AS {c}" for i, c in enumerate(_HISTORY_NUMBERS, 3))}
    FROM fields
    WHERE len(f) = 18 AND len(list_filter(f[3:], lambda x: x IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NULL)) = 0
)"""

IMPORT_HISTORY_CSV_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, ts, {", ".join(_HISTORY_NUMBERS)} FROM typed
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY exported_at, line_id) = 1"""
