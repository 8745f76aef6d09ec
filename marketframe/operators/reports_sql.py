"""DuckDB statements of the forecast-log views, venue spreads, operations reports and retention."""

from marketframe.operators.series_sql import SERIES_CTE

FORECASTS_CTE = """
forecasts AS (
    SELECT symbol, ts, CASE WHEN (lower(CAST(predicted_price AS VARCHAR)) = 'nan') THEN NULL ELSE predicted_price END AS predicted_price,
           CASE WHEN (lower(CAST(last_price AS VARCHAR)) = 'nan') THEN NULL ELSE last_price END AS last_price,
           CASE WHEN (lower(CAST(model_mae AS VARCHAR)) = 'nan') THEN NULL ELSE model_mae END AS model_mae, model_version
    FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ts) = 1
),
decided AS (
    SELECT *, CASE WHEN predicted_price IS NULL OR last_price IS NULL OR last_price = 0 THEN NULL
                   WHEN (predicted_price - last_price) / last_price > 0.01 THEN 'BUY'
                   WHEN (predicted_price - last_price) / last_price < -0.01 THEN 'SELL'
                   ELSE 'HOLD' END AS decision
    FROM forecasts
)"""

DECIDE_SIGNALS_SQL = f"WITH {FORECASTS_CTE} SELECT symbol, ts, predicted_price, last_price, decision FROM decided"

LATEST_PREDICTION_SQL = f"""WITH {FORECASTS_CTE}
SELECT symbol, ts, predicted_price, last_price, model_mae, model_version, decision FROM decided
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

PREDICTION_HISTORY_SQL = f"""WITH {FORECASTS_CTE}
SELECT symbol, rank, ts, predicted_price, last_price, decision, model_mae FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS INTEGER) AS rank FROM decided
) WHERE rank <= 100"""

JOB_STATUS_SQL = """
SELECT job, max(ts) FILTER (WHERE status = 1) AS last_success, max(ts) FILTER (WHERE status = 0) AS last_failure,
       CAST(arg_max(status, ts) AS INTEGER) AS last_status
FROM job_runs GROUP BY job"""

MEMORY_USAGE_MB_SQL = """
SELECT instance, id, max(ts) AS ts, arg_max(value, ts) / 1024.0 / 1024.0 AS memory_mb
FROM host_metrics WHERE metric = 'container_memory_usage_bytes' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan')
GROUP BY instance, id"""

DISK_FREE_PERCENT_SQL = """
WITH latest AS (
    SELECT instance, mountpoint, metric, arg_max(value, ts) AS value
    FROM host_metrics
    WHERE metric IN ('node_filesystem_avail_bytes', 'node_filesystem_size_bytes') AND NOT (lower(CAST(value AS VARCHAR)) = 'nan')
    GROUP BY instance, mountpoint, metric
)
SELECT a.instance, a.mountpoint, a.value AS avail_bytes, s.value AS size_bytes,
       CASE WHEN s.value <> 0 THEN a.value / s.value * 100.0 END AS free_percent
FROM latest a JOIN latest s ON a.instance = s.instance AND a.mountpoint IS NOT DISTINCT FROM s.mountpoint
WHERE a.metric = 'node_filesystem_avail_bytes' AND s.metric = 'node_filesystem_size_bytes'"""

COUNTER_RATE_SQL = """
WITH samples AS (
    SELECT DISTINCT instance, id, ts, value,
           to_timestamp(floor(epoch_us(ts) / 120000000) * 120) AS window_start
    FROM host_metrics WHERE metric = 'container_cpu_usage_seconds_total' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan')
),
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY instance, id, window_start ORDER BY ts) AS prev FROM samples
),
series AS (
    SELECT instance, id, window_start, count(*) AS n, epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           sum(CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END) AS inc
    FROM steps GROUP BY instance, id, window_start
)
SELECT id, window_start, sum(inc / (span / 1e6)) * 100.0 AS cpu_percent
FROM series WHERE n >= 2 AND span > 0 GROUP BY id, window_start"""

APPLY_RETENTION_SQL = r"""
WITH aged AS (
    SELECT path, folder, epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(modified_at) AS age,
           regexp_replace(path, '^landing/', 'archive/') AS moved
    FROM landed_files
),
acted AS (
    SELECT *, CASE WHEN folder = 'landing' AND age > 30 * 86400000000 THEN 'delete'
                   WHEN folder = 'landing' AND age > 7 * 86400000000 THEN 'archive'
                   WHEN folder = 'archive' AND age > 30 * 86400000000 THEN 'delete' ELSE 'keep' END AS action
    FROM aged
)
SELECT path, action,
       CASE WHEN action = 'archive' THEN regexp_extract(moved, '^(.*?)(\.[^./]*)?$', 1) || '_20260101-000000'
                                         || regexp_extract(moved, '^(.*?)(\.[^./]*)?$', 2) END AS new_path
FROM acted"""

VENUE_SPREADS_SQL = r"""
WITH typed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
                   CASE WHEN venue = 'aggregator' THEN json_type(body, '$."' || symbol || '".usd') END END AS t,
              CASE WHEN status = 200 AND json_valid(body) AND venue = 'exchange'
                   THEN json_extract_string(body, '$.price') END AS txt
    FROM quote_payloads
),
quotes AS (
    SELECT quote_id, symbol, venue, run_ts, fetched_at,
           CASE WHEN venue = 'aggregator' THEN
                CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                     THEN json_extract(body, '$."' || symbol || '".usd')::DOUBLE END
                ELSE CASE WHEN regexp_full_match(txt, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                          THEN CAST(trim(txt) AS DOUBLE) END END AS price
    FROM typed
),
latest AS (
    SELECT symbol, run_ts, venue, price FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, run_ts, venue ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT a.symbol, a.run_ts, a.price AS aggregator_price, e.price AS exchange_price,
       (e.price - a.price) / a.price * 100.0 AS diff_percent
FROM latest a JOIN latest e ON a.symbol = e.symbol AND a.run_ts = e.run_ts
WHERE a.venue = 'aggregator' AND e.venue = 'exchange' AND a.price IS NOT NULL AND e.price IS NOT NULL
      AND a.price <> 0"""

JOB_OUTAGES_SQL = """
WITH runs AS (SELECT DISTINCT job, ts, status FROM job_runs),
failures AS (
    SELECT f.job, f.ts, (SELECT min(s.ts) FROM runs s WHERE s.job = f.job AND s.status = 1 AND s.ts > f.ts) AS recovered_at
    FROM runs f WHERE f.status = 0
)
SELECT job, min(ts) AS started_at, max(ts) AS last_failure, count(*) AS failures, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS down_seconds
FROM failures GROUP BY job, recovered_at"""

FORECAST_SCORECARD_SQL = f"""
WITH {SERIES_CTE},
log AS (
    SELECT DISTINCT symbol, ts, model_version,
           CASE WHEN lower(CAST(predicted_price AS VARCHAR)) <> 'nan' THEN predicted_price END AS predicted,
           CASE WHEN lower(CAST(last_price AS VARCHAR)) <> 'nan' THEN last_price END AS last_price,
           CASE WHEN lower(CAST(model_mae AS VARCHAR)) <> 'nan' THEN model_mae END AS promised
    FROM forecast_log
),
outcomes AS (
    SELECT log.*, series.price AS outcome, abs(series.price - predicted) AS error
    FROM log ASOF LEFT JOIN series ON log.symbol = series.symbol AND log.ts < series.ts
)
SELECT symbol, model_version, count(*) AS forecasts, count(error) AS scored, avg(error) AS mae,
       avg(CASE WHEN error IS NOT NULL THEN promised END) AS mae_promised,
       avg(CAST(sign(outcome - last_price) = sign(predicted - last_price) AS INT)) AS direction_share
FROM outcomes GROUP BY symbol, model_version"""
