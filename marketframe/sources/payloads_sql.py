"""DuckDB statements of the payload parsers, the chart quarantine and the chart ingest."""

# Chart payloads with their validity and array lengths (a missing array counts as empty).
CHARTS_CTE = """
checked AS (
    SELECT payload_id, symbol, fetched_at, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM chart_payloads
),
sized AS (
    SELECT *, CASE WHEN is_object THEN coalesce(json_array_length(json_extract(body, '$.prices')), 0) END AS n_prices,
              CASE WHEN is_object THEN coalesce(json_array_length(json_extract(body, '$.total_volumes')), 0) END
                  AS n_volumes
    FROM checked
),
points AS (
    SELECT payload_id, symbol, fetched_at, CAST(i + 1 AS INTEGER) AS position,
           epoch_ms(CAST(json_extract(body, '$.prices[' || i || '][0]')::DOUBLE AS BIGINT)) AS ts,
           json_extract(body, '$.prices[' || i || '][1]')::DOUBLE AS price,
           json_extract(body, '$.total_volumes[' || i || '][1]')::DOUBLE AS volume
    FROM (SELECT *, unnest(range(CAST(n_prices AS BIGINT))) AS i FROM sized
          WHERE status = 200 AND is_object AND n_prices = n_volumes AND n_prices > 0)
)"""

PARSE_MARKET_CHART_SQL = f"""WITH {CHARTS_CTE}
SELECT payload_id, symbol, position, ts, price, volume, fetched_at FROM points"""

QUARANTINE_CHART_PAYLOADS_SQL = f"""WITH {CHARTS_CTE}
SELECT payload_id, symbol, fetched_at, status, reason FROM (
    SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN NOT is_object THEN 'invalid_json'
                   WHEN n_prices <> n_volumes THEN 'length_mismatch' WHEN n_prices = 0 THEN 'empty' END AS reason
    FROM sized
) WHERE reason IS NOT NULL"""

INGEST_MARKET_CHARTS_SQL = f"""WITH {CHARTS_CTE}
SELECT symbol, ts, price, CASE WHEN (lower(CAST(volume AS VARCHAR)) = 'nan') THEN NULL ELSE volume END AS volume FROM points
WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) = 'nan')
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at, payload_id) = 1"""

INCREMENTAL_REFRESH_SQL = INGEST_MARKET_CHARTS_SQL

# Collection runs at minute 10 of every hour over chart files as they arrived.
REPLAY_HOURLY_RUNS_SQL = f"""WITH chart_payloads AS (
    SELECT arrival_id AS payload_id, symbol, arrived_at AS fetched_at, status, body FROM payload_arrivals
), {CHARTS_CTE},
arrivals AS (
    SELECT *, time_bucket(INTERVAL 1 hour, arrived_at, TIMESTAMPTZ '2000-01-01 00:10:00+00') + INTERVAL 1 hour AS run_ts FROM payload_arrivals
),
usable AS (
    SELECT p.payload_id AS arrival_id, a.run_ts, p.price,
           row_number() OVER first_come AS place, first_value(p.price) OVER first_come AS stored
    FROM points p JOIN arrivals a ON a.arrival_id = p.payload_id
    WHERE p.ts IS NOT NULL AND p.price IS NOT NULL AND lower(CAST(p.price AS VARCHAR)) <> 'nan'
    WINDOW first_come AS (PARTITION BY p.symbol, p.ts ORDER BY a.arrived_at, a.arrival_id, p.position)
),
read AS (
    SELECT run_ts, count(*) AS points_read, count(*) FILTER (place = 1) AS points_added, count(*) FILTER (price <> stored) AS points_revised
    FROM usable GROUP BY run_ts
),
latest AS (SELECT run_ts, max(max(fetched_at)) OVER (ORDER BY run_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM arrivals GROUP BY run_ts),
runs AS (
    SELECT run_ts, count(*) AS arrivals, count(*) FILTER (fetched_at <= before) AS late_arrivals,
           count(*) FILTER (arrival_id NOT IN (SELECT arrival_id FROM usable)) AS unusable
    FROM arrivals JOIN latest USING (run_ts) GROUP BY run_ts
)
SELECT run_ts, arrivals, late_arrivals, unusable, coalesce(points_read, 0) AS points_read, coalesce(points_added, 0) AS points_added,
       coalesce(points_revised, 0) AS points_revised
FROM runs LEFT JOIN read USING (run_ts)"""

PARSE_SPOT_QUOTES_SQL = """
SELECT quote_id, symbol, run_ts, fetched_at,
       CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(body, path)::DOUBLE END AS price
FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body, path) END AS t
      FROM (SELECT *, '$."' || symbol || '".usd' AS path FROM quote_payloads WHERE venue = 'aggregator'))"""

PARSE_TICKER_QUOTES_SQL = r"""
SELECT quote_id, symbol, run_ts, fetched_at,
       CASE WHEN status = 200 AND regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN CAST(trim(t) AS DOUBLE) END AS price
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.price') END AS t
      FROM quote_payloads WHERE venue = 'exchange')"""

PARSED_SENTIMENT_CTE = r"""
raw_sentiment AS (
    SELECT fetch_id, fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS date,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data[0].value') END AS v,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data[0].value_classification') END AS c
    FROM sentiment_payloads
),
parsed_sentiment AS (
    SELECT fetch_id, fetched_at, date,
           CASE WHEN regexp_full_match(v, '\s*[+-]?\d+\s*') AND c IS NOT NULL THEN TRY_CAST(trim(v) AS INTEGER) END
               AS value,
           c
    FROM raw_sentiment
),
sentiment AS (
    SELECT date, value, c AS classification FROM parsed_sentiment
    WHERE value IS NOT NULL AND c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at, fetch_id) = 1
)"""

PARSE_SENTIMENT_SQL = f"""WITH {PARSED_SENTIMENT_CTE}
SELECT fetch_id, fetched_at, date, value, CASE WHEN value IS NOT NULL THEN c END AS classification
FROM parsed_sentiment"""
