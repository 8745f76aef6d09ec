"""DuckDB statement of the prices that later landings revised."""

from marketframe.operators.series_sql import HISTORY_CTE
from marketframe.sources.payloads_sql import CHARTS_CTE

REVISED_PRICES_SQL = f"""WITH {HISTORY_CTE}, {CHARTS_CTE},
landed AS (
    SELECT symbol, ts, price, exported_at AS landed_at, 0 AS rank, 'history' AS source, line_id AS id, 0 AS position FROM typed
    UNION ALL SELECT symbol, ts, price, fetched_at, 1, 'series', 0, 0 FROM price_points
    UNION ALL SELECT symbol, CAST(ts AS TIMESTAMPTZ), price, fetched_at, 2, 'chart', payload_id, position FROM points
),
revised AS (
    SELECT symbol, ts, first(price ORDER BY landed_at, rank, id, position) AS stored_price,
           last(price ORDER BY landed_at, rank, id, position) AS newest_price,
           first(source ORDER BY landed_at, rank, id, position) AS stored_source,
           last(source ORDER BY landed_at, rank, id, position) AS newest_source, count(DISTINCT price) AS prices
    FROM landed
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND lower(CAST(price AS VARCHAR)) <> 'nan'
    GROUP BY symbol, ts
)
SELECT *, CASE WHEN stored_price <> 0 THEN (newest_price - stored_price) / stored_price * 100 END AS change_percent
FROM revised WHERE prices > 1"""
