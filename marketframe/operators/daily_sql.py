"""DuckDB statements of the daily bars and of returns by sentiment."""

from marketframe.operators.series_sql import SERIES_CTE
from marketframe.sources.payloads_sql import PARSED_SENTIMENT_CTE

BARS_CTE = f"""{SERIES_CTE},
bars AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS date, first(price ORDER BY ts) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts) AS close, last(volume ORDER BY ts) AS volume, count(*) AS points
    FROM series GROUP BY ALL
)"""

DAILY_BARS_SQL = f"""WITH {BARS_CTE}
SELECT b.*, CASE WHEN p.close <> 0 THEN (b.close - p.close) / p.close * 100 END AS change_percent
FROM bars b LEFT JOIN bars p ON p.symbol = b.symbol AND p.date = b.date - 1"""

RETURNS_BY_SENTIMENT_SQL = f"""WITH {BARS_CTE}, {PARSED_SENTIMENT_CTE},
moved AS (
    SELECT b.symbol, s.classification, (l.close - b.close) / b.close * 100 AS moved
    FROM bars b JOIN bars l ON l.symbol = b.symbol AND l.date = b.date + 7 JOIN sentiment s ON s.date = b.date
    WHERE b.close <> 0
)
SELECT symbol, classification, count(*) AS dates, avg(moved) AS mean_return,
       avg(CASE WHEN moved > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_up,
       (SELECT avg(a.moved) FROM moved a WHERE a.symbol = m.symbol) AS mean_any
FROM moved m GROUP BY symbol, classification"""
