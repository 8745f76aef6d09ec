"""DuckDB statements of the sentiment table and of how it is attached to price rows."""

from marketframe.operators.series_sql import SERIES_CTE
from marketframe.sources.payloads_sql import PARSED_SENTIMENT_CTE

APPEND_SENTIMENT_SQL = f"WITH {PARSED_SENTIMENT_CTE} SELECT date, value, classification FROM sentiment"

SENTIMENT_STREAM_SQL = APPEND_SENTIMENT_SQL

AVERAGES_CTE = """
ranked_sentiment AS (SELECT value, row_number() OVER (ORDER BY date DESC) AS rk FROM sentiment),
averages AS (
    SELECT avg(value) FILTER (WHERE rk <= 7)::DOUBLE AS fear_greed_7d,
           avg(value) FILTER (WHERE rk <= 14)::DOUBLE AS fear_greed_14d,
           avg(value) FILTER (WHERE rk <= 30)::DOUBLE AS fear_greed_30d
    FROM ranked_sentiment
)"""

SENTIMENT_AVERAGE_SQL = f"WITH {PARSED_SENTIMENT_CTE}, {AVERAGES_CTE} SELECT * FROM averages"

LATEST_SENTIMENT_SQL = f"""WITH {PARSED_SENTIMENT_CTE}
SELECT date, value, classification FROM sentiment ORDER BY date DESC LIMIT 1"""

ATTACH_SENTIMENT_SQL = f"""WITH {SERIES_CTE}, {PARSED_SENTIMENT_CTE},
latest AS (SELECT value, classification FROM sentiment ORDER BY date DESC LIMIT 1)
SELECT symbol, ts, price, latest.value AS fear_greed_value, latest.classification AS fear_greed_class
FROM series LEFT JOIN latest ON true"""

ATTACH_SENTIMENT_AVERAGES_SQL = f"""WITH {SERIES_CTE}, {PARSED_SENTIMENT_CTE}, {AVERAGES_CTE}
SELECT symbol, ts, fear_greed_7d, fear_greed_14d, fear_greed_30d FROM series CROSS JOIN averages"""

ATTACH_SENTIMENT_ASOF_SQL = f"""WITH {SERIES_CTE}, {PARSED_SENTIMENT_CTE},
trailing_avg AS (
    SELECT date, avg(value) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS fear_greed_7d,
           avg(value) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS fear_greed_14d,
           avg(value) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS fear_greed_30d
    FROM sentiment
),
dated AS (SELECT symbol, ts, CAST(timezone('UTC', ts) AS DATE) AS d FROM series)
SELECT symbol, ts, fear_greed_7d, fear_greed_14d, fear_greed_30d
FROM dated ASOF LEFT JOIN trailing_avg ON dated.d >= trailing_avg.date"""

SENTIMENT_BANDS_SQL = f"""WITH {PARSED_SENTIMENT_CTE}
SELECT date, value, classification,
       CASE WHEN value < 25 THEN 'red' WHEN value < 50 THEN 'darkorange' WHEN value < 75 THEN 'gold'
            ELSE 'green' END AS band_color,
       CASE classification WHEN 'Extreme Fear' THEN 'red' WHEN 'Fear' THEN 'orange' WHEN 'Greed' THEN 'yellow'
            WHEN 'Extreme Greed' THEN 'green' ELSE 'gray' END AS label_color
FROM sentiment"""
