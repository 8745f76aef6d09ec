"""Declared schemas of the landed tables and of the stored tables, plus the model feature lists."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS, _I, _L = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed inputs, as the collector writes them.
LANDED = {
    "assets": _schema(("symbol", _S), ("ticker", _S), ("code", _S), ("name", _S),
                      ("listed_on", T.DateType()), ("delisted_on", T.DateType())),
    "price_points": _schema(("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _D), ("fetched_at", _TS)),
    "chart_payloads": _schema(("payload_id", _L), ("symbol", _S), ("fetched_at", _TS), ("status", _I), ("body", _S)),
    "quote_payloads": _schema(("quote_id", _L), ("symbol", _S), ("venue", _S), ("run_ts", _TS),
                              ("fetched_at", _TS), ("status", _I), ("body", _S)),
    "sentiment_payloads": _schema(("fetch_id", _L), ("fetched_at", _TS), ("status", _I), ("body", _S)),
    "forecast_log": _schema(("symbol", _S), ("ts", _TS), ("predicted_price", _D), ("last_price", _D),
                            ("model_mae", _D), ("model_version", _S)),
    "job_runs": _schema(("job", _S), ("ts", _TS), ("status", _I), ("duration_s", _D)),
    "host_metrics": _schema(("metric", _S), ("instance", _S), ("id", _S), ("mountpoint", _S),
                            ("ts", _TS), ("value", _D)),
    "history_lines": _schema(("line_id", _L), ("file", _S), ("exported_at", _TS), ("line_no", _I), ("line", _S)),
    "payload_arrivals": _schema(("arrival_id", _L), ("file", _S), ("arrived_at", _TS), ("symbol", _S), ("fetched_at", _TS),
                                ("status", _I), ("body", _S)),
    "landed_files": _schema(("path", _S), ("folder", _S), ("kind", _S), ("symbol", _S),
                            ("modified_at", _TS), ("size_bytes", _L)),
}

# The fourteen indicator columns stored with every price row (first write wins).
INDICATOR_COLUMNS = [
    "rsi", "macd", "macd_signal", "macd_histogram", "sma", "upper_band", "lower_band", "adx", "stoch_rsi",
    "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78",
]

# The ten feature columns refreshed by the feature job (last write wins).
FEATURE_COLUMNS = [
    "volume_avg_7d", "volume_avg_14d", "volume_avg_30d", "sma_7", "sma_14", "sma_30",
    "fear_greed_7d", "fear_greed_14d", "fear_greed_30d", "change_percent",
]

# Column order of the stored 28-column price table.
PRICE_TABLE_COLUMNS = [
    "symbol", "ts", "price", "volume", "rsi", "macd", "macd_signal", "macd_histogram", "sma", "upper_band",
    "lower_band", "adx", "stoch_rsi", "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78",
    "volume_avg_7d", "volume_avg_14d", "volume_avg_30d", "sma_7", "sma_14", "sma_30",
    "fear_greed_7d", "fear_greed_14d", "fear_greed_30d", "change_percent",
]

SERIES_TABLE = _schema(("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _D))

TICKS = _schema(("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _D), ("fetched_at", _TS))

PRICE_TABLE = _schema(("symbol", _S), ("ts", _TS), *[(c, _D) for c in PRICE_TABLE_COLUMNS[2:]])

# Model features in pruning order: twenty required, then six optional.
REQUIRED_FEATURES = [
    "price", "rsi", "macd", "macd_signal", "macd_histogram", "sma", "upper_band", "lower_band", "adx",
    "stoch_rsi", "volume", "fibo_23", "fibo_38", "fibo_50", "fibo_61", "fibo_78", "volume_avg_7d",
    "change_percent", "sma_7", "fear_greed_7d",
]
OPTIONAL_FEATURES = ["volume_avg_14d", "volume_avg_30d", "sma_14", "sma_30", "fear_greed_14d", "fear_greed_30d"]
MODEL_FEATURES = REQUIRED_FEATURES + OPTIONAL_FEATURES

SENTIMENT_TABLE = _schema(("date", T.DateType()), ("value", _I), ("classification", _S))

FORECAST_LOG = LANDED["forecast_log"]
