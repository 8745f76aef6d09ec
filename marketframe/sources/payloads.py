"""Parse landed API responses into rows, one pass over each body inside the JVM.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, which is NULL for text
that is not JSON (HTML error pages, truncated bodies); typed fields are then taken with
``try_variant_get``, which yields NULL instead of failing on a missing or mistyped field.
Nothing here collects rows to the driver or calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer as text.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Variant type names that hold JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _variant(body: str | Column = "body") -> Column:
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def _object(v: Column) -> Column:
    """The top-level JSON object as map<string, variant>; NULL when the body is not a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _chart_arrays(df: DataFrame) -> DataFrame:
    v = _variant()
    obj = _object(v)
    pairs = "array<array<double>>"
    prices = F.try_variant_get(F.element_at(obj, F.lit("prices")), "$", pairs)
    volumes = F.try_variant_get(F.element_at(obj, F.lit("total_volumes")), "$", pairs)
    return (df.withColumn("_obj", obj)
            .withColumn("_prices", F.coalesce(prices, F.array().cast(pairs)))
            .withColumn("_volumes", F.coalesce(volumes, F.array().cast(pairs))))


def _chart_reason() -> Column:
    """Why a chart payload yields no rows, NULL when it yields some; the first reason that applies."""
    n_prices, n_volumes = F.size("_prices"), F.size("_volumes")
    return (F.when(F.col("status") != 200, F.lit("status"))
            .when(F.col("_obj").isNull(), F.lit("invalid_json"))
            .when(n_prices != n_volumes, F.lit("length_mismatch"))
            .when(n_prices == 0, F.lit("empty")))


def parse_market_chart(payloads: DataFrame) -> DataFrame:
    """One row per chart point: volume is paired with price by position, its own timestamp ignored.

    Payloads with a non-200 status, a body that is not a JSON object, or price and volume
    arrays of different lengths (a missing array counts as empty) yield no rows.
    """
    parsed = _chart_arrays(payloads).where(_chart_reason().isNull())
    point = parsed.select("payload_id", "symbol", "fetched_at", "_volumes",
                          F.posexplode("_prices").alias("_pos", "_pair"))
    return point.select(
        "payload_id", "symbol",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.timestamp_millis(F.get("_pair", 0).cast("long")).alias("ts"),
        F.get("_pair", 1).alias("price"),
        F.get(F.get("_volumes", F.col("_pos")), 1).alias("volume"),
        "fetched_at",
    )


def quarantine_chart_payloads(payloads: DataFrame) -> DataFrame:
    """Chart payloads that yield no rows, with the reason: status, invalid_json, length_mismatch or empty."""
    parsed = _chart_arrays(payloads).withColumn("reason", _chart_reason())
    return parsed.where(F.col("reason").isNotNull()).select("payload_id", "symbol", "fetched_at", "status", "reason")


def _quote_columns(price: Column) -> list:
    return ["quote_id", "symbol", "run_ts", "fetched_at", price.alias("price")]


def parse_spot_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregator price body[symbol]['usd'] as a double; NULL unless status 200 and a JSON number is there."""
    entry = F.element_at(_object(_variant()), F.col("symbol"))
    usd = F.try_variant_get(entry, "$.usd", "variant")
    is_number = F.coalesce(F.schema_of_variant(usd).rlike(_NUMERIC_VARIANT), F.lit(False))
    price = F.when((F.col("status") == 200) & is_number, F.try_variant_get(usd, "$", "double"))
    return quotes.where(F.col("venue") == "aggregator").select(*_quote_columns(price))


def parse_ticker_quotes(quotes: DataFrame) -> DataFrame:
    """Exchange price: the body's price text read as a decimal number; NULL for empty, 'N/A' or any non-decimal text."""
    text = F.try_variant_get(_variant(), "$.price", "string")
    price = F.when((F.col("status") == 200) & text.rlike(DECIMAL_TEXT), F.trim(text).cast("double"))
    return quotes.where(F.col("venue") == "exchange").select(*_quote_columns(price))


# The fields of a sentiment response that are read; other fields are skipped by the parser.
SENTIMENT_BODY = "data array<struct<value: string, value_classification: string>>"


def parse_sentiment(payloads: DataFrame) -> DataFrame:
    """Value and label of data[0], dated by the UTC day of the fetch; both NULL unless both are valid.

    A typed ``from_json`` reads only the two fields; a body that is not JSON gives a NULL struct.
    Status is not consulted: an error body simply has no valid reading.
    """
    first = F.get(F.from_json(F.col("body"), SENTIMENT_BODY).getField("data"), 0)
    value_text, label = first.getField("value"), first.getField("value_classification")
    valid = value_text.rlike(INTEGER_TEXT) & label.isNotNull()
    value = F.when(valid, F.trim(value_text).try_cast("int"))
    return payloads.select(
        "fetch_id", "fetched_at", utc_date("fetched_at").alias("date"),
        value.alias("value"), F.when(value.isNotNull(), label).alias("classification"),
    )
