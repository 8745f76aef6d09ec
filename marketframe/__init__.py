"""marketframe: market time-series analytics as Spark DataFrame jobs.

Raw price, quote and sentiment landings become deduplicated tables; technical
indicators, rolling features, per-asset regression forecasts and operational
reports are computed for any number of assets in one distributed job.
"""

__version__ = "0.1.0"
