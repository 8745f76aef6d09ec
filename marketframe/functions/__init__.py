"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from marketframe.functions.columns import decision, nan_to_null, round_half_even, safe_ratio, utc_date

__all__ = ["decision", "nan_to_null", "round_half_even", "safe_ratio", "utc_date"]
