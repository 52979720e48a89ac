"""Scalar column functions: parsing, arithmetic and formatting.

Each function takes and returns a :class:`pyspark.sql.Column`, so it stays
inside Spark's generated code and never calls back into Python.
"""

from geotrends.functions.dates import (
    day_spellings,
    format_date,
    parse_day,
    shift_days,
    to_day,
)
from geotrends.functions.numbers import (
    fill_and_truncate,
    format_count,
    linear_class,
    log_size,
    metric_label,
    nan_to_null,
    parse_grouped_number,
    rate_per,
    truncated_rate,
    usable_count,
)

__all__ = [
    "fill_and_truncate",
    "format_count",
    "format_date",
    "linear_class",
    "log_size",
    "metric_label",
    "nan_to_null",
    "day_spellings",
    "parse_day",
    "parse_grouped_number",
    "rate_per",
    "shift_days",
    "to_day",
    "truncated_rate",
    "usable_count",
]
