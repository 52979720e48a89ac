"""Number parsing, rates, sizes, classes and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_grouped_number(c: Column | str) -> Column:
    """Read comma-grouped digits such as ``1,234,567`` as a BIGINT.

    Commas and outer white space are removed first.  Anything that is not
    then all digits (``n/a``, ``12.5``, empty) gives null.
    """
    cleaned = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("bigint"))


def usable_count(c: Column | str) -> Column:
    """Alias of :func:`parse_grouped_number` for population text."""
    return parse_grouped_number(c)


def rate_per(count: Column | str, population: Column | str, per: int = 100000) -> Column:
    """``per * count / population`` in floating point.

    The multiplication comes first, as doubles, so small counts keep their
    precision and large ones cannot overflow.  A zero population gives null.
    """
    return F.try_divide(F.lit(float(per)) * _col(count).cast("double"), _col(population).cast("double"))


def fill_and_truncate(c: Column | str) -> Column:
    """Missing becomes 0, then the value is truncated toward zero."""
    c = _col(c)
    return F.coalesce(F.when(~F.isnan(c.cast("double")), c.cast("double")), F.lit(0.0)).cast("bigint")


def truncated_rate(count: Column | str, population: Column | str, per: int = 100000) -> Column:
    """Whole rate per ``per`` people: 0 when either input is null or population is 0."""
    pop = _col(population)
    return F.when(pop == 0, F.lit(0).cast("bigint")).otherwise(
        fill_and_truncate(rate_per(count, pop, per))
    )


def log_size(c: Column | str, base: float = 1.1, scale: float = 0.5) -> Column:
    """Marker size ``scale * log_base(value)`` for positive values, else 0.

    Values between 0 and 1 give a negative size; null, zero and negative
    values give 0.
    """
    c = _col(c).cast("double")
    return F.when(c > 0, F.lit(scale) * F.log(float(base), c)).otherwise(F.lit(0.0))


def linear_class(c: Column | str, lo: Column | str, hi: Column | str, n: int = 7) -> Column:
    """One of ``n`` equal-width classes 0..n-1 over ``[lo, hi]``.

    The maximum falls in the top class, and a zero-width range puts every
    value in the top class.
    """
    c, lo, hi = _col(c).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    raw = F.floor(F.lit(float(n)) * (c - lo) / (hi - lo))
    return (
        F.when(hi == lo, F.lit(n - 1))
        .otherwise(F.least(raw, F.lit(float(n - 1))).cast("int"))
        .cast("int")
    )


def format_count(c: Column | str) -> Column:
    """Truncate toward zero and add comma thousands separators.

    ``1234567.9`` gives ``1,234,567`` and ``-5`` gives ``-5``.  The cast to a
    whole number comes first because ``format_number`` rounds.
    """
    c = _col(c)
    whole = F.when(~F.isnan(c.cast("double")), c).cast("decimal(38,6)").cast("bigint")
    return F.format_number(whole, 0)


def metric_label(c: Column | str) -> Column:
    """Turn a metric name such as ``new_cases`` into ``New Cases``."""
    return F.initcap(F.replace(_col(c), F.lit("_"), F.lit(" ")))
