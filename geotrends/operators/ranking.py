"""Per-date totals, rankings and top-k leaderboards.

Grouping is a hash aggregation with a partial step in every task, so a
country holding a large share of rows is pre-summed before the shuffle.
Rank windows run over the already aggregated (date, region) rows, so each
window partition holds one row per region of one date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("cases", "deaths")
MODES = ("total", "new")


def metric_column(measure: str, mode: str) -> str:
    """Column for a measure (cases, deaths) and mode (total, new)."""
    if measure not in MEASURES or mode not in MODES:
        raise ValueError(f"unknown view {measure!r}/{mode!r}")
    return measure if mode == "total" else f"new_{measure}"


def select_metric(df: DataFrame, measure: str, mode: str, keep: list[str] | None = None) -> DataFrame:
    """The chosen metric as ``value``, next to the ``keep`` columns."""
    keep = [c for c in (keep if keep is not None else df.columns) if c not in ("value",)]
    return df.select(*keep, F.col(metric_column(measure, mode)).alias("value"))


def zero_if_empty_sum(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def sum_by_region(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Sum ``value`` per key, dropping rows with a null key; all-null sums give 0."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(zero_if_empty_sum(value).alias(value))


def rank_regions(df: DataFrame, by: list[str], value: str = "value", name: str = "region") -> DataFrame:
    """0-based ``rank`` within ``by``: value descending, ties by name ascending."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(name).asc())
    return df.withColumn("rank", (F.row_number().over(w) - 1).cast("bigint"))


def sort_by_value(df: DataFrame, value: str = "value", name: str = "region") -> DataFrame:
    """Largest value first, ties by name."""
    return df.orderBy(F.col(value).desc(), F.col(name).asc())


def top_regions(df: DataFrame, by: list[str], value: str = "value", k: int = 11,
                name: str = "region") -> DataFrame:
    """The ``k`` leaders within ``by`` with their 0-based ``rank``.

    The filter is on ``row_number()`` itself, so Spark applies its group
    limit before the window and each task keeps only ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(name).asc())
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn("rank", (F.col("_rn") - 1).cast("bigint"))
        .drop("_rn")
    )


def value_extent(df: DataFrame, value: str) -> DataFrame:
    """One row: the least and greatest ``value`` (``lo``, ``hi``)."""
    return df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))


def padded_max(df: DataFrame, by: list[str], value: str = "value", factor: float = 1.2,
               name: str = "axis_max") -> DataFrame:
    """Greatest ``value`` within ``by``, times ``factor``, as a double."""
    return df.groupBy(*by).agg((F.max(value).cast("double") * F.lit(factor)).alias(name))


def with_padded_max(df: DataFrame, by: list[str], value: str = "value", factor: float = 1.2,
                    name: str = "axis_max") -> DataFrame:
    """Add :func:`padded_max` as a column, computed over the same partitions as the rank."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, F.max(value).over(w).cast("double") * F.lit(factor))
