"""Clean inputs shared by the jobs, read from a base folder of raw feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.functions.dates import day_spellings, parse_day
from geotrends.functions.numbers import nan_to_null, parse_grouped_number
from geotrends.operators.current import AREA_FEED, PLACE_FEED, current_rows
from geotrends.sources.tables import read_raw


def current_places(spark: SparkSession, base: str, with_versions: bool = False,
                   columns: list[str] | None = None, date: _dt.date | str | None = None, in_ranges: bool = False) -> DataFrame:
    """Current place rows: one per (date, region, province), latest revision.

    ``columns`` limits the other columns read and returned, and ``in_ranges`` deals
    rows out as tables are written (see :func:`~geotrends.operators.current.current_rows`).  ``date`` limits the
    rows to one date by its possible texts, a filter that reaches the scan.
    """
    raw = read_raw(spark, base, "geo_time_evolution")
    if date is not None:
        raw = raw.where(F.col("date").isin(day_spellings(date)))
    return current_rows(raw, PLACE_FEED, with_versions, columns, in_ranges)


def current_areas(spark: SparkSession, base: str, with_versions: bool = False) -> DataFrame:
    """Current local area rows: one per (date, area_code), latest revision."""
    return current_rows(read_raw(spark, base, "local_uk"), AREA_FEED, with_versions)


def population_values(raw_populations: DataFrame) -> DataFrame:
    """Raw population rows with ``value``, the parsed number, null if unusable."""
    return raw_populations.withColumn("value", parse_grouped_number("population"))


def usable_populations(raw_populations: DataFrame) -> DataFrame:
    """One row per code with exactly one distinct usable population value.

    Columns ``code``, ``name`` (smallest name among the code's rows) and
    ``population``.  A code whose rows give two different usable values,
    or none, is left out.  One small aggregation; repeats do not conflict.
    """
    parsed = population_values(raw_populations)
    return (
        parsed.groupBy("code")
        .agg(
            F.min("name").alias("name"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi")))
        .select("code", "name", F.col("lo").alias("population"))
    )


def populations(spark: SparkSession, base: str) -> DataFrame:
    """Usable population per area code (see :func:`usable_populations`)."""
    return usable_populations(read_raw(spark, base, "local_authority_populations"))


def world_series(spark: SparkSession, base: str) -> DataFrame:
    """The world series with parsed dates and NaN percentages as null.

    Rows whose date is unusable are dropped.  The date is unique in the feed.
    """
    raw = read_raw(spark, base, "global_by_day")
    return raw.select(
        parse_day("date").alias("date"),
        *[F.col(c) for c in raw.columns if c not in ("date",) and not c.startswith("people_")],
        nan_to_null("people_vaccinated_per_hundred").alias("people_vaccinated_per_hundred"),
        nan_to_null("people_fully_vaccinated_per_hundred").alias("people_fully_vaccinated_per_hundred"),
    ).where(F.col("date").isNotNull())


def dated(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw feed with its date parsed and unusable dates dropped."""
    raw = read_raw(spark, base, name)
    return raw.withColumn("date", parse_day("date")).where(F.col("date").isNotNull())
