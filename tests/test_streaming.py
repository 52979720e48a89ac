"""Streaming jobs end equal to the batch result, whatever the batches, order or restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare
from geotrends.plans.common_sql import CURRENT_AREAS_CTE, CURRENT_PLACES_CTE, with_ctes
from geotrends.plans.ingest_sql import QUARANTINE_PLACE_ROWS_SQL
from geotrends.plans.summary_sql import HEADLINE_SUMMARY_SQL, INGEST_CONTINENT_SERIES_SQL
from geotrends.plans.time_view_sql import (
    LOCATION_FRAMES_ALL_VIEWS_SQL,
    REGION_DAILY_TOTALS_SQL,
    REGION_LEADERBOARD_SQL,
)
from geotrends.streaming import series
from geotrends.sources.tables import read_raw

PLACES_SQL = with_ctes(CURRENT_PLACES_CTE) + (
    "SELECT date, region, province, lat, long, cases, deaths, new_cases, new_deaths, reported_at "
    "FROM current_places")
AREAS_SQL = with_ctes(CURRENT_AREAS_CTE) + (
    "SELECT date, area_code, area_name, new_cases, weekly_cases, weekly_average, reported_at FROM current_areas")


def delivery_parts(spark, base, name, n_parts):
    """A feed cut into ``n_parts`` delivery batches by delivery time, oldest first."""
    raw = read_raw(spark, base, name)
    ranked = raw.withColumn("_b", F.ntile(n_parts).over(Window.orderBy("reported_at", "date")))
    return [ranked.where(F.col("_b") == b).drop("_b") for b in range(1, n_parts + 1)]


def deliver(part, folder, k):
    """Write one delivery batch as file folder ``part-k``; the stream picks files up by name order."""
    part.coalesce(1).write.parquet(os.path.join(folder, f"part-{k}"))


def feed_folder(folder):
    # Every delivery file of all parts, as one stream source.
    return folder + "/*"


def test_headline_stream_with_late_rows(spark, small, scratch):
    src = scratch + "/feed"
    raw = read_raw(spark, small, "global_by_day")
    # Newest dates arrive first, older ones late.
    raw.where(F.col("date") >= "2021-01-01").coalesce(1).write.parquet(src + "/part-0")
    raw.where(F.col("date") < "2021-01-01").coalesce(1).write.parquet(src + "/part-1")
    out = scratch + "/out"
    series.stream_headline(spark, feed_folder(src), out, max_files_per_trigger=1)
    assert compare(spark.read.parquet(out + "/headline"), small, HEADLINE_SUMMARY_SQL) == []


def test_continent_stream_matches_batch_and_fails_on_conflicts(spark, small, odd, scratch):
    out = scratch + "/out"
    series.stream_continent_aligned(spark, small + "/continents_by_day.parquet",
                                    small + "/vaccinations_by_continent_by_day.parquet", out)
    aligned = spark.read.parquet(out + "/aligned").select(*series.CONTINENT_COLUMNS)
    assert compare(aligned, small, INGEST_CONTINENT_SERIES_SQL) == []
    with pytest.raises(Exception, match="continent key repeated"):
        series.stream_continent_aligned(spark, odd + "/continents_by_day.parquet",
                                        odd + "/vaccinations_by_continent_by_day.parquet", scratch + "/bad")
