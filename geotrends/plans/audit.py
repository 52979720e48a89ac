"""All checks of the source feeds in one run, with their findings kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.operators.current import PLACE_FEED
from geotrends.plans import history, ingest, quality
from geotrends.plans.inputs import current_areas, current_places
from geotrends.sources.releases import Release
from geotrends.sources.sinks import job_root
from geotrends.sources.tables import read_raw


def invalid_shapes(feed: str) -> Callable[[SparkSession, str], DataFrame]:
    """A check for shapes that have no valid geometry."""
    return lambda spark, base: ingest.profile_shapes(read_raw(spark, base, feed), [c for c in read_raw(spark, base, feed).columns if c != "geometry"])[1]


def conflicting_keys(feed: str) -> Callable[[SparkSession, str], DataFrame]:
    """A check for dates of a continent that come with different figures; exact repeats don't conflict."""
    return lambda spark, base: (ingest.parsed_series(read_raw(spark, base, feed)).groupBy("date", "continent")
                                .agg(F.count("*").alias("n_versions")).where("n_versions > 1"))


def repeated_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dates that more than one row of the world series has."""
    return ingest.world_table(read_raw(spark, base, "global_by_day")).groupBy("date").agg(F.count("*").alias("n_rows")).where("n_rows > 1")


# What stops a refresh when it finds anything.
BLOCKING = ("repeated_date", "conflicting_key")
CHECKS: list[tuple[str, str, Callable[..., DataFrame]]] = [
    ("geo_time_evolution", "quarantine_place_rows", ingest.quarantine_place_rows_job),
    ("geo_time_evolution", "place_running_total_check", quality.place_running_total_check_job),
    ("geo_time_evolution", "place_report_gaps", history.place_report_gaps_job),
    ("geo_time_evolution", "region_spelling_variants", quality.region_spelling_variants_job),
    ("local_uk", "quarantine_area_rows", ingest.quarantine_area_rows_job),
    ("local_uk", "area_weekly_check", quality.area_weekly_check_job),
    ("local_uk", "area_reporting_lag", quality.area_reporting_lag_job),
    ("local_uk", "area_name_collisions", quality.area_name_collisions_job),
    ("local_uk", "unmatched_areas", quality.unmatched_areas_job),
    ("local_authority_populations", "population_conflicts", ingest.population_conflicts_job),
    ("la_districts_dec19", "invalid_geometry", invalid_shapes("la_districts_dec19")),
    ("land_polygons", "invalid_geometry", invalid_shapes("land_polygons")),
    ("global_by_day", "repeated_date", repeated_dates),
    ("continents_by_day", "conflicting_key", conflicting_keys("continents_by_day")),
    ("vaccinations_by_continent_by_day", "conflicting_key", conflicting_keys("vaccinations_by_continent_by_day")),
]
# The checks that compare the current rows of a place or an area.
OF_PLACES = ("place_running_total_check", "place_report_gaps")
OF_AREAS = ("area_weekly_check", "area_reporting_lag")


def audit_sources(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Run every check on the feeds under ``base``: ``(source, check_name, n_found, blocks_refresh)``.

    The rows that each check finds are published together under ``out`` as
    ``<source>.<check_name>``; read them with :func:`geotrends.sources.read_output`.
    Findings that would stop a refresh don't stop the audit.
    """
    with Release(spark, out) as release:
        # Several checks compare current rows: pick them once into work tables.
        places = release.work_table(current_places(spark, base, columns=[*PLACE_FEED.figures]).drop("reported_at"), "places")
        areas = release.work_table(current_areas(spark, base).drop("reported_at"), "areas")
        picked = dict.fromkeys(OF_PLACES, {"places": places}) | dict.fromkeys(OF_AREAS, {"areas": areas})
        for source, check, find in CHECKS:
            release.add_table(f"{source}.{check}", find(spark, base, **picked.get(check, {})))
        found = release.publish()
    name = F.split("output", "[.]")
    return found.select(name[0].alias("source"), name[1].alias("check_name"), F.col("n_rows").alias("n_found"),
                        (name[1].isin(*BLOCKING) & (F.col("n_rows") > 0)).alias("blocks_refresh"))


def audit_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """Check all source feeds before a refresh, and keep what is found."""
    return audit_sources(spark, base, job_root(spark, "audit", base))
