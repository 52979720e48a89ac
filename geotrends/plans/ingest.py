"""Ingest: turn raw feeds into clean, validated tables.

Each job reads a raw feed with a declared schema (columns bind by name),
routes rows it cannot use to a quarantine table, and writes the clean
table.  Writes replace the previous version whole, so a rerun, or a run
resumed after a stop, leaves the same table.  Checks that fail a job run
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.functions.dates import parse_day
from geotrends.functions.geojson import geometry_profile
from geotrends.functions.numbers import nan_to_null
from geotrends.operators.current import AREA_FEED, PLACE_FEED, current_rows, quarantine_rows
from geotrends.operators.joins import KeyViolation, align_series, key_violations
from geotrends.plans.inputs import population_values, usable_populations
from geotrends.sources.sinks import publish_table, run_folder, write_table
from geotrends.sources.tables import RAW_SCHEMAS, read_raw

PLACE_COLUMNS = ["date", "region", "province", "lat", "long", "cases", "deaths",
                 "new_cases", "new_deaths", "reported_at"]
AREA_COLUMNS = ["date", "area_code", "area_name", "new_cases", "weekly_cases",
                "weekly_average", "reported_at"]
CONTINENT_COLUMNS = ["date", "continent", "cases", "deaths", "new_cases", "new_deaths",
                     "total_vaccinations", "daily_vaccinations"]


def write_by_date(df: DataFrame, path: str, key: list[str], in_ranges: bool = False) -> DataFrame:
    """Write ``df`` partitioned by ``date`` and read it back with the same column order.

    Rows are range-partitioned on (date, key) first, so each task writes a
    contiguous slice of dates: the file count stays near the task count
    plus the date count, and a heavy date is split over several tasks.  With
    ``in_ranges`` they come so already.
    """
    cols = df.columns
    schema = df.schema
    write_table(df if in_ranges else df.repartitionByRange("date", *key), path, ["date"])
    return df.sparkSession.read.schema(schema).parquet(path).select(*cols)


# --- place and area reports -------------------------------------------------

def quarantine_place_rows(raw: DataFrame) -> DataFrame:
    """Raw place rows whose date is missing or unreadable, repeats kept."""
    return quarantine_rows(raw, ["region", "province", "reported_at"])


def quarantine_area_rows(raw: DataFrame) -> DataFrame:
    """Raw local area rows whose date is missing or unreadable, repeats kept."""
    return quarantine_rows(raw, ["area_code", "area_name", "reported_at"])


def quarantine_place_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw place rows whose date is missing or unreadable, with the reason."""
    return quarantine_place_rows(read_raw(spark, base, "geo_time_evolution"))


def quarantine_area_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw local area rows whose date is missing or unreadable, with the reason."""
    return quarantine_area_rows(read_raw(spark, base, "local_uk"))


def ingest_place_reports(raw: DataFrame, out: str) -> DataFrame:
    """Write the current place rows (partitioned by date) and the quarantine table.

    ``out`` is a folder; the clean table goes to ``out/current`` and the
    rejected rows to ``out/quarantine``.  Returns the clean table read back.
    """
    write_table(quarantine_place_rows(raw), f"{out}/quarantine")
    current = current_rows(raw, PLACE_FEED, with_versions=True, in_ranges=True)
    return write_by_date(current, f"{out}/current", ["region", "province"], in_ranges=True)


def ingest_area_reports(raw: DataFrame, out: str) -> DataFrame:
    """Write the current local area rows (partitioned by date) and the quarantine table."""
    write_table(quarantine_area_rows(raw), f"{out}/quarantine")
    current = current_rows(raw, AREA_FEED, with_versions=True, in_ranges=True)
    return write_by_date(current, f"{out}/current", ["area_code"], in_ranges=True)


def ingest_place_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean place table (partitioned by date) and its quarantine; return the table."""
    raw = read_raw(spark, base, "geo_time_evolution")
    return ingest_place_reports(raw, run_folder(spark, "place_reports", base))


def ingest_area_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean local area table (partitioned by date) and its quarantine; return the table."""
    raw = read_raw(spark, base, "local_uk")
    return ingest_area_reports(raw, run_folder(spark, "area_reports", base))


# --- populations --------------------------------------------------------------

def population_conflicts(raw_populations: DataFrame) -> DataFrame:
    """Codes whose rows give two or more different usable populations."""
    parsed = population_values(raw_populations)
    return (
        parsed.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("value").alias("min_population"),
            F.max("value").alias("max_population"),
        )
        .where(F.col("min_population") < F.col("max_population"))
    )


def population_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Area codes whose rows give two or more different usable populations."""
    return population_conflicts(read_raw(spark, base, "local_authority_populations"))


def ingest_area_populations(raw_populations: DataFrame, out: str) -> DataFrame:
    """Write one population per code; quarantine unusable rows and conflicting codes."""
    parsed = population_values(raw_populations)
    unusable = parsed.where(F.col("value").isNull()).select(
        "code", "name", "population", F.lit("unusable population").alias("reason")
    )
    conflicting = parsed.join(population_conflicts(raw_populations).select("code"), "code", "left_semi").select(
        "code", "name", "population", F.lit("conflicting population").alias("reason")
    )
    write_table(unusable.unionByName(conflicting), f"{out}/quarantine")
    return publish_table(usable_populations(raw_populations), f"{out}/current")


def ingest_area_populations_job(spark: SparkSession, base: str) -> DataFrame:
    """Write one usable population per area code and quarantine the rest; return the table."""
    raw = read_raw(spark, base, "local_authority_populations")
    return ingest_area_populations(raw, run_folder(spark, "area_populations", base))


# --- shapes -------------------------------------------------------------------

def profile_shapes(raw: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split shapes into valid ones, with kind and size, and quarantined ones."""
    profiled = raw.withColumn("_g", geometry_profile("geometry"))
    valid = profiled.where(F.col("_g").isNotNull()).select(
        *keep,
        F.col("_g.geometry_type").alias("geometry_type"),
        F.col("_g.n_rings").alias("n_rings"),
        F.col("_g.n_points").alias("n_points"),
        "geometry",
    )
    invalid = profiled.where(F.col("_g").isNull()).select(
        *keep, "geometry",
        F.when(F.col("geometry").isNull(), F.lit("missing geometry"))
        .otherwise(F.lit("invalid geometry")).alias("reason"),
    )
    return valid, invalid


def ingest_shapes(raw: DataFrame, keep: list[str], out: str) -> DataFrame:
    valid, invalid = profile_shapes(raw, keep)
    write_table(invalid, f"{out}/quarantine")
    return publish_table(valid, f"{out}/current")


def ingest_area_boundaries_job(spark: SparkSession, base: str) -> DataFrame:
    """Write validated area boundaries with kind and size; quarantine invalid ones."""
    raw = read_raw(spark, base, "la_districts_dec19")
    return ingest_shapes(raw, ["objectid", "lad19cd", "lad19nm"], run_folder(spark, "area_boundaries", base))


def ingest_land_polygons_job(spark: SparkSession, base: str) -> DataFrame:
    """Write validated land shapes with kind and size; quarantine invalid ones."""
    raw = read_raw(spark, base, "land_polygons")
    return ingest_shapes(raw, ["land_id", "featurecla", "scalerank"], run_folder(spark, "land_polygons", base))


# --- world and continent series ----------------------------------------------

def parsed_series(raw: DataFrame) -> DataFrame:
    """A series with its date parsed; unusable dates dropped; exact repeats once."""
    return raw.withColumn("date", parse_day("date")).where(F.col("date").isNotNull()).dropDuplicates()


def continent_sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The two continent series, dates parsed, exact repeats removed."""
    return (
        parsed_series(read_raw(spark, base, "continents_by_day")),
        parsed_series(read_raw(spark, base, "vaccinations_by_continent_by_day")),
    )


def aligned_continents(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per (date, continent) on either side; fails on a repeated key."""
    return align_series(cases, vaccinations, ["date", "continent"]).select(*CONTINENT_COLUMNS)


def ingest_continent_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate and align the continent series, then write the aligned table."""
    cases, vaccinations = continent_sides(spark, base)
    aligned = aligned_continents(cases, vaccinations)
    return publish_table(aligned, run_folder(spark, "continent_series", base))


def continent_key_violations(cases_raw: DataFrame, vaccinations_raw: DataFrame) -> DataFrame:
    """(date, continent) keys with two or more rows on one side, exact repeats included."""
    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("date", parse_day("date")).where(F.col("date").isNotNull())

    return key_violations(dated(cases_raw), dated(vaccinations_raw), ["date", "continent"])


def continent_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Continent series keys repeated on either side, with their row counts."""
    return continent_key_violations(
        read_raw(spark, base, "continents_by_day"),
        read_raw(spark, base, "vaccinations_by_continent_by_day"),
    )


def world_table(raw: DataFrame) -> DataFrame:
    """The world series: parsed dates, NaN percentages as null; one row per source row."""
    cols = [c.name for c in RAW_SCHEMAS["global_by_day"].fields]
    return raw.select(
        parse_day("date").alias("date"),
        *[F.col(c) for c in cols if c != "date" and not c.startswith("people_")],
        *[nan_to_null(c).alias(c) for c in cols if c.startswith("people_")],
    ).where(F.col("date").isNotNull())


def check_unique_dates(world: DataFrame) -> None:
    """Fail if the world series repeats a date."""
    repeated = world.groupBy("date").count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise KeyViolation(f"repeated dates in the world series: {[r['date'] for r in repeated]}")


def ingest_global_series(raw: DataFrame, out: str) -> DataFrame:
    """Write the world table; fail, writing nothing, if a date repeats."""
    world = world_table(raw)
    check_unique_dates(world)
    return publish_table(world, out)


def ingest_global_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the world series with parsed dates; fail on a repeated date."""
    raw = read_raw(spark, base, "global_by_day")
    return ingest_global_series(raw, run_folder(spark, "global_series", base))
