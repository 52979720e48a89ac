"""Tables that the views read, built where the ready-made ones are missing or uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.operators.current import PLACE_FEED
from geotrends.operators.merge import pick_current
from geotrends.plans.ingest import write_by_date
from geotrends.plans.inputs import current_areas, current_places
from geotrends.plans.quality import name_form
from geotrends.sources.sinks import materialize, remove_path, run_folder


def unify_region_names(places: DataFrame) -> DataFrame:
    """Current place rows with one spelling per country, so that its provinces add up to one total.

    Names that differ only in case or outer white space are one country.  It keeps
    the stored spelling that most rows carry, ties to the smallest.  Where rows of
    one place and date then meet, the latest delivery stays.
    """
    spellings = places.groupBy("region").agg(F.count("*").alias("n")).withColumn("_form", name_form("region"))
    names = spellings.groupBy("_form").agg(F.min(F.struct(-F.col("n"), "region"))["region"].alias("_name"), (F.count("*") > 1).alias("_several"))
    # Joined by the stored name: a list of countries, however many rows they have.
    chosen = spellings.join(names, "_form").select("region", "_name", "_several")
    renamed = places.join(F.broadcast(chosen), "region").withColumn("region", F.col("_name"))
    # Only rows of countries with several spellings can meet.
    alone, meeting = (renamed.where(c).select(*places.columns) for c in (~F.col("_several"), F.col("_several")))
    return alone.unionByName(pick_current(meeting.repartitionByRange("date", "region", "province"), PLACE_FEED))


def unify_region_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the place table with one spelling per country, by date as the clean table is; return it."""
    folder = run_folder(spark, "unified_places", base)
    places = materialize(current_places(spark, base, in_ranges=True), f"{folder}/places")
    unified = write_by_date(unify_region_names(places), f"{folder}/unified", ["region", "province"], in_ranges=True)
    remove_path(spark, f"{folder}/places")
    return unified


def area_weekly_figures(areas: DataFrame) -> DataFrame:
    """Sum and average of each area's last seven days, from daily counts alone.

    The sum covers the rows dated on that day or on the six calendar days before
    it, so a gap is never bridged with older days.  It is null if none of them has a
    count; the average is always a seventh of it.
    """
    week = Window.partitionBy("area_code").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    summed = areas.withColumn("weekly_cases", F.sum("new_cases").over(week))
    return summed.select("date", "area_code", "area_name", "new_cases", "weekly_cases", (F.col("weekly_cases") / 7).alias("weekly_average"))


def build_area_weekly_figures_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the weekly figures built from daily counts, by date; return them."""
    return write_by_date(area_weekly_figures(current_areas(spark, base)), run_folder(spark, "weekly_figures", base), ["area_code"])
