"""How the place feed developed: gaps in it, totals as once known, and the world series it adds up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrends.operators.current import PLACE_FEED
from geotrends.plans.inputs import current_places, dated, world_series
from geotrends.sources.sinks import run_folder, write_table

WORLD_COLUMNS = ["date", "cases", "deaths", "new_cases", "new_deaths"]


def place_report_gaps(places: DataFrame, last_date: Column) -> DataFrame:
    """Unbroken runs of days without a report, per place, up to ``last_date``.

    Each report is compared with the place's next one, so the days between
    them are never written out.  ``last_cases`` is the figure reported just
    before the run.
    """
    by_date = Window.partitionBy("region", "province").orderBy("date")
    following = F.coalesce(F.lead("date").over(by_date), F.date_add(last_date, 1))
    runs = places.select(
        "region", "province", F.date_add("date", 1).alias("first_missing"),
        F.date_sub(following, 1).alias("last_missing"), F.col("cases").alias("last_cases"),
    )
    return runs.where("first_missing <= last_missing").select(
        "region", "province", "first_missing", "last_missing",
        (F.datediff("last_missing", "first_missing") + 1).alias("n_days"), "last_cases",
    )


def place_report_gaps_job(spark: SparkSession, base: str, places: DataFrame | None = None) -> DataFrame:
    """Runs of days on which a place has no report and so is missing from the map.

    ``places`` are the current rows, if they are picked already.
    """
    last_date = dated(spark, base, "geo_time_evolution").agg(F.max("date")).scalar()
    return place_report_gaps(current_places(spark, base, columns=["cases"]) if places is None else places, last_date)


def region_totals_as_known(reports: DataFrame) -> DataFrame:
    """Country totals per date as they stood after every day with a delivery.

    ``reports`` are all dated rows, revisions included.  A delivery day's greatest
    row per place replaces the place's earlier one, so it changes the country's
    total by the difference between the two.  Differences are summed per
    country before they are added up over the delivery days.
    """
    figures = list(PLACE_FEED.figures)
    place = ["date", "region", "province"]
    versions = (
        reports.withColumn("known_on", F.to_date("reported_at"))
        .groupBy(*place, "known_on")
        .agg(F.max(F.struct("reported_at", *figures)).alias("now"))
    )
    by_delivery = Window.partitionBy(*place).orderBy("known_on")
    changed = versions.withColumn("before", F.lag("now").over(by_delivery))
    none = F.lit(0).cast("long")
    steps = changed.groupBy("date", "region", "known_on").agg(
        *[F.sum(F.coalesce(F.col(f"now.{c}"), none) - F.coalesce(F.col(f"before.{c}"), none)).alias(c) for c in figures],
        F.count_if(F.col("before").isNull()).alias("n_places"),
    )
    so_far = Window.partitionBy("date", "region").orderBy("known_on")
    return steps.select("date", "region", "known_on", *[F.sum(c).over(so_far).alias(c) for c in [*figures, "n_places"]])


def region_totals_as_known_job(spark: SparkSession, base: str) -> DataFrame:
    """Country totals per date after every delivery day, to judge how far fresh figures still move."""
    return region_totals_as_known(dated(spark, base, "geo_time_evolution"))


def build_world_series(places: DataFrame) -> DataFrame:
    """Daily world totals and changes; a place that skips a day or stops keeps its last total.

    Each report changes the world total by its difference from the place's
    previous total.  The windows without a partition key run over one row per
    calendar day.
    """
    earlier = (Window.partitionBy("region", "province").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))

    def change(total: str) -> Column:
        previous = F.coalesce(F.last(total, ignorenulls=True).over(earlier), F.lit(0))
        return F.coalesce(F.col(total) - previous, F.lit(0).cast("long"))

    changes = places.select("date", change("cases").alias("new_cases"), change("deaths").alias("new_deaths"))
    reported = changes.groupBy("date").agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    by_date = Window.orderBy("date")
    next_date = F.coalesce(F.lead("date").over(by_date), F.date_add("date", 1))
    daily = (
        reported.withColumn("until", F.date_sub(next_date, 1))
        .select(F.posexplode(F.sequence("date", "until")).alias("skipped", "date"), "new_cases", "new_deaths")
        .select("date", *[F.when(F.col("skipped") == 0, F.col(c)).otherwise(0).alias(c) for c in ("new_cases", "new_deaths")])
    )
    return daily.select(
        "date", F.sum("new_cases").over(by_date).alias("cases"), F.sum("new_deaths").over(by_date).alias("deaths"),
        "new_cases", "new_deaths",
    )


def build_world_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the world series built from place reports as a feed that the views read; return it."""
    out = run_folder(spark, "built_world", base)
    series = build_world_series(current_places(spark, base, columns=["cases", "deaths"]))
    write_table(series.withColumn("date", F.col("date").cast("string")), f"{out}/global_by_day.parquet")
    return world_series(spark, out).select(*WORLD_COLUMNS)
