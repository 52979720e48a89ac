"""The time view: map frames, country leaderboards, viewports and playback.

Inputs are the current place rows (latest revision per date, country and
province) and the world series.  Every job covers all dates in one plan
rather than one date per request.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.functions.dates import parse_day
from geotrends.functions.geojson import geometry_profile
from geotrends.functions.numbers import log_size
from geotrends.operators.geo import assign_viewports, filter_viewport
from geotrends.operators.ranking import (
    rank_regions,
    select_metric,
    sum_by_region,
    top_regions,
    with_padded_max,
    zero_if_empty_sum,
)
from geotrends.operators.snapshots import frame_sequence, snapshot_at
from geotrends.plans.ingest import profile_shapes
from geotrends.plans.inputs import current_places, dated, world_series
from geotrends.sources.geojson import write_features
from geotrends.sources.releases import Release
from geotrends.sources.sinks import job_root, run_folder
from geotrends.sources.tables import read_raw

FOUR_VIEWS = ["cases", "deaths", "new_cases", "new_deaths"]


def place_days(spark: SparkSession, base: str) -> DataFrame:
    """Readable dates of the raw place feed (the dates of the current rows)."""
    raw = read_raw(spark, base, "geo_time_evolution").select(parse_day("date").alias("date"))
    return raw.where(F.col("date").isNotNull())


def _world_totals(world: DataFrame) -> DataFrame:
    return world.select(
        "date", F.col("cases").alias("global_cases"), F.col("deaths").alias("global_deaths")
    )


# --- map frames --------------------------------------------------------------

def location_frames(places: DataFrame, world: DataFrame, measure: str = "cases", mode: str = "total",
                    date: _dt.date | str | None = None, viewport: str | None = None) -> DataFrame:
    """Each place's chosen metric, bubble size and the world totals of its date."""
    p = places if date is None else snapshot_at(places, date)
    if viewport is not None:
        p = filter_viewport(p, viewport)
    v = select_metric(p, measure, mode, keep=["date", "region", "province", "lat", "long"])
    sized = v.withColumn("size", log_size("value"))
    return sized.join(_world_totals(world), "date", "left").select(
        "date", "region", "province", "lat", "long", "value", "size", "global_cases", "global_deaths"
    )


def location_frames_job(spark: SparkSession, base: str, measure: str = "cases", mode: str = "total",
                        date: _dt.date | str | None = None, viewport: str | None = None) -> DataFrame:
    """:func:`location_frames` over the raw feeds under ``base``."""
    return location_frames(current_places(spark, base, date=date), world_series(spark, base), measure, mode, date, viewport)


def opening_frame_job(spark: SparkSession, base: str) -> DataFrame:
    """Every place on the earliest date, sized by total cases, with the world totals.

    The earliest date is taken from the raw dates (the same set as the
    current rows' dates), so the revision pick runs on that date only.
    """
    first = place_days(spark, base).agg(F.min("date")).scalar()
    places = current_places(spark, base).where(F.col("date") == first)
    return location_frames(places, world_series(spark, base), "cases", "total")


# --- country totals and leaderboards ---------------------------------------

def region_daily_totals(places: DataFrame) -> DataFrame:
    """Country totals per date of the four case metrics, and the rows summed."""
    return places.groupBy("date", "region").agg(
        *[zero_if_empty_sum(c).alias(c) for c in FOUR_VIEWS],
        F.count(F.lit(1)).alias("n_places"),
    )


def region_daily_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Country totals per date of the four case metrics, summed over provinces."""
    return region_daily_totals(current_places(spark, base, columns=FOUR_VIEWS))


def region_leaderboard(places: DataFrame, measure: str = "cases", mode: str = "total",
                       date: _dt.date | str | None = None, k: int = 11) -> DataFrame:
    """Top ``k`` countries per date by the chosen metric summed over provinces.

    Ranks are 0-based, ties broken by country name; ``axis_max`` is 1.2 times
    the date's greatest value (the value ranked 0).
    """
    p = places if date is None else snapshot_at(places, date)
    totals = sum_by_region(select_metric(p, measure, mode, keep=["date", "region"]), ["date", "region"])
    top = top_regions(totals, ["date"], k=k)
    return with_padded_max(top, ["date"]).select("date", "region", "value", "rank", "axis_max")


def region_leaderboard_job(spark: SparkSession, base: str, measure: str = "cases", mode: str = "total",
                           date: _dt.date | str | None = None, k: int = 11) -> DataFrame:
    """:func:`region_leaderboard` over the raw feed under ``base``."""
    return region_leaderboard(current_places(spark, base, columns=FOUR_VIEWS, date=date), measure, mode, date, k)


def region_rank_all(places: DataFrame, measure: str = "cases", mode: str = "total") -> DataFrame:
    """Every country ranked on every date (0-based, no gaps)."""
    totals = sum_by_region(select_metric(places, measure, mode, keep=["date", "region"]), ["date", "region"])
    return rank_regions(totals, ["date"]).select("date", "region", "value", "rank")


def region_rank_all_job(spark: SparkSession, base: str, measure: str = "cases", mode: str = "total") -> DataFrame:
    """Every country ranked on every date by the chosen metric."""
    return region_rank_all(current_places(spark, base, columns=FOUR_VIEWS), measure, mode)


def region_leaderboard_all_views(places: DataFrame, k: int = 11) -> DataFrame:
    """Top ``k`` countries per date for the four views at once.

    The four sums share one aggregation; only the aggregated rows are then
    turned into ``(view, value)`` rows and ranked.
    """
    totals = region_daily_totals(places).drop("n_places")
    long = totals.unpivot(["date", "region"], FOUR_VIEWS, "view", "value")
    top = top_regions(long, ["view", "date"], k=k)
    return with_padded_max(top, ["view", "date"]).select("view", "date", "region", "value", "rank", "axis_max")


def region_leaderboard_all_views_job(spark: SparkSession, base: str) -> DataFrame:
    """Top 11 countries per date for the four metric views at once."""
    return region_leaderboard_all_views(current_places(spark, base, columns=FOUR_VIEWS))


# --- viewports ------------------------------------------------------------------

def viewport_membership(places: DataFrame) -> DataFrame:
    """Each distinct place point with every viewport whose box contains it."""
    points = places.select("region", "province", "lat", "long").distinct()
    return assign_viewports(points).select("region", "province", "lat", "long", "viewport")


def viewport_membership_job(spark: SparkSession, base: str) -> DataFrame:
    """Each place's point with every map viewport containing it."""
    return viewport_membership(current_places(spark, base))


def viewport_totals(places: DataFrame) -> DataFrame:
    """Daily sums of the four metrics inside each viewport, and the rows inside."""
    inside = assign_viewports(places)
    return inside.groupBy("viewport", "date").agg(
        *[zero_if_empty_sum(c).alias(c) for c in FOUR_VIEWS],
        F.count(F.lit(1)).alias("n_places"),
    )


def viewport_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals of the four metrics inside each map viewport."""
    return viewport_totals(current_places(spark, base))


def viewport_region_leaderboard(places: DataFrame, k: int = 11) -> DataFrame:
    """Top ``k`` countries per viewport and date by total cases inside the box."""
    inside = assign_viewports(places).select("viewport", "date", "region", F.col("cases").alias("value"))
    totals = sum_by_region(inside, ["viewport", "date", "region"])
    return top_regions(totals, ["viewport", "date"], k=k).select("viewport", "date", "region", "value", "rank")


def viewport_region_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Top 11 countries per viewport and date by total cases inside the box."""
    return viewport_region_leaderboard(current_places(spark, base))


# --- world totals and playback -----------------------------------------------

def global_totals_by_frame_date_job(spark: SparkSession, base: str) -> DataFrame:
    """World cases and deaths for every date with place data, looked up, not re-summed."""
    frames = place_days(spark, base).distinct()
    return frames.join(_world_totals(world_series(spark, base)), "date", "left")


def playback_sequence_job(spark: SparkSession, base: str) -> DataFrame:
    """Next animation date for every date with place data."""
    return frame_sequence(place_days(spark, base).distinct())


def playback_frames(places: DataFrame, world: DataFrame, days: DataFrame) -> DataFrame:
    """Step the animation from the first date until it wraps.

    Visits every calendar day from the first date up to the day before the
    last one (the step rule never reaches the last date), each with the
    day's place count, leading country and world cases.
    """
    lo = days.agg(F.min("date")).scalar()
    hi = days.agg(F.max("date")).scalar()
    span = F.sequence(lo, F.greatest(lo, F.date_sub(hi, 1)))
    steps = days.sparkSession.range(1).select(F.posexplode(span).alias("step", "date"))
    steps = steps.withColumn("step", F.col("step").cast("int"))
    totals = region_daily_totals(places).select("date", "region", "cases", "n_places")
    per_day = totals.groupBy("date").agg(F.sum("n_places").alias("n_places"))
    leaders = top_regions(totals.withColumnRenamed("cases", "value"), ["date"], k=1).select(
        "date", F.col("region").alias("leader"), F.col("value").alias("leader_cases")
    )
    out = (
        steps.join(per_day, "date", "left")
        .join(leaders, "date", "left")
        .join(world.select("date", F.col("cases").alias("global_cases")), "date", "left")
    )
    return out.select(
        "step", "date", F.coalesce("n_places", F.lit(0).cast("bigint")).alias("n_places"),
        "leader", "leader_cases", "global_cases",
    )


def playback_frames_job(spark: SparkSession, base: str) -> DataFrame:
    """The animation's frames from the first date until it wraps, with leader and totals."""
    places = current_places(spark, base, columns=FOUR_VIEWS)
    return playback_frames(places, world_series(spark, base), place_days(spark, base))


def approx_reporting_places(places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct places (country, province) reporting per date."""
    return places.groupBy("date").agg(
        F.approx_count_distinct(F.struct("region", "province"), rsd).alias("n_places")
    )


def approx_reporting_places_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct places reporting on each date.

    Revisions and repeats don't change which places report, so the raw rows are
    estimated as they are, in one pass.
    """
    return approx_reporting_places(dated(spark, base, "geo_time_evolution"))


# --- publishing ------------------------------------------------------------------

def all_view_frames(places: DataFrame, world: DataFrame, views: list[str] = FOUR_VIEWS) -> DataFrame:
    """Location frames of every date for the four views at once, tagged by ``view``.

    The world totals are joined once, before the rows are fanned out to the
    four views.
    """
    with_world = places.join(_world_totals(world), "date", "left")
    long = with_world.unpivot(
        ["date", "region", "province", "lat", "long", "global_cases", "global_deaths"],
        views, "view", "value",
    )
    return long.select(
        "view", "date", "region", "province", "lat", "long", "value",
        log_size("value").alias("size"), "global_cases", "global_deaths",
    )


def frames_to_write(places: DataFrame, world: DataFrame) -> DataFrame:
    """:func:`all_view_frames` of a stored table whose files hold ranges of dates.

    Frames are made where their places are read, so they need no shuffle, and one view
    at a time, so that sorting them takes no more memory than sorting the places.
    """
    frames = [all_view_frames(places, world, [view]) for view in FOUR_VIEWS]
    return reduce(DataFrame.unionByName, frames).sortWithinPartitions("view", "date", "region", "province")


def location_frames_all_views_job(spark: SparkSession, base: str) -> DataFrame:
    """:func:`all_view_frames` over the raw feeds under ``base``."""
    return all_view_frames(current_places(spark, base), world_series(spark, base))


def land_features(raw_land: DataFrame) -> DataFrame:
    """Valid land shapes with the properties drawn on the map."""
    valid, _ = profile_shapes(raw_land.select("land_id", "featurecla", "scalerank", "min_zoom", "geometry"),
                              ["land_id", "featurecla", "scalerank", "min_zoom"])
    return valid.select("land_id", "featurecla", "scalerank", "min_zoom", "geometry")


def read_land_features(spark: SparkSession, path: str) -> DataFrame:
    """Summary of written land features: one row per line."""
    v = F.col("value")
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object(v, "$.id").cast("bigint").alias("id"),
        F.get_json_object(v, "$.type").alias("type"),
        F.get_json_object(v, "$.geometry.type").alias("geometry_type"),
        F.get_json_object(v, "$.properties.featurecla").alias("featurecla"),
        F.get_json_object(v, "$.properties.scalerank").cast("int").alias("scalerank"),
        F.get_json_object(v, "$.properties.min_zoom").cast("double").alias("min_zoom"),
        geometry_profile(F.get_json_object(v, "$.geometry")).getField("n_points").alias("n_points"),
    )


def export_land_features(raw_land: DataFrame, path: str) -> DataFrame:
    """Write valid land shapes as GeoJSON features, one per line, and read them back."""
    write_features(land_features(raw_land), path, geometry="geometry", id_col="land_id")
    return read_land_features(raw_land.sparkSession, path)


def export_land_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the valid land shapes as GeoJSON features, one per line, and summarize them."""
    return export_land_features(read_raw(spark, base, "land_polygons"), run_folder(spark, "land_features", base))


def write_time_view(release: Release, spark: SparkSession, base: str) -> None:
    """Write frames (by view and date) and leaderboards (by view) of every date, and the land layer."""
    # The current rows feed both outputs: pick them once into a work table.
    places = release.work_table(current_places(spark, base, in_ranges=True), "places")
    release.add_table("location_frames", frames_to_write(places, world_series(spark, base)), ("view", "date"))
    release.add_table("region_leaderboard", region_leaderboard_all_views(places), ("view",))
    release.add_features("land_features", land_features(read_raw(spark, base, "land_polygons")), id_col="land_id")


def time_evolution_tab_refresh(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Publish frames and leaderboards for every date and view, and the land layer.

    The outputs replace their earlier versions together.  Returns ``(output, n_rows)``.
    """
    with Release(spark, out) as release:
        write_time_view(release, spark, base)
        return release.publish()


def time_evolution_tab_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish map frames and leaderboards for every date and view, and the land layer."""
    return time_evolution_tab_refresh(spark, base, job_root(spark, "time_evolution", base))


# --- one user's request -----------------------------------------------------------

def time_view_request(places: DataFrame, world: DataFrame, date: _dt.date, measure: str = "cases", mode: str = "total",
                      viewport: str | None = None, k: int = 11) -> DataFrame:
    """Map places, leading countries and world totals of one date, as one table tagged by ``part``.

    ``places`` holds current rows.  The viewport limits the places only; countries
    are summed over all of them.  World totals are null where the series lacks the date.
    """
    places = snapshot_at(places, date)
    named = ["date", "part", "region", "province", "lat", "long", "value", "size", "rank"]

    def part(df: DataFrame, name: str | Column) -> DataFrame:
        tagged = df.withColumn("part", F.lit(name) if isinstance(name, str) else name)
        kinds = {"lat": "double", "long": "double", "size": "double", "rank": "long"}
        return tagged.select(*[F.col(c) if c in tagged.columns else F.lit(None).cast(kinds.get(c, "string")).alias(c) for c in named])

    chosen = select_metric(places, measure, mode, keep=["date", "region", "province", "lat", "long"])
    shown = (chosen if viewport is None else filter_viewport(chosen, viewport)).withColumn("size", log_size("value"))
    leaders = region_leaderboard(places, measure, mode, k=k).drop("axis_max")
    day = places.sparkSession.createDataFrame([(date,)], "date date").join(world.select("date", "cases", "deaths"), "date", "left")
    totals = day.unpivot(["date"], ["cases", "deaths"], "name", "value")
    return part(shown, "place").union(part(leaders, "country")).union(part(totals, F.concat(F.lit("world "), "name")))


def time_view_request_job(spark: SparkSession, base: str, measure: str = "cases", mode: str = "total",
                          date: _dt.date | str | None = None, viewport: str | None = None) -> DataFrame:
    """Answer one request to the time view; by default for the earliest date with place reports.

    An unknown measure, mode or viewport, or text that is no date, is an error.
    """
    if date is None:
        date = place_days(spark, base).agg(F.min("date")).first()[0]
        if date is None:
            raise ValueError("no place report has a readable date")
    else:
        date = _dt.datetime.strptime(str(date), "%Y-%m-%d").date()
    places = current_places(spark, base, columns=[*FOUR_VIEWS, "lat", "long"], date=date)
    return time_view_request(places, world_series(spark, base), date, measure, mode, viewport)
