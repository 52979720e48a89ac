"""Place points on the land layer, and sums of places in map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.operators.ranking import zero_if_empty_sum
from geotrends.operators.shapes import containing_shapes
from geotrends.plans.inputs import current_places
from geotrends.sources.sinks import run_folder
from geotrends.sources.tables import read_raw

FIGURES = ["cases", "deaths", "new_cases", "new_deaths"]
# The map from west to east and from south to north, bounds included.
MAP_WEST, MAP_SOUTH, MAP_WIDTH, MAP_HEIGHT = -200.0, -100.0, 400.0, 200.0
LEVELS = 5


def places_on_land(places: DataFrame, land: DataFrame) -> DataFrame:
    """The land shapes under each distinct point of a place; an empty list means that it lies in the sea.

    Rows without a full coordinate are left out.  Names are compared as stored.
    """
    points = (places.select("region", "province", "lat", "long").distinct()
              .where("lat is not null and long is not null and not isnan(lat) and not isnan(long)"))
    found = containing_shapes(points, land, "land_id")
    none = F.array().cast("array<bigint>")
    return (points.join(found, (points.long == found.x) & (points.lat == found.y), "left")
            .select("region", "province", "lat", "long", F.coalesce("shapes", none).alias("land_ids")))


def places_on_land_job(spark: SparkSession, base: str) -> DataFrame:
    """Match every place's map point to the land shapes under it."""
    places = current_places(spark, base, columns=["lat", "long"])
    return places_on_land(places, read_raw(spark, base, "land_polygons"))


def map_zoom_levels(places: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Sums of all places in the cells of a map, for every date and zoom level from 0 to ``levels``.

    Level z cuts the map into 2^z by 2^z equal cells, counted from the south-west.  A
    place's point is that of its latest row that has one; places without a point
    on the map are left out.  Cells halve from level to level, so rows are summed
    once into the smallest cells, and the greater ones add up those.
    """
    spot = F.when(F.col("lat").between(MAP_SOUTH, MAP_SOUTH + MAP_HEIGHT) & F.col("long").between(MAP_WEST, MAP_WEST + MAP_WIDTH),
                  F.struct("lat", "long"))
    has_point = "lat is not null and long is not null and not isnan(lat) and not isnan(long)"
    points = (places.where(has_point).groupBy("region", "province").agg(F.max(F.struct("date", "lat", "long")).alias("latest"))
              .select(F.col("region").alias("_region"), F.col("province").alias("_province"), "latest.lat", "latest.long")
              .where(spot.isNotNull()))
    cells = 1 << levels

    def cell(value: str, start: float, size: float):
        # The far edge of the map belongs to its last cell.
        return F.least(F.floor((F.col(value) - start) / (size / cells)), F.lit(cells - 1)).cast("int")

    same = (F.col("region") == F.col("_region")) & F.col("province").eqNullSafe(F.col("_province"))
    smallest = (places.drop("lat", "long").join(points, same)
                .groupBy("date", cell("long", MAP_WEST, MAP_WIDTH).alias("x"), cell("lat", MAP_SOUTH, MAP_HEIGHT).alias("y"))
                .agg(F.count("*").alias("n_places"), *[zero_if_empty_sum(c).alias(c) for c in FIGURES]))
    every = smallest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    shift = F.pow(F.lit(2.0), levels - F.col("level"))
    summed = (every.groupBy("level", "date", F.floor(F.col("x") / shift).cast("int").alias("cell_x"), F.floor(F.col("y") / shift).cast("int").alias("cell_y"))
              .agg(*[F.sum(c).alias(c) for c in ["n_places", *FIGURES]]))
    count = F.pow(F.lit(2.0), F.col("level"))
    return summed.select(
        "level", "date", "cell_x", "cell_y", (MAP_SOUTH + (F.col("cell_y") + 0.5) * MAP_HEIGHT / count).alias("lat"),
        (MAP_WEST + (F.col("cell_x") + 0.5) * MAP_WIDTH / count).alias("long"), "n_places", *FIGURES)


def map_zoom_levels_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the map cells of every level and return them.

    Each level has a folder, with its rows in order of date, so that a reader of one
    level and date skips all other levels and most of the rest.
    """
    cells = map_zoom_levels(current_places(spark, base, columns=["lat", "long", *FIGURES]))
    out = run_folder(spark, "map_cells", base)
    (cells.repartitionByRange("level", "date", "cell_x").sortWithinPartitions("level", "date")
     .write.partitionBy("level").parquet(out))
    return spark.read.schema(cells.schema).parquet(out).select(*cells.columns)
