"""Point-in-polygon matching as two equality joins: points to rings by map cell, then to edges by latitude band.

A shape is never held whole by one task: its rings are cut into edges, and the
edges are dealt to narrow bands of latitude.  A point meets only the edges of
its own band that belong to a ring whose bounding box holds the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions.geojson import polygons

# Side of a map cell and height of a band, in degrees.
CELL, BAND = 5.0, 0.5
# Cells and bands beyond these coordinates count as the last one, so that no ring spreads without bound.
EDGE_OF_MAP = 200.0


def _place(value: Column, size: float) -> Column:
    """Number of the cell or band that holds a coordinate."""
    return F.floor(F.greatest(F.least(value, F.lit(EDGE_OF_MAP)), F.lit(-EDGE_OF_MAP)) / size)


def shape_rings(shapes: DataFrame, shape_id: str, geometry: str = "geometry") -> DataFrame:
    """One row per ring of every valid shape: ``shape, polygon, ring, points`` and its bounding box.

    Ring 0 of a polygon is its outer ring, the others are holes.
    """
    parts = shapes.select(F.col(shape_id).alias("shape"), F.posexplode(polygons(geometry)).alias("polygon", "rings"))
    rings = parts.select("shape", "polygon", F.posexplode("rings").alias("ring", "points")).where(F.size("points") > 0)
    xs, ys = F.transform("points", lambda p: p[0]), F.transform("points", lambda p: p[1])
    return rings.select("*", F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"), F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))


def ring_edges(rings: DataFrame) -> DataFrame:
    """The edges of every ring, once per latitude band that they touch; an open ring is closed."""
    following = F.concat(F.slice("points", 2, F.size("points")), F.slice("points", 1, 1))
    edges = rings.select("shape", "polygon", "ring", F.inline(F.arrays_zip(F.col("points").alias("a"), following.alias("b"))))
    ends = edges.select("shape", "polygon", "ring", F.col("a")[0].alias("ax"), F.col("a")[1].alias("ay"),
                        F.col("b")[0].alias("bx"), F.col("b")[1].alias("by")).where("ay <> by")
    return ends.withColumn("band", F.explode(F.sequence(_place(F.least("ay", "by"), BAND), _place(F.greatest("ay", "by"), BAND))))


def containing_shapes(points: DataFrame, shapes: DataFrame, shape_id: str, lon: str = "long", lat: str = "lat",
                      geometry: str = "geometry") -> DataFrame:
    """``(x, y, shapes)`` for every distinct point inside at least one shape: the ids of those shapes, ascending.

    A shape contains a point if one of its polygons does: inside the outer ring
    and inside no hole.  Inside a ring means that a ray from the point crosses
    it an odd number of times, which also settles rings that cross themselves.
    Coordinates are flat, without wrapping; shapes without valid geometry contain
    nothing.  A point met by many rows is looked up once.
    """
    rings = shape_rings(shapes, shape_id, geometry)
    spots = (points.select(F.col(lon).cast("double").alias("x"), F.col(lat).cast("double").alias("y"))
             .where("x is not null and y is not null and not isnan(x) and not isnan(y)").distinct())
    cells = (rings.drop("points")
             .withColumn("cell_x", F.explode(F.sequence(_place(F.col("x0"), CELL), _place(F.col("x1"), CELL))))
             .withColumn("cell_y", F.explode(F.sequence(_place(F.col("y0"), CELL), _place(F.col("y1"), CELL)))))
    near = (spots.withColumn("cell_x", _place(F.col("x"), CELL)).withColumn("cell_y", _place(F.col("y"), CELL))
            .join(cells, ["cell_x", "cell_y"]).where("x between x0 and x1 and y between y0 and y1")
            .select("x", "y", "shape", "polygon", "ring", _place(F.col("y"), BAND).alias("band")))
    crosses = ((F.col("ay") > F.col("y")) != (F.col("by") > F.col("y"))) & (
        F.col("x") < (F.col("bx") - F.col("ax")) * (F.col("y") - F.col("ay")) / (F.col("by") - F.col("ay")) + F.col("ax"))
    inside = (near.join(ring_edges(rings), ["shape", "polygon", "ring", "band"]).where(crosses)
              .groupBy("x", "y", "shape", "polygon", "ring").count().where("count % 2 = 1"))
    # The outer ring is number 0, so a hole around the point shows as a greater number.
    held = inside.groupBy("x", "y", "shape", "polygon").agg(F.min("ring").alias("first"), F.max("ring").alias("last"))
    return held.where("first = 0 and last = 0").groupBy("x", "y").agg(F.sort_array(F.collect_set("shape")).alias("shapes"))
