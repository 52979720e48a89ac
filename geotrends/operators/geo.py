"""Map viewports and point-in-box membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The named map viewports: (name, min longitude, max longitude, min latitude, max latitude).
VIEWPORTS = [
    ("Worldwide", -200.0, 200.0, -100.0, 100.0),
    ("Europe", -30.0, 50.0, 30.0, 70.0),
    ("North America", -175.0, -15.0, 0.0, 80.0),
    ("South America", -140.0, 10.0, -60.0, 15.0),
    ("Africa", -55.0, 105.0, -40.0, 40.0),
    ("Asia", 40.0, 140.0, -5.0, 45.0),
    ("Oceania", 80.0, 200.0, -55.0, 5.0),
]


def viewport_table(spark: SparkSession) -> DataFrame:
    """The viewport boxes as a seven-row table."""
    return spark.createDataFrame(VIEWPORTS, "viewport string, x0 double, x1 double, y0 double, y1 double")


def _box(name: str) -> tuple[float, float, float, float]:
    for n, x0, x1, y0, y1 in VIEWPORTS:
        if n == name:
            return x0, x1, y0, y1
    raise ValueError(f"unknown viewport {name!r}")


def filter_viewport(df: DataFrame, viewport: str, lon: str = "long", lat: str = "lat") -> DataFrame:
    """Rows whose point lies in one named box; bounds inclusive, no wrapping."""
    x0, x1, y0, y1 = _box(viewport)
    return df.where(F.col(lon).between(x0, x1) & F.col(lat).between(y0, y1))


def assign_viewports(df: DataFrame, lon: str = "long", lat: str = "lat") -> DataFrame:
    """One row per input row and box containing its point; a point can be in several.

    The box list is a constant of seven entries, so it is inlined as an
    array and exploded: no join, and no shuffle.
    """
    boxes = F.array(*[
        F.struct(F.lit(n).alias("viewport"), F.lit(x0).alias("x0"), F.lit(x1).alias("x1"),
                 F.lit(y0).alias("y0"), F.lit(y1).alias("y1"))
        for n, x0, x1, y0, y1 in VIEWPORTS
    ])
    inside = F.filter(
        boxes,
        lambda b: F.col(lon).between(b["x0"], b["x1"]) & F.col(lat).between(b["y0"], b["y1"]),
    )
    return (
        df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .withColumn("_vp", F.explode(inside))
        .withColumn("viewport", F.col("_vp.viewport"))
        .drop("_vp")
    )
