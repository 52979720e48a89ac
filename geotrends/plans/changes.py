"""What each delivery of place reports changes, and country totals kept up by those differences alone.

The log holds one row per key and delivery day with the figures before and after.
A delivery has its own partition in the log and in the table of differences, so
applying it again rewrites the same rows and changes nothing.  Country totals are
the sums of the differences: a late row touches one country of one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotrends.functions.dates import parse_day
from geotrends.operators.current import in_key_ranges
from geotrends.sources.sinks import path_exists, run_folder
from geotrends.sources.tables import read_raw

FIGURES = ["cases", "deaths", "new_cases", "new_deaths"]
KEY = ["date", "region", "province"]
LOG_COLUMNS = ["delivery_date", *KEY, "action", *[c for f in FIGURES for c in (f"old_{f}", f)]]
LOG_SCHEMA = ("date date, region string, province string, action string, "
              + ", ".join(f"old_{f} bigint, {f} bigint" for f in FIGURES) + ", delivery_date date")


def delivered_rows(raw: DataFrame) -> DataFrame:
    """Delivered figures with their day; rows without a readable date are left out."""
    return raw.select(parse_day("date").alias("date"), "region", "province", F.to_date("reported_at").alias("delivery_date"),
                      "reported_at", *FIGURES).where("date is not null")


def change_log(delivered: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Old and new figures for every key and delivery day of ``delivered``.

    The figures of a day are those of its latest delivery, ties to the greatest.  Later
    deliveries always take precedence, so this is also the key's current row as of that
    day.  ``earlier`` holds the log of days before, whose figures serve as the old ones.

    Rows are dealt out by key once, for the pick and for the comparison of its days.
    """
    rows = delivered.withColumn("_logged", F.lit(False))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*KEY, "delivery_date", F.lit(None).cast("timestamp_ntz").alias("reported_at"), *FIGURES,
                                               F.lit(True).alias("_logged")))

    def pick(found: DataFrame) -> DataFrame:
        latest = found.groupBy(*KEY, "delivery_date", "_logged").agg(F.max(F.struct("reported_at", *FIGURES)).alias("row"))
        return latest.select(*KEY, "delivery_date", "row.*", "_logged")

    before = F.lag(F.struct(*FIGURES)).over(Window.partitionBy(*KEY).orderBy("delivery_date"))
    return (pick(in_key_ranges(rows, KEY, pick, ordered=False)).withColumn("_old", before).where("not _logged")
            .withColumn("action", F.when(F.col("_old").isNull(), "insert").otherwise("update"))
            .withColumns({f"old_{f}": F.col(f"_old.{f}") for f in FIGURES}).select(*LOG_COLUMNS))


def total_changes(log: DataFrame) -> DataFrame:
    """By how much each delivery changes each country's totals of a date, and its number of places."""
    def sum_of(f: str):
        return F.sum(F.coalesce(F.col(f), F.lit(0)) - F.coalesce(F.col(f"old_{f}"), F.lit(0))).alias(f)

    return log.groupBy("delivery_date", "date", "region").agg(
        *[sum_of(f) for f in FIGURES], F.sum((F.col("action") == "insert").cast("long")).alias("n_places"))


def apply_deliveries(raw: DataFrame, out: str) -> None:
    """Add the changes of all delivery days in ``raw`` to the log and the country totals under ``out``.

    ``raw`` has to hold those days whole, and days are applied in their order; a day
    that was applied before may come again.  After a stop, apply the same rows once more.
    """
    spark, log_path, changes_path = raw.sparkSession, f"{out}/log", f"{out}/total_changes"
    delivered = delivered_rows(raw)
    days = delivered.agg(F.min("delivery_date"), F.max("delivery_date")).first()
    earlier = None
    if path_exists(spark, log_path):
        earlier = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("delivery_date") < F.lit(days[0]))
    _write_days(change_log(delivered, earlier), log_path)
    written = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("delivery_date").between(*days))
    _write_days(total_changes(written), changes_path)


def _write_days(rows: DataFrame, path: str) -> None:
    """Write each delivery day's partition anew and leave all others.

    Spark brings a day's rows together, and splits large days over several tasks, from the sizes that it finds on the way.
    """
    (rows.hint("rebalance", "delivery_date").sortWithinPartitions("delivery_date", "date", "region").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery_date").parquet(path))


def region_totals(spark: SparkSession, out: str) -> DataFrame:
    """Country totals per date, added up from the changes of all deliveries."""
    changes = spark.read.parquet(f"{out}/total_changes")
    return changes.groupBy("date", "region").agg(*[F.sum(c).alias(c) for c in [*FIGURES, "n_places"]])


def delivery_change_log_job(spark: SparkSession, base: str, later_from: str = "2021-01-01") -> DataFrame:
    """Log the deliveries before ``later_from`` in one step and all later ones in a second; return the log."""
    raw, out = read_raw(spark, base, "geo_time_evolution"), run_folder(spark, "delivery_changes", base)
    later = F.coalesce(F.to_date("reported_at") >= F.lit(later_from).cast("date"), F.lit(False))
    for part in (~later, later):
        if not raw.where(part).isEmpty():
            apply_deliveries(raw.where(part), out)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").select(*LOG_COLUMNS)
