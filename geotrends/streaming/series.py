"""Streaming upkeep of the continent alignment and the world headline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.functions.dates import parse_day
from geotrends.operators.joins import KeyViolation, align_series
from geotrends.plans.ingest import CONTINENT_COLUMNS, world_table
from geotrends.plans.summary import headline_summary
from geotrends.sources.sinks import finish_rewrite, path_exists, rewrite_partitions, write_table
from geotrends.sources.tables import RAW_SCHEMAS
from geotrends.streaming.common import feed_source, file_stream, job_folder, run_to_end

LEFT = ["cases", "deaths", "new_cases", "new_deaths"]
RIGHT = ["total_vaccinations", "daily_vaccinations"]
SIDE_COLUMNS = ["side", "date", "continent", *LEFT, *RIGHT]


def _side_rows(batch: DataFrame) -> DataFrame:
    return (
        batch.withColumn("date", parse_day("date")).where(F.col("date").isNotNull())
        .select(*SIDE_COLUMNS).dropDuplicates()
    )


def stream_continent_aligned(spark: SparkSession, cases_source: str, vaccinations_source: str, out: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Keep ``out/aligned`` equal to the aligned continent series received so far.

    Both feeds arrive in one stream, tagged by side.  Each side's distinct
    rows are kept in ``out/sides``; a key that arrives with values
    different from those already held (or twice in one batch) stops the job
    with :class:`KeyViolation`.  The aligned rows of every date a batch
    touches are then rebuilt from both sides.
    """
    null_long = F.lit(None).cast("bigint")
    cases = file_stream(spark, cases_source, RAW_SCHEMAS["continents_by_day"], max_files_per_trigger).select(
        F.lit("left").alias("side"), "date", "continent", *LEFT, *[null_long.alias(c) for c in RIGHT])
    vaccinations = file_stream(
        spark, vaccinations_source, RAW_SCHEMAS["vaccinations_by_continent_by_day"], max_files_per_trigger
    ).select(F.lit("right").alias("side"), "date", "continent", *[null_long.alias(c) for c in LEFT], *RIGHT)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = _side_rows(batch)
        sides = f"{out}/sides"
        finish_rewrite(spark, sides, ["date"], f"{out}/work/sides-{epoch_id}", cluster_by=["continent"])
        held = spark.read.schema(rows.schema).parquet(sides).select(*SIDE_COLUMNS) \
            if path_exists(spark, sides) else None
        combined = rows if held is None else held.join(rows.select("date").distinct(), "date", "left_semi") \
            .unionByName(rows).dropDuplicates()
        repeated = combined.groupBy("side", "date", "continent").count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise KeyViolation(f"continent key repeated with different values: {[r.asDict() for r in repeated]}")
        rewrite_partitions(combined, sides, ["date"], f"{out}/work/sides-{epoch_id}", cluster_by=["continent"])
        touched = spark.read.parquet(sides).join(rows.select("date").distinct(), "date", "left_semi")
        left = touched.where(F.col("side") == "left").select("date", "continent", *LEFT)
        right = touched.where(F.col("side") == "right").select("date", "continent", *RIGHT)
        aligned = align_series(left, right, ["date", "continent"], check=False).select(*CONTINENT_COLUMNS)
        rewrite_partitions(aligned, f"{out}/aligned", ["date"], f"{out}/work/aligned-{epoch_id}",
                           cluster_by=["continent"])

    run_to_end(cases.unionByName(vaccinations), apply, f"{out}/_checkpoint")


def stream_continent_aligned_job(spark: SparkSession, base: str) -> DataFrame:
    """Keep the aligned continent series current from both feeds; return it."""
    left = feed_source(spark, base, "continents_by_day")
    right = feed_source(spark, base, "vaccinations_by_continent_by_day")
    out = job_folder(spark, "continent_aligned", left, right)
    stream_continent_aligned(spark, left, right, out)
    return spark.read.parquet(f"{out}/aligned").select(*CONTINENT_COLUMNS)


def anchor_rows(world: DataFrame) -> DataFrame:
    """The world rows that headline figures come from: latest with cases, latest with vaccinations."""
    def latest(anchor: str) -> DataFrame:
        return world.where(F.col(anchor).isNotNull()).orderBy(F.col("date").desc()).limit(1)

    return latest("cases").unionByName(latest("total_vaccinations")).dropDuplicates()


def stream_headline(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Keep ``out/headline`` equal to the headline over all world rows received.

    Only the two anchor rows are kept between batches: the headline of
    (anchors + new rows) equals the headline of everything, and a late row
    older than an anchor changes nothing.  Every batch id has its own folder in
    ``out/anchors`` and reads the one before, which a stop leaves untouched.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = world_table(batch)
        anchors = f"{out}/anchors"
        if epoch_id:
            earlier = spark.read.schema(rows.schema).parquet(f"{anchors}/batch={epoch_id - 1}")
            rows = earlier.select(*rows.columns).unionByName(rows)
        anchor_rows(rows).write.mode("overwrite").parquet(f"{anchors}/batch={epoch_id}")
        write_table(headline_summary(spark.read.parquet(f"{anchors}/batch={epoch_id}")), f"{out}/headline")

    run_to_end(file_stream(spark, source, RAW_SCHEMAS["global_by_day"], max_files_per_trigger), apply,
               f"{out}/_checkpoint")


def stream_headline_job(spark: SparkSession, base: str) -> DataFrame:
    """Keep the world headline current from the world feed; return it."""
    source = feed_source(spark, base, "global_by_day")
    out = job_folder(spark, "headline", source)
    stream_headline(spark, source, out)
    return spark.read.parquet(f"{out}/headline")
