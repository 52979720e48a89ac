"""Merging later delivery batches of place reports into the clean table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.operators.current import PLACE_FEED, current_rows
from geotrends.operators.merge import merge_current
from geotrends.plans.ingest import write_by_date
from geotrends.sources.sinks import run_folder
from geotrends.sources.tables import read_raw


def upsert_place_revisions(raw: DataFrame, table: str, work: str,
                           cutoff: _dt.datetime = _dt.datetime(2021, 1, 1)) -> DataFrame:
    """Write the rows delivered before ``cutoff`` as the table, then merge the rest in place.

    Returns the table after the merge with each key's merge action: ``insert`` when
    the key is only in the later rows, ``update`` when they supply the current row of a
    key that was there, ``keep`` otherwise.  ``work`` keeps the rows that the merge changed.
    """
    spark = raw.sparkSession
    # Delivery times have no time zone; compare with a zone-less literal.
    boundary = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    first_raw = raw.where(F.col("reported_at") < boundary)
    second_raw = raw.where(F.col("reported_at") >= boundary)
    first = current_rows(first_raw, PLACE_FEED, with_versions=False, in_ranges=True)
    write_by_date(first, table, ["region", "province"], in_ranges=True)
    # The merge deals rows out in the order of the table itself.
    second = current_rows(second_raw, PLACE_FEED, with_versions=False, in_ranges=True, ordered=False)
    merged = merge_current(second, table, PLACE_FEED, work)
    # What the first batch supplied was delivered before the boundary and stays; the merge knows the rest.
    kept = (spark.read.schema(first.schema).parquet(table).select(*first.columns).where(F.col("reported_at") < boundary)
            .withColumn("action", F.lit("keep")))
    action = F.when(F.col("is_new"), "insert").otherwise("update")
    return kept.unionByName(merged.replaced.withColumn("action", action).drop("is_new"))


def upsert_place_revisions_job(spark: SparkSession, base: str) -> DataFrame:
    """Write early deliveries as the clean table, merge the later ones, report each key's action."""
    root = run_folder(spark, "upsert_places", base)
    raw = read_raw(spark, base, "geo_time_evolution")
    return upsert_place_revisions(raw, f"{root}/table", f"{root}/work")
