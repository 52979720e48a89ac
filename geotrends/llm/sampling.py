"""Bounded training samples and the split that holds documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_LABELS = 1000


def split_remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` splits a document falls in: the CRC-32 of its id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each non-null ``label``, picked by the hash of ``key``.

    Of more than ``MAX_LABELS`` labels, the most frequent ones have rows.  The pick is the same on every run.  Rows are thinned in place, by a share
    that follows from each label's count, before the few that remain are ranked.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(MAX_LABELS).collect()
    if not counts:
        return rows.limit(0)
    share = F.lit(-1.0)
    for value, count in counts:
        share = F.when(F.col(label) == value, min(1.0, (1.2 * per_label + 50) / count)).otherwise(share)
    place = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    thin = rows.where(F.pmod(place, F.lit(1 << 30)) / (1 << 30) <= share)
    order = Window.partitionBy(label).orderBy(place)
    return thin.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")
