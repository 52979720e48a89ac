"""How many texts a Python worker gets at once, and what it keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT, TEXTS_PER_BATCH = "10000", "1000"


def bound_batches(spark: SparkSession) -> None:
    """Lower Spark's default batch of rows, which is meant for short ones; a session's own choice stays."""
    if spark.conf.get(SETTING) == SPARK_DEFAULT:
        spark.conf.set(SETTING, TEXTS_PER_BATCH)


_kept: dict[Hashable, object] = {}


def keep_in_worker(key: Hashable, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept in this Python worker for later tasks in place of what it kept before."""
    if key not in _kept:
        free_worker()
        _kept[key] = build()
    return _kept[key]


def free_worker() -> None:
    """Drop what this worker keeps.

    Spark hands workers on from one stage to the next, so functions that have no use for
    it call this first: a large model would otherwise add to the memory of every later stage.
    """
    _kept.clear()
