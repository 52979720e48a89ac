"""A job that stops between or inside its writes loses nothing: old tables stay, and a restart catches up."""

import pytest
from pyspark.sql import functions as F

from compare import compare
from geotrends.plans.summary_sql import HEADLINE_SUMMARY_SQL
from geotrends.plans.time_view_sql import REGION_DAILY_TOTALS_SQL
from geotrends.sources import sinks, write_table
from geotrends.sources.tables import read_raw
from geotrends.streaming import series
from test_streaming import  feed_folder


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call):
    """Make the ``call``-th use of a function fail as if the job had been ended there."""
    real, seen = getattr(module, name), []

    def patched(*args, **kwargs):
        seen.append(1)
        if len(seen) == call:
            raise Stopped(name)
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, patched)


def test_a_failed_write_keeps_the_old_rows(spark, scratch):
    write_table(spark.range(5), scratch + "/t")
    with pytest.raises(Exception):
        write_table(spark.range(9).select(F.raise_error(F.lit("broken"))), scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == 5


def test_headline_after_a_stop(spark, small, scratch, monkeypatch):
    raw = read_raw(spark, small, "global_by_day")
    raw.where("date >= '2021-01-01'").coalesce(1).write.parquet(scratch + "/feed/part-0")
    raw.where("date < '2021-01-01'").coalesce(1).write.parquet(scratch + "/feed/part-1")
    run = lambda: series.stream_headline(spark, feed_folder(scratch + "/feed"), scratch + "/out", max_files_per_trigger=1)
    with monkeypatch.context() as patch:
        stop_at(patch, series, "write_table", 2)
        with pytest.raises(Exception, match="Stopped"):
            run()
    run()
    assert compare(spark.read.parquet(scratch + "/out/headline"), small, HEADLINE_SUMMARY_SQL) == []


def test_a_cluster_without_a_shared_folder_is_refused(spark):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        sinks.work_root(Session())
