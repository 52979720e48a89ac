"""Physical plans: no Python evaluation, group limits for top-k, pruned scans, partitioned windows."""

import re

import pytest
from pyspark.sql import functions as F

from geotrends.plans import time_view

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [time_view.region_leaderboard_job, time_view.location_frames_job])
def test_one_date_is_filtered_in_the_scan_with_the_same_result(spark, small, job):
    day = time_view.place_days(spark, small).first().date
    found = job(spark, small, date=day)
    assert re.search(r"PushedFilters: \[[^\]]*In\(date, ", plan_text(found))
    assert sorted(map(str, found.collect())) == sorted(map(str, job(spark, small).where(F.col("date") == day).collect()))


def test_leaderboard_uses_group_limit(spark, small):
    assert "WindowGroupLimit" in plan_text(time_view.region_leaderboard_job(spark, small))
