"""Country totals kept up by the changes of each delivery."""

import pytest
from pyspark.sql import functions as F

from compare import compare
from geotrends.plans import changes
from geotrends.plans.time_view_sql import REGION_DAILY_TOTALS_SQL
from geotrends.sources import read_raw
from test_interrupted import Stopped, stop_at
from test_plans import plan_text


def test_totals_from_changes_alone_also_after_a_stop(spark, small, scratch, monkeypatch):
    raw = read_raw(spark, small, "geo_time_evolution")
    month = F.date_trunc("month", "reported_at")
    early, late = (raw.where(c) for c in (month < "2021-04-01", month >= "2021-04-01"))
    changes.apply_deliveries(early, scratch)
    with monkeypatch.context() as patch:
        stop_at(patch, changes, "_write_days", 2)
        with pytest.raises(Stopped):
            changes.apply_deliveries(late, scratch)
    for _ in range(2):
        changes.apply_deliveries(late, scratch)
    assert compare(changes.region_totals(spark, scratch), small, REGION_DAILY_TOTALS_SQL) == []


def test_one_late_row_changes_one_country(spark, scratch):
    # Made-up reports for the test.
    columns = "date string, region string, province string, lat double, long double, cases long, deaths long, new_cases long, new_deaths long, reported_at timestamp_ntz"
    def report(region, province, cases, day):
        return spark.createDataFrame([("2021-03-01", region, province, None, None, cases, 1, None, 0)], columns.rsplit(",", 1)[0]) \
            .withColumn("reported_at", F.lit(day).cast("timestamp_ntz"))

    changes.apply_deliveries(report("A", None, 5, "2021-03-02").union(report("A", "x", 7, "2021-03-02")).union(report("B", None, 9, "2021-03-02")), scratch)
    late = report("A", "x", 6, "2021-03-20")
    changes.apply_deliveries(late.union(late), scratch)
    row = spark.read.parquet(f"{scratch}/total_changes").where("delivery_date = '2021-03-20'").collect()
    assert [(r.region, r.cases, r.deaths, r.n_places) for r in row] == [("A", -1, 0, 0)]
    assert {r.region: (r.cases, r.n_places) for r in changes.region_totals(spark, scratch).collect()} == {"A": (11, 2), "B": (9, 1)}


def test_log_is_worked_out_without_a_pass_to_find_ranges(spark, small):
    log = changes.change_log(changes.delivered_rows(read_raw(spark, small, "geo_time_evolution")))
    assert "rangepartitioning" not in plan_text(log)
