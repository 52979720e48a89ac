import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotrends.operators import current
from geotrends.operators.current import AREA_FEED, PLACE_FEED, current_rows, quarantine_rows
from geotrends.operators.geo import assign_viewports, filter_viewport
from geotrends.operators.joins import KeyViolation, align_series, drill_down, join_boundaries, key_violations
from geotrends.operators.ranking import rank_regions, sum_by_region, top_regions, padded_max, select_metric
from geotrends.sources.tables import RAW_SCHEMAS

D = dt.date
T = dt.datetime

# Made-up place reports for the test: repeats, revisions, ties, null provinces and bad dates.
PLACE_ROWS = [
    ("2021-03-07", "A", None, 1.0, 2.0, 10, 1, 5, 0, T(2021, 3, 8)),
    ("2021-03-07", "A", None, 1.0, 2.0, 10, 1, 5, 0, T(2021, 3, 8)),      # exact repeat
    ("2021-3-7", "A", None, 1.0, 2.0, 12, 1, 7, 0, T(2021, 3, 20)),       # later revision, unpadded
    ("2021-03-07", "A", "p", 1.0, 2.0, 3, 0, 3, 0, T(2021, 3, 8)),
    ("2021-03-07", "A", "p", 1.0, 2.0, 4, None, 3, 0, T(2021, 3, 8)),      # tie on time: greater cases wins
    ("2021-03-08", "B", None, 5.0, 6.0, None, None, None, None, T(2021, 3, 9)),
    ("2020-02-30", "B", None, 5.0, 6.0, 1, 1, 1, 1, T(2021, 3, 9)),        # not a calendar day
    (None, "B", None, 5.0, 6.0, 1, 1, 1, 1, T(2021, 3, 9)),                # missing date
]


@pytest.fixture()
def places_raw(spark):
    return spark.createDataFrame(PLACE_ROWS, RAW_SCHEMAS["geo_time_evolution"])


def test_current_rows_picks_latest_revision(places_raw):
    got = {(r.date, r.region, r.province): r for r in current_rows(places_raw, PLACE_FEED).collect()}
    assert set(got) == {(D(2021, 3, 7), "A", None), (D(2021, 3, 7), "A", "p"), (D(2021, 3, 8), "B", None)}
    a = got[(D(2021, 3, 7), "A", None)]
    assert (a.cases, a.new_cases, a.n_versions) == (12, 7, 2)
    p = got[(D(2021, 3, 7), "A", "p")]
    assert (p.cases, p.deaths, p.n_versions) == (4, None, 2)
    assert got[(D(2021, 3, 8), "B", None)].n_versions == 1


def test_current_rows_does_not_depend_on_partitioning(places_raw):
    one = sorted(map(tuple, current_rows(places_raw.coalesce(1), PLACE_FEED).collect()), key=str)
    many = sorted(map(tuple, current_rows(places_raw.repartition(7), PLACE_FEED).collect()), key=str)
    assert one == many


def test_area_feed_treats_nan_as_null(spark):
    # Made-up area reports for the test.
    rows = [("2021-01-01", "E1", "Ayr", 1, 7, float("nan"), T(2021, 1, 2)),
            ("2021-01-01", "E1", "Ayr", 1, 7, 1.0, T(2021, 1, 2))]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["local_uk"])
    r = current_rows(df, AREA_FEED).first()
    assert (r.weekly_average, r.n_versions) == (1.0, 2)
    nan_only = spark.createDataFrame(rows[:1], RAW_SCHEMAS["local_uk"])
    assert current_rows(nan_only, AREA_FEED).first().weekly_average is None


def test_quarantine_keeps_repeats_with_reason(places_raw):
    rows = quarantine_rows(places_raw, ["region", "province", "reported_at"]).collect()
    assert sorted(((r.date_text, r.reason) for r in rows), key=str) == sorted(
        [("2020-02-30", "bad date"), (None, "missing date")], key=str)


def test_align_series_and_violations(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, l bigint")
    right = spark.createDataFrame([("B", 20), ("C", 30), (None, 40)], "k string, r bigint")
    rows = sorted(align_series(left, right, ["k"]).collect(), key=str)
    assert len(rows) == 4 and (None, 3, 40) in [tuple(r) for r in rows]
    dup = spark.createDataFrame([("A", 1), ("A", 2)], "k string, l bigint")
    v = key_violations(dup, spark.createDataFrame([("B", 1)], "k string, r bigint"), ["k"]).collect()
    assert [tuple(r) for r in v] == [("left", "A", 2)]
    with pytest.raises(KeyViolation):
        align_series(dup, right, ["k"])


def test_join_boundaries_keeps_every_boundary(spark):
    b = spark.createDataFrame([("E1", "g1"), ("E2", "g2")], "lad19cd string, geometry string")
    f = spark.createDataFrame([("E1", 5), ("E9", 7)], "area_code string, weekly_cases bigint")
    got = {r.lad19cd: r.weekly_cases for r in join_boundaries(b, f).collect()}
    assert got == {"E1": 5, "E2": None}


def test_drill_down_by_name(spark):
    h = spark.createDataFrame([("Ayr", 1), (None, 2), ("Bute", 3)], "area_name string, v bigint")
    assert drill_down(h, spark.createDataFrame([(None,)], "area_name string")).count() == 0
    assert drill_down(h, spark.createDataFrame([("Ayr",), ("Ayr",)], "area_name string")).count() == 1


def test_sum_by_region_drops_null_keys(spark):
    df = spark.createDataFrame([("A", 3), ("A", 4), ("B", None), (None, 9)], "region string, value bigint")
    assert sorted(map(tuple, sum_by_region(df, ["region"]).collect())) == [("A", 7), ("B", 0)]


def test_rank_top_and_padded_max(spark):
    df = spark.createDataFrame([("d", "B", 5), ("d", "A", 5), ("d", "C", 9)], "date string, region string, value bigint")
    assert {r.region: r.rank for r in rank_regions(df, ["date"]).collect()} == {"C": 0, "A": 1, "B": 2}
    assert [r.region for r in top_regions(df, ["date"], k=2).orderBy("rank").collect()] == ["C", "A"]
    assert padded_max(df, ["date"]).first().axis_max == pytest.approx(10.8)


def test_select_metric_views(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "cases bigint, deaths bigint, new_cases bigint, new_deaths bigint")
    assert select_metric(df, "deaths", "new", keep=[]).first().value == 4
    with pytest.raises(ValueError):
        select_metric(df, "tests", "total")


def test_viewports(spark):
    df = spark.createDataFrame([(45.0, 35.0), (-170.0, -15.0), (None, 1.0)], "long double, lat double")
    got = sorted((r.long, r.viewport) for r in assign_viewports(df).collect())
    assert got == sorted([(45.0, "Worldwide"), (45.0, "Europe"), (45.0, "Africa"), (45.0, "Asia"),
                          (-170.0, "Worldwide")])
    assert filter_viewport(df, "Europe").count() == 1


def test_pruned_pick_equals_full_pick(places_raw):
    cols = ["date", "region", "province", "cases", "new_cases"]
    full = current_rows(places_raw, PLACE_FEED, with_versions=False).select(*cols)
    pruned = current_rows(places_raw, PLACE_FEED, with_versions=False, columns=["cases", "new_cases"]).select(*cols)
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, pruned.collect()), key=str)
    with pytest.raises(ValueError):
        current_rows(places_raw, PLACE_FEED, with_versions=True, columns=["cases"])


def test_current_rows_in_ranges_take_one_shuffle(spark, places_raw):
    """The same rows and counts, ready to be written by date, also for a key with most of the rows."""
    often = places_raw.where("date is not null").limit(1).crossJoin(spark.range(2000).select("id"))
    crowded = places_raw.unionByName(often.withColumn("cases", F.col("id") % 3).select(*places_raw.columns))
    for versions in (True, False):
        plain, dealt = (current_rows(crowded, PLACE_FEED, versions, in_ranges=r) for r in (False, True))
        assert sorted(map(str, plain.collect())) == sorted(map(str, dealt.select(*plain.columns).collect()))
        plan = dealt._jdf.queryExecution().executedPlan().toString().split("Union")[0]
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select((F.col("id") % 500).alias("key"), "id")
    dealt = current.in_key_ranges(rows, ["key"], lambda found: found)
    tasks = dealt.withColumn("task", F.spark_partition_id()).groupBy("key").agg(F.countDistinct("task").alias("n"))
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.count() == 1000
    assert tasks.where("n > 1").isEmpty()


def test_rows_are_read_once_where_no_key_is_crowded(spark):
    pick = lambda found: found.groupBy("key").agg(F.max("id").alias("id"))
    for key, crowded in ((F.col("id"), False), (F.when(F.col("id") % 2 == 0, F.col("id")), True)):
        rows = spark.range(5000).select(key.alias("key"), "id")
        dealt = current.in_key_ranges(rows, ["key"], pick)
        assert ("Union" in dealt._jdf.queryExecution().optimizedPlan().toString()) == crowded
        assert sorted(map(str, pick(dealt).collect())) == sorted(map(str, pick(rows).collect()))
    assert current.in_key_ranges(rows.limit(0), ["key"], pick).isEmpty()


def test_usual_spelling_of_a_day_is_not_dealt_out_with_its_rows(spark):
    raw = spark.createDataFrame([("2021-03-08", "A", 1), ("2021-3-8", "A", 1)], "date string, region string, cases long")
    spec = current.FeedSpec(key=("region",), figures=(), delivered="cases")
    assert [r.n_versions for r in current.current_rows(raw, spec, with_versions=True).collect()] == [2]
    plan = current.current_rows(raw, spec, with_versions=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "_date_text" not in plan
