import datetime as dt
import json
import os
from pyspark.sql import types as T
from geotrends.plans.quality_sql import REGION_SPELLING_VARIANTS_SQL
from geotrends.plans.time_view import region_leaderboard_job
from geotrends.plans.time_view_sql import REGION_LEADERBOARD_SQL
from geotrends.sources import scan_boundaries, scan_csv, write_features, write_table
from geotrends.sources.sinks import rewrite_partitions


def test_scan_csv_binds_by_header_and_reads_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    # Made-up rows for the test, with columns out of order and an extra column.
    with open(path, "w") as f:
        f.write("extra,cases,date,region\n")
        f.write("x,12.0,2021-1-5,A\n")
        f.write("x,NA,2021-01-06,B\n")
        f.write("x,NaN,2021-01-07,C\n")
        f.write("x,,2021-01-08,D\n")
    schema = T.StructType([
        T.StructField("date", T.DateType()), T.StructField("region", T.StringType()),
        T.StructField("cases", T.LongType()), T.StructField("deaths", T.LongType()),
    ])
    rows = scan_csv(spark, path, schema).orderBy("region").collect()
    assert [r.cases for r in rows] == [12, None, None, None]
    assert rows[0].date == dt.date(2021, 1, 5)
    assert all(r.deaths is None for r in rows)


def test_scan_csv_reads_standard_quoting_and_keeps_text(spark, scratch):
    path = os.path.join(scratch, "areas.csv")
    # Made-up rows: doubled quotes, commas, GeoJSON in a cell, and words that look like missing values.
    with open(path, "w") as f:
        f.write('code,name,population\n')
        f.write('E1,"The ""Old"" Town, North","1,234"\n')
        f.write('NA,n/a,NA\n')
        f.write('"{""type"":""Polygon"",""coordinates"":[[[0,1]]]}", x ,\n')
    text = T.StructType([T.StructField(n, T.StringType()) for n in ("code", "name", "population")])
    rows = {r.code: (r.name, r.population) for r in scan_csv(spark, path, text).collect()}
    assert rows == {"E1": ('The "Old" Town, North', "1,234"), "NA": ("n/a", "NA"),
                    '{"type":"Polygon","coordinates":[[[0,1]]]}': (" x ", None)}


def test_features_round_trip(spark, scratch):
    polygon = '{"type":"Polygon","coordinates":[[[0.5,50.0],[1.0,50.0],[0.5,51.0],[0.5,50.0]]]}'
    multi = '{"type":"MultiPolygon","coordinates":[[[[2.0,50.0],[3.0,50.0],[2.0,51.0],[2.0,50.0]]]]}'
    df = spark.createDataFrame(
        [("E1", "Ayr", 7, dt.date(2021, 3, 7), polygon), ("E2", None, None, None, multi)],
        "code string, name string, rate bigint, date date, geometry string",
    )
    out = os.path.join(scratch, "features")
    write_features(df, out, geometry="geometry", id_col="code")
    lines = [r.value for r in spark.read.text(out).collect()]
    features = {f["id"]: f for f in map(json.loads, lines)}
    assert features["E2"]["properties"] == {"name": None, "rate": None, "date": None}
    assert features["E1"]["properties"]["date"] == "2021-03-07"
    assert features["E1"]["geometry"] == json.loads(polygon)
    back = {r.id: r for r in scan_boundaries(spark, out, ["name", "rate"]).collect()}
    assert json.loads(back["E2"].geometry) == json.loads(multi)
    assert back["E1"].name == "Ayr" and back["E2"].name is None


def test_write_table_replaces_whole(spark, scratch):
    out = os.path.join(scratch, "t")
    write_table(spark.range(5), out)
    write_table(spark.range(2), out)
    assert spark.read.parquet(out).count() == 2


def test_rewrite_partitions_touches_only_given_dates(spark, scratch):
    out = os.path.join(scratch, "t")
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 1), (dt.date(2021, 1, 2), 2)], "date date, v bigint")
    write_table(df, out, ["date"])
    change = spark.createDataFrame([(dt.date(2021, 1, 2), 20)], "date date, v bigint")
    rewrite_partitions(change, out, ["date"], os.path.join(scratch, "staging"))
    got = {r.date: r.v for r in spark.read.parquet(out).collect()}
    assert got == {dt.date(2021, 1, 1): 1, dt.date(2021, 1, 2): 20}
    assert not os.path.exists(os.path.join(scratch, "staging"))
