import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotrends import functions as G
from geotrends.functions.dates import day_text_problem


def col_values(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_day_accepts_unpadded_and_rejects_bad(spark):
    got = col_values(spark, ["2021-01-05", "2021-1-5", "x", "2020-02-30", "15/06/2020", "20200615",
                             "2021-003-07", "", None, " 2021-01-05"], "x string", G.parse_day)
    d = dt.date(2021, 1, 5)
    assert got == [d, d, None, None, None, None, None, None, None, None]


def test_day_spellings_are_all_texts_of_a_day():
    assert G.day_spellings("2021-03-07") == ["2021-03-07", "2021-03-7", "2021-3-07", "2021-3-7"]
    assert G.day_spellings("2021-11-30") == ["2021-11-30"]


def test_day_text_problem_reasons(spark):
    got = col_values(spark, [None, "n/a", "2021-3-7"], "x string", day_text_problem)
    assert got == ["missing date", "bad date", None]


def test_parse_grouped_number(spark):
    got = col_values(spark, ["1,234,567", "950", None, " 98,200 ", "0", "n/a", "12.5", ""], "x string",
                     G.parse_grouped_number)
    assert got == [1234567, 950, None, 98200, 0, None, None, None]


def test_format_count_truncates_then_groups(spark):
    assert col_values(spark, [1234567.9, -5.0, None], "x double", G.format_count) == ["1,234,567", "-5", None]
    assert col_values(spark, [2252255573], "x bigint", G.format_count) == ["2,252,255,573"]


def test_truncated_rate_examples(spark):
    rows = [(7, 100000), (2, 3000), (-2, 3000), (5, None), (None, 10), (5, 0)]
    df = spark.createDataFrame(rows, "c bigint, p bigint")
    got = [r[0] for r in df.select(G.truncated_rate("c", "p")).collect()]
    assert got == [7, 66, -66, 0, 0, 0]


def test_log_size_examples(spark):
    got = col_values(spark, [100.0, 1.0, 0.0, -3.0, None, 0.5], "x double", G.log_size)
    assert [round(v, 6) for v in got] == [24.158858, 0.0, 0.0, 0.0, 0.0, -3.63627]


def test_linear_class_examples(spark):
    df = spark.createDataFrame([(v,) for v in [0, 9, 10, 69, 70]], "x bigint")
    assert [r[0] for r in df.select(G.linear_class("x", F.lit(0), F.lit(70))).collect()] == [0, 0, 1, 6, 6]
    one = spark.createDataFrame([(3,)], "x bigint")
    assert one.select(G.linear_class("x", F.lit(3), F.lit(3))).first()[0] == 6


def test_metric_label_and_format_date(spark):
    assert col_values(spark, ["new_cases", "total_vaccinations"], "x string", G.metric_label) == [
        "New Cases", "Total Vaccinations"]
    assert col_values(spark, [dt.date(2021, 7, 3)], "x date", G.format_date) == ["03/07/2021"]
    assert col_values(spark, [dt.date(2021, 7, 3)], "x date", lambda c: G.shift_days(c, -90)) == [
        dt.date(2021, 4, 4)]


def test_to_day_drops_time(spark):
    got = col_values(spark, [dt.datetime(2021, 3, 7, 23, 59)], "x timestamp_ntz", G.to_day)
    assert got == [dt.date(2021, 3, 7)]


def test_nan_to_null_and_fill(spark):
    assert col_values(spark, [float("nan"), 1.5, None], "x double", G.nan_to_null) == [None, 1.5, None]
    assert col_values(spark, [float("nan"), -1.9, None], "x double", G.fill_and_truncate) == [0, -1, 0]
