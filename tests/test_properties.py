"""Property tests: the Spark operators against small brute-force answers."""

import datetime as dt
import math
import os
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotrends.functions.dates import parse_day
from geotrends.functions.numbers import linear_class, parse_grouped_number, truncated_rate
from geotrends.operators.current import PLACE_FEED, current_rows
from geotrends.operators.ranking import rank_regions
from geotrends.sources.tables import RAW_SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

count = st.one_of(st.none(), st.integers(-5, 5))
report = st.tuples(
    st.sampled_from(["2021-03-07", "2021-3-7", "2021-03-08", "bad"]),
    st.sampled_from(["A", "B"]),
    st.sampled_from([None, "p"]),
    count, count, count, count,
    st.integers(0, 3),
)


def _key_order(row):
    # Greatest first: delivery time, then figures with nulls lowest.
    return tuple((v is not None, v if v is not None else 0) for v in (row[9], row[5], row[6], row[7], row[8]))


@SETTINGS
@given(st.lists(report, min_size=1, max_size=12))
def test_current_row_is_the_greatest_revision(spark, reports):
    rows = [(d, r, p, 1.0, 2.0, c, de, nc, nd, dt.datetime(2021, 3, 9, h)) for d, r, p, c, de, nc, nd, h in reports]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["geo_time_evolution"])
    got = {(x.date, x.region, x.province): (x.cases, x.deaths, x.new_cases, x.new_deaths, x.reported_at, x.n_versions)
           for x in current_rows(df, PLACE_FEED).collect()}
    groups = {}
    for row in rows:
        if row[0] == "bad":
            continue
        key = (dt.date(2021, 3, 7 if row[0] != "2021-03-08" else 8), row[1], row[2])
        groups.setdefault(key, set()).add(row)
    assert set(got) == set(groups)
    for key, members in groups.items():
        best = max(members, key=_key_order)
        assert got[key][:5] == (best[5], best[6], best[7], best[8], best[9])
        assert got[key][5] == len(members)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.text("abc", min_size=1, max_size=3),
                          st.integers(0, 5)), min_size=1, max_size=15, unique_by=lambda t: (t[0], t[1])))
def test_ranks_are_contiguous(spark, rows):
    df = spark.createDataFrame(rows, "date string, region string, value bigint")
    ranked = rank_regions(df, ["date"]).collect()
    for d in {r.date for r in ranked}:
        ranks = sorted(r["rank"] for r in ranked if r.date == d)
        assert ranks == list(range(len(ranks)))


def _python_day(text):
    """The date rule in plain Python: y-m-d, 4-digit year, 1-2 digit month and day, a real day."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


day_text = st.one_of(
    st.builds(lambda y, m, d, pm, pd: f"{y:04d}-{m:0{pm}d}-{d:0{pd}d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from([1, 2, 3]), st.sampled_from([1, 2, 3])),
    st.text("0123456789-/ ", max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(day_text, min_size=1, max_size=30))
def test_parse_day_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [_python_day(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.booleans(), st.booleans()), min_size=1, max_size=20))
def test_grouped_numbers_parse_back(spark, items):
    texts = [(f"{n:,}" if grouped else str(n)) + ("  " if padded else "") for n, grouped, padded in items]
    df = spark.createDataFrame([(" " + t if padded else t,) for t, (_, _, padded) in zip(texts, items)], "t string")
    assert [r[0] for r in df.select(parse_grouped_number("t")).collect()] == [n for n, _, _ in items]


def _python_rate(count, population):
    """Whole weekly rate per 100,000: multiply first, as floats; truncate toward zero; 0 when missing."""
    if count is None or population is None or population == 0:
        return 0
    return int(100000.0 * float(count) / float(population))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**6, 10**7)),
                          st.one_of(st.none(), st.integers(0, 10**7))), min_size=1, max_size=30))
def test_truncated_rate_matches_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "c bigint, p bigint")
    assert [r[0] for r in df.select(truncated_rate("c", "p")).collect()] == [_python_rate(c, p) for c, p in pairs]


@SETTINGS
@given(st.lists(st.integers(-500, 5000), min_size=1, max_size=30))
def test_rate_classes_match_plain_python(spark, values):
    lo, hi = min(values), max(values)
    want = [6 if hi == lo else min(6, math.floor(7.0 * (v - lo) / (hi - lo))) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(linear_class("v", F.lit(lo), F.lit(hi), 7)).collect()]
    assert got == want
