"""Approximate jobs checked against brute-force answers within their allowed error."""

import math

from pyspark.sql import functions as F

from geotrends.plans.inputs import current_places
from geotrends.plans.time_view import approx_reporting_places_job


def test_reporting_places_within_five_percent(spark, small):
    approx = {r.date: r.n_places for r in approx_reporting_places_job(spark, small).collect()}
    exact = {
        r.date: r.n
        for r in current_places(spark, small)
        .groupBy("date").agg(F.count_distinct(F.struct("region", "province")).alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
