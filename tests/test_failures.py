import pytest

from geotrends.operators.joins import KeyViolation
from geotrends.plans import ingest
from geotrends.sources.sinks import path_exists
from geotrends.sources.tables import RAW_SCHEMAS


def test_world_series_fails_on_repeated_date(spark, scratch):
    # Made-up world rows for the test: one date spelled two ways.
    rows = [("2021-03-07", 1, 1, 1, 1, None, None, None, None),
            ("2021-3-7", 2, 2, 2, 2, None, None, None, None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["global_by_day"])
    with pytest.raises(KeyViolation):
        ingest.ingest_global_series(raw, scratch + "/world")
    assert not path_exists(spark, scratch + "/world")


def test_exact_repeats_do_not_fail_alignment(spark, small):
    cases, vaccinations = ingest.continent_sides(spark, small)
    assert ingest.aligned_continents(cases, vaccinations).count() > 0
