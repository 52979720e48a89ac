from geotrends.operators.current import current_rows
from geotrends.plans.common_sql import CURRENT_PLACES_CTE, with_ctes

CURRENT_SQL = with_ctes(CURRENT_PLACES_CTE) + (
    "SELECT date, region, province, lat, long, cases, deaths, new_cases, new_deaths, reported_at FROM current_places")


def test_upsert_job_actions(spark, small):
    from geotrends.plans.upsert import upsert_place_revisions_job

    counts = {r.action: r["count"] for r in upsert_place_revisions_job(spark, small).groupBy("action").count().collect()}
    assert set(counts) <= {"insert", "update", "keep"}
    assert counts.get("insert", 0) > 0 and counts.get("keep", 0) > 0
