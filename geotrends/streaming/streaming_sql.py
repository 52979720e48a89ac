"""Expected-result SQL (DuckDB) for the streaming jobs: after all input, each equals a batch result."""

from geotrends.plans.common_sql import CURRENT_AREAS_CTE, CURRENT_PLACES_CTE, with_ctes
from geotrends.plans.ingest_sql import QUARANTINE_PLACE_ROWS_SQL
from geotrends.plans.local_area_sql import AREA_RATES_SQL
from geotrends.plans.summary_sql import HEADLINE_SUMMARY_SQL, INGEST_CONTINENT_SERIES_SQL
from geotrends.plans.time_view_sql import (
    LOCATION_FRAMES_ALL_VIEWS_SQL,
    REGION_DAILY_TOTALS_SQL,
    REGION_LEADERBOARD_SQL,
)

STREAM_PLACE_CURRENT_SQL = with_ctes(CURRENT_PLACES_CTE) + """
SELECT date, region, province, lat, long, cases, deaths, new_cases, new_deaths, reported_at FROM current_places
"""

STREAM_AREA_CURRENT_SQL = with_ctes(CURRENT_AREAS_CTE) + """
SELECT date, area_code, area_name, new_cases, weekly_cases, weekly_average, reported_at FROM current_areas
"""

STREAM_PLACE_QUARANTINE_SQL = QUARANTINE_PLACE_ROWS_SQL
STREAM_REGION_TOTALS_SQL = REGION_DAILY_TOTALS_SQL
STREAM_REGION_LEADERBOARD_SQL = REGION_LEADERBOARD_SQL
STREAM_AREA_RATES_SQL = AREA_RATES_SQL
STREAM_CONTINENT_ALIGNED_SQL = INGEST_CONTINENT_SERIES_SQL
STREAM_HEADLINE_SQL = HEADLINE_SUMMARY_SQL
STREAM_LOCATION_FRAMES_SQL = LOCATION_FRAMES_ALL_VIEWS_SQL
