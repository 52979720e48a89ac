"""Expected results of the derived tables and the audit, as DuckDB SQL over the raw tables."""

from geotrends.plans import history_sql, ingest_sql, quality_sql
from geotrends.plans.common_sql import CURRENT_AREAS_CTE, CURRENT_PLACES_CTE, parse_day_sql, with_ctes

UNIFY_REGION_NAMES_SQL = with_ctes(CURRENT_PLACES_CTE, r"""
spelled AS (SELECT *, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS form FROM current_places),
names AS (
  SELECT form, region AS name FROM (SELECT form, region, count(*) AS n FROM spelled GROUP BY ALL) c
  QUALIFY row_number() OVER (PARTITION BY form ORDER BY n DESC, region) = 1)
""") + """
SELECT date, name AS region, province, lat, long, cases, deaths, new_cases, new_deaths, reported_at
FROM spelled JOIN names USING (form)
QUALIFY row_number() OVER (PARTITION BY date, name, province ORDER BY reported_at DESC NULLS LAST, cases DESC NULLS LAST,
  deaths DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST) = 1
"""

BUILD_AREA_WEEKLY_FIGURES_SQL = with_ctes(CURRENT_AREAS_CTE) + """
SELECT date, area_code, area_name, new_cases, CAST(sum(new_cases) OVER week AS BIGINT) AS weekly_cases,
  sum(new_cases) OVER week / 7 AS weekly_average
FROM current_areas WINDOW week AS (PARTITION BY area_code ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def _conflicts(feed: str, figures: str) -> str:
    rows = f"SELECT DISTINCT {parse_day_sql('date')} AS d, continent, {figures} FROM {feed} WHERE {parse_day_sql('date')} IS NOT NULL"
    return f"SELECT d FROM ({rows}) r GROUP BY d, continent HAVING count(*) > 1"


_NO_SHAPE = "coalesce(CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END NOT IN ('Polygon', 'MultiPolygon'), true)"
_FOUND = [
    ("geo_time_evolution", "quarantine_place_rows", ingest_sql.QUARANTINE_PLACE_ROWS_SQL),
    ("geo_time_evolution", "place_running_total_check", quality_sql.PLACE_RUNNING_TOTAL_CHECK_SQL),
    ("geo_time_evolution", "place_report_gaps", history_sql.PLACE_REPORT_GAPS_SQL),
    ("geo_time_evolution", "region_spelling_variants", quality_sql.REGION_SPELLING_VARIANTS_SQL),
    ("local_uk", "quarantine_area_rows", ingest_sql.QUARANTINE_AREA_ROWS_SQL),
    ("local_uk", "area_weekly_check", quality_sql.AREA_WEEKLY_CHECK_SQL),
    ("local_uk", "area_reporting_lag", quality_sql.AREA_REPORTING_LAG_SQL),
    ("local_uk", "area_name_collisions", quality_sql.AREA_NAME_COLLISIONS_SQL),
    ("local_uk", "unmatched_areas", quality_sql.UNMATCHED_AREAS_SQL),
    ("local_authority_populations", "population_conflicts", ingest_sql.POPULATION_CONFLICTS_SQL),
    ("la_districts_dec19", "invalid_geometry", f"SELECT 1 FROM la_districts_dec19 WHERE {_NO_SHAPE}"),
    ("land_polygons", "invalid_geometry", f"SELECT 1 FROM land_polygons WHERE {_NO_SHAPE}"),
    ("global_by_day", "repeated_date", f"SELECT {parse_day_sql('date')} AS d FROM global_by_day WHERE d IS NOT NULL GROUP BY d HAVING count(*) > 1"),
    ("continents_by_day", "conflicting_key", _conflicts("continents_by_day", "cases, deaths, new_cases, new_deaths")),
    ("vaccinations_by_continent_by_day", "conflicting_key", _conflicts("vaccinations_by_continent_by_day", "total_vaccinations, daily_vaccinations")),
]

AUDIT_SOURCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{source}' AS source, '{check}' AS check_name, count(*) AS n_found, "
    f"'{check}' IN ('repeated_date', 'conflicting_key') AND count(*) > 0 AS blocks_refresh FROM ({sql}) f{i}"
    for i, (source, check, sql) in enumerate(_FOUND))
