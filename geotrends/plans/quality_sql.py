"""Expected-result SQL (DuckDB) for the data-quality jobs in :mod:`geotrends.plans.quality`."""

from geotrends.plans.common_sql import (
    CURRENT_AREAS_CTE,
    CURRENT_PLACES_CTE,
    POPULATIONS_CTE,
    WORLD_CTE,
    parse_day_sql,
    with_ctes,
)

PLACE_RUNNING_TOTAL_CHECK_SQL = with_ctes(CURRENT_PLACES_CTE, """
prev AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(cases) OVER w AS prev_cases, lag(deaths) OVER w AS prev_deaths
  FROM current_places WINDOW w AS (PARTITION BY region, province ORDER BY date)),
checks AS (
  SELECT region, province, date, 'cases' AS metric, prev_date, prev_cases + new_cases AS expected,
         cases AS actual FROM prev
  UNION ALL
  SELECT region, province, date, 'deaths', prev_date, prev_deaths + new_deaths, deaths FROM prev)
""") + """
SELECT * FROM checks
WHERE prev_date IS NOT NULL AND expected IS NOT NULL AND actual IS NOT NULL AND expected <> actual
"""

AREA_WEEKLY_CHECK_SQL = with_ctes(CURRENT_AREAS_CTE, """
framed AS (
  SELECT area_code, date, weekly_cases, weekly_average,
    SUM(new_cases) OVER w AS s, COUNT(new_cases) OVER w AS n
  FROM (SELECT *, date - DATE '1970-01-01' AS day_no FROM current_areas) a
  WINDOW w AS (PARTITION BY area_code ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW))
""") + """
SELECT area_code, date, 'weekly_cases' AS issue, CAST(s AS DOUBLE) AS expected,
       CAST(weekly_cases AS DOUBLE) AS actual
FROM framed WHERE n = 7 AND weekly_cases IS NOT NULL AND weekly_cases <> s
UNION ALL
SELECT area_code, date, 'weekly_average', CAST(s AS DOUBLE) / 7.0, weekly_average
FROM framed WHERE n = 7 AND weekly_average IS NOT NULL AND abs(weekly_average - CAST(s AS DOUBLE) / 7.0) > 1e-6
"""

AREA_REPORTING_LAG_SQL = with_ctes(CURRENT_AREAS_CTE) + """
SELECT area_code, area_name, date AS last_date,
       CAST((SELECT MAX(date) FROM current_areas) - date AS INTEGER) AS days_behind
FROM (SELECT *, MAX(date) OVER (PARTITION BY area_code) AS last FROM current_areas) t
WHERE date = last AND date < (SELECT MAX(date) FROM current_areas)
"""

UNMATCHED_AREAS_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, """
codes AS (
  SELECT area_code AS code, 1 AS r, 0 AS p, 0 AS b FROM current_areas
  UNION ALL SELECT code, 0, 1, 0 FROM populations
  UNION ALL SELECT lad19cd, 0, 0, 1 FROM la_districts_dec19),
flags AS (
  SELECT code, MAX(r) = 1 AS has_reports, MAX(p) = 1 AS has_population, MAX(b) = 1 AS has_boundary
  FROM codes GROUP BY code)
""") + "SELECT * FROM flags WHERE NOT (has_reports AND has_population AND has_boundary)"

AREA_NAME_COLLISIONS_SQL = """
SELECT area_name, COUNT(*) AS n_codes, list_sort(list(area_code)) AS codes
FROM (SELECT DISTINCT area_name, area_code FROM local_uk) t
GROUP BY area_name HAVING COUNT(*) > 1
"""

REGION_SPELLING_VARIANTS_SQL = r"""
SELECT form, COUNT(*) AS n_spellings, list_sort(list(region)) AS spellings, CAST(SUM(n) AS BIGINT) AS n_rows
FROM (SELECT region, COUNT(*) AS n, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS form
      FROM geo_time_evolution GROUP BY region) t
GROUP BY form HAVING COUNT(*) > 1
"""

PLACE_REVISION_LOG_SQL = f"""
SELECT d AS date, region, province, COUNT(*) AS n_versions,
       MIN(reported_at) AS first_reported_at, MAX(reported_at) AS last_reported_at
FROM (SELECT DISTINCT *, {parse_day_sql('date')} AS d FROM geo_time_evolution) t
WHERE d IS NOT NULL
GROUP BY d, region, province HAVING COUNT(*) > 1
"""

PLACE_REPORT_LATENESS_SQL = f"""
SELECT CAST(reported_at AS DATE) AS delivery_date,
       CAST(CAST(reported_at AS DATE) - d AS INTEGER) AS lateness_days, COUNT(*) AS n_rows
FROM (SELECT reported_at, {parse_day_sql('date')} AS d FROM geo_time_evolution) t
WHERE d IS NOT NULL
GROUP BY 1, 2
"""

SERIES_DATE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS n_dates "
    f"FROM (SELECT {parse_day_sql('date')} AS d FROM {t}) x WHERE d IS NOT NULL"
    for t in ["geo_time_evolution", "local_uk", "global_by_day", "continents_by_day",
              "vaccinations_by_continent_by_day"]
)

GLOBAL_DETAIL_RECONCILIATION_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE, """
sums AS (SELECT date, CAST(SUM(cases) AS BIGINT) AS place_cases, CAST(SUM(deaths) AS BIGINT) AS place_deaths
         FROM current_places GROUP BY date)
""") + """
SELECT COALESCE(w.date, s.date) AS date, w.cases AS global_cases, w.deaths AS global_deaths,
       s.place_cases, s.place_deaths, w.cases - s.place_cases AS case_gap
FROM world w FULL OUTER JOIN sums s ON w.date = s.date
"""
