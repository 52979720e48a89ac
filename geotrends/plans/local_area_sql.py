"""Expected-result SQL (DuckDB) for the local-area jobs in :mod:`geotrends.plans.local_area`."""

from geotrends.plans.common_sql import CURRENT_AREAS_CTE, POPULATIONS_CTE, with_ctes

# Whole rate per 100,000: multiply first, as doubles; truncate; 0 when missing or population 0.
_RATE = ("CASE WHEN {p} = 0 OR {p} IS NULL OR {w} IS NULL THEN 0 "
         "ELSE CAST(trunc(100000.0 * CAST({w} AS DOUBLE) / CAST({p} AS DOUBLE)) AS BIGINT) END")

_AREA_RATES = f"""
facts AS (SELECT * FROM current_areas WHERE date = (SELECT MAX(date) FROM current_areas)),
joined AS (
  SELECT b.lad19cd, b.lad19nm, f.area_name, f.date, f.new_cases, f.weekly_cases, p.population, b.geometry,
         {_RATE.format(p='p.population', w='f.weekly_cases')} AS cases_per_pop
  FROM la_districts_dec19 b
  LEFT JOIN facts f ON b.lad19cd = f.area_code
  LEFT JOIN populations p ON f.area_code = p.code),
rates AS (
  SELECT lad19cd, lad19nm, area_name, date, new_cases, weekly_cases, population, cases_per_pop,
    CAST(CASE WHEN (SELECT MAX(cases_per_pop) FROM joined) = (SELECT MIN(cases_per_pop) FROM joined) THEN 6
         ELSE LEAST(6, floor(7.0 * (cases_per_pop - (SELECT MIN(cases_per_pop) FROM joined))
              / ((SELECT MAX(cases_per_pop) FROM joined) - (SELECT MIN(cases_per_pop) FROM joined)))) END
         AS INTEGER) AS rate_class,
    geometry
  FROM joined)
"""

AREA_RATES_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _AREA_RATES) + "SELECT * FROM rates"

AREA_RATE_EXTENT_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _AREA_RATES) + """
SELECT MIN(cases_per_pop) AS lo, MAX(cases_per_pop) AS hi, COUNT(*) AS n_rows FROM rates
"""

_HISTORY = f"""
history AS (
  SELECT a.area_code, a.area_name, a.date, a.weekly_cases, p.population,
         {_RATE.format(p='p.population', w='a.weekly_cases')} AS cases_per_pop
  FROM current_areas a LEFT JOIN populations p ON a.area_code = p.code)
"""

AREA_RATE_HISTORY_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _HISTORY) + "SELECT * FROM history"

AREA_OWN_LATEST_RATES_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _HISTORY) + """
SELECT area_code, area_name, date, weekly_cases, population, cases_per_pop
FROM (SELECT *, MAX(date) OVER (PARTITION BY area_code) AS last FROM history) t
WHERE date = last
"""

AREA_TREND_ALL_AREAS_SQL = with_ctes(CURRENT_AREAS_CTE) + """
SELECT area_code, area_name, date, new_cases, weekly_average
FROM (SELECT *, MAX(date) OVER (PARTITION BY area_code) AS last FROM current_areas) t
WHERE date >= last - 90
"""

AREA_TREND_SQL = with_ctes(CURRENT_AREAS_CTE, """
chosen AS (SELECT MIN(area_name) AS name FROM current_areas
           WHERE date = (SELECT MAX(date) FROM current_areas)),
named AS (SELECT * FROM current_areas WHERE area_name = (SELECT name FROM chosen))
""") + """
SELECT area_name, area_code, date, new_cases, weekly_average
FROM named WHERE date >= (SELECT MAX(date) FROM named) - 90
"""

AREA_DRILL_DOWN_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _AREA_RATES, """
picks AS (SELECT DISTINCT lad19cd AS selected_code, area_name FROM rates WHERE area_name IS NOT NULL),
named AS (
  SELECT a.*, MAX(a.date) OVER (PARTITION BY a.area_name) AS last
  FROM current_areas a WHERE a.area_name IN (SELECT area_name FROM picks))
""") + """
SELECT p.selected_code, n.area_name, n.area_code, n.date, n.new_cases, n.weekly_average
FROM picks p JOIN named n ON p.area_name = n.area_name
WHERE n.date >= n.last - 90
"""

EXPORT_AREA_FEATURES_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _AREA_RATES) + """
SELECT lad19cd AS id, 'Feature' AS type, json_extract_string(geometry, '$.type') AS geometry_type,
       area_name, strftime(date, '%Y-%m-%d') AS date, cases_per_pop, rate_class, 8 AS n_properties
FROM rates
"""

LOCAL_AREA_TAB_REFRESH_SQL = with_ctes(CURRENT_AREAS_CTE, POPULATIONS_CTE, _AREA_RATES, """
chosen AS (SELECT MIN(area_name) AS name FROM current_areas
           WHERE date = (SELECT MAX(date) FROM current_areas)),
named AS (SELECT * FROM current_areas WHERE area_name = (SELECT name FROM chosen))
""") + """
SELECT 'area_rates' AS output, COUNT(*) AS n_rows FROM rates
UNION ALL SELECT 'area_features', COUNT(*) FROM rates
UNION ALL SELECT 'area_trend', COUNT(*) FROM named WHERE date >= (SELECT MAX(date) FROM named) - 90
"""
