"""Expected-result SQL (DuckDB) for the jobs in :mod:`geotrends.plans.history`.

Each statement follows the definition day by day, where the job works with
differences between reports.
"""

from geotrends.plans.common_sql import CURRENT_PLACES_CTE, parse_day_sql, with_ctes

PLACE_REPORT_GAPS_SQL = with_ctes(CURRENT_PLACES_CTE, """
starts AS (SELECT region, province, MIN(date) AS lo FROM current_places GROUP BY region, province),
days AS (
  SELECT region, province,
    CAST(unnest(generate_series(lo, (SELECT MAX(date) FROM current_places), INTERVAL 1 DAY)) AS DATE) AS day
  FROM starts),
missing AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY region, province ORDER BY day) AS INTEGER) AS run
  FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM current_places p WHERE p.date = d.day AND p.region = d.region
                    AND p.province IS NOT DISTINCT FROM d.province)),
runs AS (
  SELECT region, province, MIN(day) AS first_missing, MAX(day) AS last_missing, CAST(COUNT(*) AS INTEGER) AS n_days
  FROM missing GROUP BY region, province, run)
""") + """
SELECT r.*, p.cases AS last_cases
FROM runs r JOIN current_places p ON p.region = r.region AND p.province IS NOT DISTINCT FROM r.province
  AND p.date = r.first_missing - 1
"""

REGION_TOTALS_AS_KNOWN_SQL = f"""
WITH src AS (
  SELECT * EXCLUDE (date), {parse_day_sql('date')} AS date, CAST(reported_at AS DATE) AS delivered
  FROM geo_time_evolution),
days AS (SELECT DISTINCT date, region, delivered AS known_on FROM src WHERE date IS NOT NULL),
known AS (
  SELECT s.*, k.known_on,
    row_number() OVER (PARTITION BY s.date, s.region, s.province, k.known_on
      ORDER BY reported_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST,
        new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
  FROM days k JOIN src s ON s.date = k.date AND s.region = k.region AND s.delivered <= k.known_on)
SELECT date, region, known_on,
  CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
  CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases, CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS new_deaths,
  COUNT(*) AS n_places
FROM known WHERE rn = 1
GROUP BY date, region, known_on
"""

BUILD_WORLD_SERIES_SQL = with_ctes(CURRENT_PLACES_CTE, """
days AS (
  SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS day FROM current_places),
held AS (
  SELECT day, region, province,
    arg_max(cases, date) FILTER (WHERE cases IS NOT NULL) AS cases,
    arg_max(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths
  FROM days JOIN current_places ON date <= day GROUP BY day, region, province),
totals AS (
  SELECT day, CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths
  FROM held GROUP BY day)
""") + """
SELECT day AS date, cases, deaths, cases - lag(cases, 1, 0) OVER (ORDER BY day) AS new_cases,
       deaths - lag(deaths, 1, 0) OVER (ORDER BY day) AS new_deaths
FROM totals
"""
