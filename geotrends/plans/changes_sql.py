"""Expected change log of place deliveries, as DuckDB SQL over the raw table."""

from geotrends.plans.common_sql import parse_day_sql

# For every key and delivery day, the current row among all rows up to that day and before it.
DELIVERY_CHANGE_LOG_SQL = f"""
WITH src AS (
  SELECT *, {parse_day_sql('date')} AS d, CAST(reported_at AS DATE) AS delivery_date FROM geo_time_evolution
  WHERE {parse_day_sql('date')} IS NOT NULL),
days AS (SELECT DISTINCT d, region, province, delivery_date FROM src),
known AS (
  SELECT k.d, k.region, k.province, k.delivery_date, s.delivery_date < k.delivery_date AS before,
    s.cases, s.deaths, s.new_cases, s.new_deaths, s.reported_at
  FROM days k JOIN src s ON k.d = s.d AND k.region = s.region AND k.province IS NOT DISTINCT FROM s.province
    AND s.delivery_date <= k.delivery_date),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY d, region, province, delivery_date, before ORDER BY reported_at DESC,
    cases DESC NULLS LAST, deaths DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn FROM known)
SELECT n.delivery_date, n.d AS date, n.region, n.province, CASE WHEN o.d IS NULL THEN 'insert' ELSE 'update' END AS action,
  o.cases AS old_cases, n.cases, o.deaths AS old_deaths, n.deaths, o.new_cases AS old_new_cases, n.new_cases,
  o.new_deaths AS old_new_deaths, n.new_deaths
FROM ranked n LEFT JOIN ranked o ON o.rn = 1 AND o.before AND n.d = o.d AND n.region = o.region
  AND n.province IS NOT DISTINCT FROM o.province AND n.delivery_date = o.delivery_date
WHERE n.rn = 1 AND NOT n.before
"""
