"""Expected-result SQL (DuckDB) for the time-view jobs in :mod:`geotrends.plans.time_view`.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns with its default
arguments.  Tests run both and compare.
"""

from geotrends.plans.common_sql import CURRENT_PLACES_CTE, WORLD_CTE, parse_day_sql, with_ctes

_PLACE_DAYS = f"place_days AS (SELECT DISTINCT {parse_day_sql('date')} AS date FROM geo_time_evolution " \
              f"WHERE {parse_day_sql('date')} IS NOT NULL)"

_VIEWPORTS = """
viewports(viewport, x0, x1, y0, y1) AS (VALUES
  ('Worldwide', -200.0, 200.0, -100.0, 100.0), ('Europe', -30.0, 50.0, 30.0, 70.0),
  ('North America', -175.0, -15.0, 0.0, 80.0), ('South America', -140.0, 10.0, -60.0, 15.0),
  ('Africa', -55.0, 105.0, -40.0, 40.0), ('Asia', 40.0, 140.0, -5.0, 45.0),
  ('Oceania', 80.0, 200.0, -55.0, 5.0))
"""

_SIZE = "CASE WHEN {v} > 0 THEN 0.5 * (ln({v}) / ln(1.1)) ELSE 0.0 END"

_REGION_TOTALS = """
region_totals AS (
  SELECT date, region,
    CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
    CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases,
    CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS new_deaths, COUNT(*) AS n_places
  FROM current_places GROUP BY date, region)
"""

REGION_DAILY_TOTALS_SQL = with_ctes(CURRENT_PLACES_CTE, _REGION_TOTALS) + "SELECT * FROM region_totals"

REGION_LEADERBOARD_SQL = with_ctes(CURRENT_PLACES_CTE, _REGION_TOTALS) + """
SELECT date, region, value, rank, CAST(MAX(value) OVER (PARTITION BY date) AS DOUBLE) * 1.2 AS axis_max
FROM (
  SELECT date, region, cases AS value,
         row_number() OVER (PARTITION BY date ORDER BY cases DESC, region ASC) - 1 AS rank
  FROM region_totals) t
WHERE rank < 11
"""

REGION_RANK_ALL_SQL = with_ctes(CURRENT_PLACES_CTE, _REGION_TOTALS) + """
SELECT date, region, cases AS value,
       row_number() OVER (PARTITION BY date ORDER BY cases DESC, region ASC) - 1 AS rank
FROM region_totals
"""

REGION_LEADERBOARD_ALL_VIEWS_SQL = with_ctes(CURRENT_PLACES_CTE, _REGION_TOTALS, """
views AS (
  SELECT 'cases' AS view, date, region, cases AS value FROM region_totals
  UNION ALL SELECT 'deaths', date, region, deaths FROM region_totals
  UNION ALL SELECT 'new_cases', date, region, new_cases FROM region_totals
  UNION ALL SELECT 'new_deaths', date, region, new_deaths FROM region_totals)
""") + """
SELECT view, date, region, value, rank,
       CAST(MAX(value) OVER (PARTITION BY view, date) AS DOUBLE) * 1.2 AS axis_max
FROM (SELECT *, row_number() OVER (PARTITION BY view, date ORDER BY value DESC, region ASC) - 1 AS rank
      FROM views) t
WHERE rank < 11
"""

LOCATION_FRAMES_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE) + f"""
SELECT p.date, region, province, lat, long, p.cases AS value, {_SIZE.format(v='p.cases')} AS size,
       w.cases AS global_cases, w.deaths AS global_deaths
FROM current_places p LEFT JOIN world w ON p.date = w.date
"""

LOCATION_FRAMES_ALL_VIEWS_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE, """
views AS (
  SELECT 'cases' AS view, date, region, province, lat, long, cases AS value FROM current_places
  UNION ALL SELECT 'deaths', date, region, province, lat, long, deaths FROM current_places
  UNION ALL SELECT 'new_cases', date, region, province, lat, long, new_cases FROM current_places
  UNION ALL SELECT 'new_deaths', date, region, province, lat, long, new_deaths FROM current_places)
""") + f"""
SELECT v.view, v.date, region, province, lat, long, v.value, {_SIZE.format(v='v.value')} AS size,
       w.cases AS global_cases, w.deaths AS global_deaths
FROM views v LEFT JOIN world w ON v.date = w.date
"""

OPENING_FRAME_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE) + f"""
SELECT p.date, region, province, lat, long, p.cases AS value, {_SIZE.format(v='p.cases')} AS size,
       w.cases AS global_cases, w.deaths AS global_deaths
FROM current_places p LEFT JOIN world w ON p.date = w.date
WHERE p.date = (SELECT MIN(date) FROM current_places)
"""

VIEWPORT_MEMBERSHIP_SQL = with_ctes(CURRENT_PLACES_CTE, _VIEWPORTS) + """
SELECT DISTINCT region, province, lat, long, viewport
FROM current_places JOIN viewports
  ON long BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1
"""

VIEWPORT_TOTALS_SQL = with_ctes(CURRENT_PLACES_CTE, _VIEWPORTS) + """
SELECT viewport, date,
  CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS cases, CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
  CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases,
  CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS new_deaths, COUNT(*) AS n_places
FROM current_places JOIN viewports ON long BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1
GROUP BY viewport, date
"""

VIEWPORT_REGION_LEADERBOARD_SQL = with_ctes(CURRENT_PLACES_CTE, _VIEWPORTS, """
inside AS (
  SELECT viewport, date, region, CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS value
  FROM current_places JOIN viewports ON long BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1
  GROUP BY viewport, date, region)
""") + """
SELECT * FROM (
  SELECT viewport, date, region, value,
         row_number() OVER (PARTITION BY viewport, date ORDER BY value DESC, region ASC) - 1 AS rank
  FROM inside) t
WHERE rank < 11
"""

GLOBAL_TOTALS_BY_FRAME_DATE_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE) + """
SELECT d.date, w.cases AS global_cases, w.deaths AS global_deaths
FROM (SELECT DISTINCT date FROM current_places) d LEFT JOIN world w ON d.date = w.date
"""

PLAYBACK_SEQUENCE_SQL = with_ctes(_PLACE_DAYS) + """
SELECT date,
  CASE WHEN date + 1 < (SELECT MAX(date) FROM place_days) THEN date + 1
       ELSE (SELECT MIN(date) FROM place_days) END AS next_date
FROM place_days
"""

PLAYBACK_FRAMES_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE, _PLACE_DAYS, _REGION_TOTALS, """
bounds AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM place_days),
steps AS (
  SELECT CAST(g.i AS INTEGER) AS step, lo + CAST(g.i AS INTEGER) AS date
  FROM bounds, generate_series(0, GREATEST(0, (hi - lo) - 1)) AS g(i)),
per_day AS (SELECT date, SUM(n_places) AS n_places FROM region_totals GROUP BY date),
leaders AS (
  SELECT date, region AS leader, cases AS leader_cases FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY cases DESC, region ASC) AS rn
    FROM region_totals) t WHERE rn = 1)
""") + """
SELECT s.step, s.date, CAST(COALESCE(p.n_places, 0) AS BIGINT) AS n_places, l.leader, l.leader_cases,
       w.cases AS global_cases
FROM steps s LEFT JOIN per_day p ON s.date = p.date LEFT JOIN leaders l ON s.date = l.date
LEFT JOIN world w ON s.date = w.date
"""

# Coordinate pairs and ring starts in GeoJSON text, for shapes already known valid.
_PAIR = r"\[\s*-?[0-9][0-9.eE+-]*\s*,\s*-?[0-9][0-9.eE+-]*\s*\]"
_RING_START = r"\[\s*\[\s*-?[0-9]"

EXPORT_LAND_FEATURES_SQL = f"""
SELECT land_id AS id, 'Feature' AS type, json_extract_string(geometry, '$.type') AS geometry_type,
       featurecla, scalerank, min_zoom,
       CAST(len(regexp_extract_all(geometry, '{_PAIR}')) AS INTEGER) AS n_points
FROM land_polygons
WHERE json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')
"""

TIME_EVOLUTION_TAB_REFRESH_SQL = with_ctes(CURRENT_PLACES_CTE, _REGION_TOTALS) + """
SELECT 'location_frames' AS output, 4 * COUNT(*) AS n_rows FROM current_places
UNION ALL
SELECT 'region_leaderboard', CAST(4 * SUM(LEAST(n, 11)) AS BIGINT) FROM (
  SELECT date, COUNT(*) AS n FROM region_totals GROUP BY date) t
UNION ALL
SELECT 'land_features', COUNT(*) FROM land_polygons
WHERE json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')
"""

TIME_VIEW_REQUEST_SQL = with_ctes(CURRENT_PLACES_CTE, WORLD_CTE, """
day AS (SELECT min(date) AS date FROM current_places),
shown AS (SELECT p.* FROM current_places p JOIN day USING (date)),
leaders AS (
  SELECT date, region, value, row_number() OVER (ORDER BY value DESC, region) - 1 AS rank
  FROM (SELECT date, region, CAST(coalesce(sum(cases), 0) AS BIGINT) AS value FROM shown GROUP BY ALL) t)
""") + """
SELECT date, 'place' AS part, region, province, lat, long, cases AS value,
  CASE WHEN cases > 0 THEN 0.5 * (ln(cases) / ln(1.1)) ELSE 0.0 END AS size, CAST(NULL AS BIGINT) AS rank FROM shown
UNION ALL SELECT date, 'country', region, NULL, NULL, NULL, value, NULL, rank FROM leaders WHERE rank < 11
UNION ALL SELECT date, 'world cases', NULL, NULL, NULL, NULL, cases, NULL, NULL FROM day LEFT JOIN world USING (date)
UNION ALL SELECT date, 'world deaths', NULL, NULL, NULL, NULL, deaths, NULL, NULL FROM day LEFT JOIN world USING (date)
"""
