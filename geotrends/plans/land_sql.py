"""Expected results of the land layer jobs, as DuckDB SQL over the raw tables."""

from geotrends.plans.common_sql import CURRENT_PLACES_CTE, with_ctes

# Every edge of every ring against every point: the plain even-odd rule.
PLACES_ON_LAND_SQL = with_ctes(CURRENT_PLACES_CTE, """
points AS (
  SELECT DISTINCT region, province, lat, long FROM current_places
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)),
spots AS (SELECT DISTINCT lat, long FROM points),
shapes AS (
  SELECT land_id, CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
    THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
    ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM land_polygons WHERE json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')),
parts AS (SELECT land_id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM shapes),
rings AS (SELECT land_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM parts),
edges AS (
  SELECT land_id, polygon, ring, unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings),
crossed AS (
  SELECT lat, long, land_id, polygon, ring FROM spots, edges
  WHERE (a[2] > lat) <> (b[2] > lat) AND long < (b[1] - a[1]) * (lat - a[2]) / (b[2] - a[2]) + a[1]
  GROUP BY ALL HAVING count(*) % 2 = 1),
held AS (
  SELECT lat, long, land_id FROM crossed GROUP BY lat, long, land_id, polygon HAVING min(ring) = 1 AND max(ring) = 1)
""") + """
SELECT region, province, lat, long,
  (SELECT coalesce(list(DISTINCT land_id ORDER BY land_id), []) FROM held h WHERE h.lat = p.lat AND h.long = p.long) AS land_ids
FROM points p
"""

MAP_ZOOM_LEVELS_SQL = with_ctes(CURRENT_PLACES_CTE, """
latest AS (
  SELECT region, province, arg_max(lat, date) AS lat, arg_max(long, date) AS long FROM current_places
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long) GROUP BY ALL),
placed AS (
  SELECT p.* EXCLUDE (lat, long), l.lat, l.long, CAST(level AS INT) AS level, 2 ** level AS n FROM current_places p
  JOIN latest l ON p.region = l.region AND p.province IS NOT DISTINCT FROM l.province, range(6) levels(level)
  WHERE l.long BETWEEN -200 AND 200 AND l.lat BETWEEN -100 AND 100),
cells AS (
  SELECT *, CAST(least(floor((long + 200) * n / 400), n - 1) AS INT) AS cell_x,
    CAST(least(floor((lat + 100) * n / 200), n - 1) AS INT) AS cell_y FROM placed)
""") + """
SELECT level, date, cell_x, cell_y, -100 + (cell_y + 0.5) * 200 / n AS lat, -200 + (cell_x + 0.5) * 400 / n AS long,
  count(*) AS n_places, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
  CAST(coalesce(sum(new_cases), 0) AS BIGINT) AS new_cases, CAST(coalesce(sum(new_deaths), 0) AS BIGINT) AS new_deaths
FROM cells GROUP BY level, date, cell_x, cell_y, n
"""
