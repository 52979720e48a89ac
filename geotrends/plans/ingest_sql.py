"""Expected-result SQL (DuckDB) for the ingest jobs of place, area, population and shape tables."""

from geotrends.plans.common_sql import (
    CURRENT_AREAS_CTE,
    CURRENT_PLACES_CTE,
    POPULATIONS_CTE,
    parse_day_sql,
    with_ctes,
)

INGEST_PLACE_REPORTS_SQL = with_ctes(CURRENT_PLACES_CTE) + "SELECT * FROM current_places"

INGEST_AREA_REPORTS_SQL = with_ctes(CURRENT_AREAS_CTE) + "SELECT * FROM current_areas"

INGEST_AREA_POPULATIONS_SQL = with_ctes(POPULATIONS_CTE) + "SELECT code, name, population FROM populations"

POPULATION_CONFLICTS_SQL = with_ctes(POPULATIONS_CTE) + """
SELECT code, COUNT(*) AS n_rows, MIN(value) AS min_population, MAX(value) AS max_population
FROM pop_parsed GROUP BY code HAVING MIN(value) < MAX(value)
"""

_REASON = ("CASE WHEN date IS NULL THEN 'missing date' "
           f"WHEN {parse_day_sql('date')} IS NULL THEN 'bad date' END")

QUARANTINE_PLACE_ROWS_SQL = f"""
SELECT date AS date_text, region, province, reported_at, {_REASON} AS reason
FROM geo_time_evolution WHERE {_REASON} IS NOT NULL
"""

QUARANTINE_AREA_ROWS_SQL = f"""
SELECT date AS date_text, area_code, area_name, reported_at, {_REASON} AS reason
FROM local_uk WHERE {_REASON} IS NOT NULL
"""

# Coordinate pairs and ring starts in GeoJSON text, for shapes already known valid.
_PAIR = r"\[\s*-?[0-9][0-9.eE+-]*\s*,\s*-?[0-9][0-9.eE+-]*\s*\]"
_RING_START = r"\[\s*\[\s*-?[0-9]"

_SHAPE = f"""json_extract_string(geometry, '$.type') AS geometry_type,
  CAST(len(regexp_extract_all(geometry, '{_RING_START}')) AS INTEGER) AS n_rings,
  CAST(len(regexp_extract_all(geometry, '{_PAIR}')) AS INTEGER) AS n_points, geometry"""

INGEST_AREA_BOUNDARIES_SQL = f"""
SELECT objectid, lad19cd, lad19nm, {_SHAPE}
FROM la_districts_dec19 WHERE json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')
"""

INGEST_LAND_POLYGONS_SQL = f"""
SELECT land_id, featurecla, scalerank, {_SHAPE}
FROM land_polygons WHERE json_extract_string(geometry, '$.type') IN ('Polygon', 'MultiPolygon')
"""

UPSERT_PLACE_REVISIONS_SQL = with_ctes(CURRENT_PLACES_CTE, f"""
batch_src AS (
  SELECT *, {parse_day_sql('date')} AS d, CASE WHEN reported_at < TIMESTAMP '2021-01-01 00:00:00'
         THEN 1 ELSE 2 END AS batch
  FROM geo_time_evolution),
batch_current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, d, region, province ORDER BY reported_at DESC NULLS LAST,
      cases DESC NULLS LAST, deaths DESC NULLS LAST, new_cases DESC NULLS LAST,
      new_deaths DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST, date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM batch_src WHERE d IS NOT NULL) x) y WHERE rn = 1),
winner AS (
  SELECT d, region, province, batch, COUNT(*) OVER (PARTITION BY d, region, province) AS n_batches,
    row_number() OVER (PARTITION BY d, region, province ORDER BY reported_at DESC NULLS LAST,
      cases DESC NULLS LAST, deaths DESC NULLS LAST, new_cases DESC NULLS LAST,
      new_deaths DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST, batch ASC) AS rn
  FROM batch_current)
""") + """
SELECT c.date, c.region, c.province, c.lat, c.long, c.cases, c.deaths, c.new_cases, c.new_deaths,
       c.reported_at,
       CASE WHEN w.batch = 1 THEN 'keep' WHEN w.n_batches = 2 THEN 'update' ELSE 'insert' END AS action
FROM current_places c JOIN winner w
  ON c.date = w.d AND c.region = w.region AND c.province IS NOT DISTINCT FROM w.province AND w.rn = 1
"""
