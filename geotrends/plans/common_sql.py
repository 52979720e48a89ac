"""DuckDB text of the shared clean inputs, used by the expected-result SQL of each job.

The expected-result SQL states what a job returns over the raw tables (registered
as views under their own names) so tests can compare the Spark plan with an
independent engine.  Each piece below is a CTE list entry.
"""

# Year-month-day text, padding optional, real calendar days only.
PARSE_DAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)


def parse_day_sql(c: str) -> str:
    return PARSE_DAY_SQL.format(c=c)


CURRENT_PLACES_CTE = f"""
place_src AS (SELECT *, {parse_day_sql('date')} AS d FROM geo_time_evolution),
place_distinct AS (SELECT DISTINCT * FROM place_src WHERE d IS NOT NULL),
place_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY d, region, province ORDER BY reported_at DESC NULLS LAST,
      cases DESC NULLS LAST, deaths DESC NULLS LAST, new_cases DESC NULLS LAST,
      new_deaths DESC NULLS LAST, lat DESC NULLS LAST, long DESC NULLS LAST, date DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY d, region, province) AS n_versions
  FROM place_distinct),
current_places AS (
  SELECT d AS date, region, province, lat, long, cases, deaths, new_cases, new_deaths,
         reported_at, n_versions
  FROM place_ranked WHERE rn = 1)
"""

CURRENT_AREAS_CTE = f"""
area_src AS (SELECT *, {parse_day_sql('date')} AS d FROM local_uk),
area_distinct AS (SELECT DISTINCT * FROM area_src WHERE d IS NOT NULL),
area_clean AS (
  SELECT * REPLACE (CASE WHEN isnan(weekly_average) THEN NULL ELSE weekly_average END AS weekly_average)
  FROM area_distinct),
area_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY d, area_code ORDER BY reported_at DESC NULLS LAST,
      new_cases DESC NULLS LAST, weekly_cases DESC NULLS LAST, weekly_average DESC NULLS LAST,
      area_name DESC NULLS LAST, date DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY d, area_code) AS n_versions
  FROM area_clean),
current_areas AS (
  SELECT d AS date, area_code, area_name, new_cases, weekly_cases, weekly_average,
         reported_at, n_versions
  FROM area_ranked WHERE rn = 1)
"""

POPULATIONS_CTE = """
pop_parsed AS (
  SELECT code, name,
    CASE WHEN regexp_full_match(replace(trim(population, ' '), ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(trim(population, ' '), ',', '') AS BIGINT) END AS value
  FROM local_authority_populations),
populations AS (
  SELECT code, min(name) AS name, min(value) AS population
  FROM pop_parsed GROUP BY code
  HAVING min(value) IS NOT NULL AND min(value) = max(value))
"""

WORLD_CTE = f"""
world AS (
  SELECT {parse_day_sql('date')} AS date, cases, deaths, new_cases, new_deaths,
    total_vaccinations, daily_vaccinations,
    CASE WHEN isnan(people_vaccinated_per_hundred) THEN NULL ELSE people_vaccinated_per_hundred END
      AS people_vaccinated_per_hundred,
    CASE WHEN isnan(people_fully_vaccinated_per_hundred) THEN NULL
         ELSE people_fully_vaccinated_per_hundred END AS people_fully_vaccinated_per_hundred
  FROM global_by_day WHERE {parse_day_sql('date')} IS NOT NULL)
"""


def with_ctes(*ctes: str) -> str:
    """Join CTE entries into a ``WITH`` prefix."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
