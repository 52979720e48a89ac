"""Expected-result SQL (DuckDB) for the summary and ingest jobs of the world and continent series."""

from geotrends.plans.common_sql import WORLD_CTE, parse_day_sql, with_ctes

_SIDES = f"""
left_side AS (SELECT DISTINCT {parse_day_sql('date')} AS date, continent, cases, deaths, new_cases, new_deaths
              FROM continents_by_day WHERE {parse_day_sql('date')} IS NOT NULL),
right_side AS (SELECT DISTINCT {parse_day_sql('date')} AS date, continent, total_vaccinations, daily_vaccinations
               FROM vaccinations_by_continent_by_day WHERE {parse_day_sql('date')} IS NOT NULL),
aligned AS (
  SELECT COALESCE(l.date, r.date) AS date, COALESCE(l.continent, r.continent) AS continent,
         cases, deaths, new_cases, new_deaths, total_vaccinations, daily_vaccinations
  FROM left_side l FULL OUTER JOIN right_side r
    ON l.date = r.date AND l.continent IS NOT DISTINCT FROM r.continent)
"""

INGEST_CONTINENT_SERIES_SQL = with_ctes(_SIDES) + "SELECT * FROM aligned"

INGEST_GLOBAL_SERIES_SQL = with_ctes(WORLD_CTE) + "SELECT * FROM world"

CONTINENT_KEY_VIOLATIONS_SQL = f"""
SELECT 'left' AS side, {parse_day_sql('date')} AS date, continent, COUNT(*) AS n
FROM continents_by_day WHERE {parse_day_sql('date')} IS NOT NULL
GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'right', {parse_day_sql('date')}, continent, COUNT(*)
FROM vaccinations_by_continent_by_day WHERE {parse_day_sql('date')} IS NOT NULL
GROUP BY 2, 3 HAVING COUNT(*) > 1
"""

CONTINENT_DOMAIN_SQL = with_ctes(_SIDES) + """
SELECT continent, CAST(row_number() OVER (ORDER BY continent) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT continent FROM aligned WHERE continent IS NOT NULL) t
"""

CONTINENT_STACK_OFFSETS_SQL = with_ctes(_SIDES, """
metrics AS (
  SELECT 'cases' AS metric, date, continent, cases AS value FROM aligned
  UNION ALL SELECT 'new_cases', date, continent, new_cases FROM aligned
  UNION ALL SELECT 'deaths', date, continent, deaths FROM aligned
  UNION ALL SELECT 'new_deaths', date, continent, new_deaths FROM aligned
  UNION ALL SELECT 'total_vaccinations', date, continent, total_vaccinations FROM aligned
  UNION ALL SELECT 'daily_vaccinations', date, continent, daily_vaccinations FROM aligned),
grid AS (
  SELECT m.metric, d.date, c.continent
  FROM (SELECT DISTINCT metric FROM metrics) m, (SELECT DISTINCT date FROM aligned) d,
       (SELECT DISTINCT continent FROM aligned WHERE continent IS NOT NULL) c),
filled AS (
  SELECT g.metric, g.date, g.continent, m.value
  FROM grid g LEFT JOIN metrics m
    ON g.metric = m.metric AND g.date = m.date AND g.continent = m.continent)
""") + """
SELECT metric, date, continent, value,
  CAST(SUM(COALESCE(value, 0)) OVER w - COALESCE(value, 0) AS BIGINT) AS lower,
  CAST(SUM(COALESCE(value, 0)) OVER w AS BIGINT) AS upper
FROM filled
WINDOW w AS (PARTITION BY metric, date ORDER BY continent ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_FMT = "CASE WHEN {c} IS NULL THEN NULL ELSE format('{{:,}}', CAST({c} AS BIGINT)) END"

HEADLINE_SUMMARY_SQL = with_ctes(WORLD_CTE, """
c AS (SELECT * FROM world WHERE cases IS NOT NULL ORDER BY date DESC LIMIT 1),
v AS (SELECT * FROM world WHERE total_vaccinations IS NOT NULL ORDER BY date DESC LIMIT 1),
one AS (SELECT 1 AS k)
""") + f"""
SELECT c.date AS latest_cases_date, c.cases AS global_cases, c.new_cases, c.deaths AS global_deaths,
  c.new_deaths, v.date AS latest_vaccinations_date, v.total_vaccinations AS global_vaccinations,
  v.daily_vaccinations AS new_vaccinations, v.people_vaccinated_per_hundred,
  v.people_fully_vaccinated_per_hundred,
  strftime(c.date, '%d/%m/%Y') AS latest_cases_date_text,
  {_FMT.format(c='c.cases')} AS global_cases_text, {_FMT.format(c='c.new_cases')} AS new_cases_text,
  {_FMT.format(c='c.deaths')} AS global_deaths_text, {_FMT.format(c='c.new_deaths')} AS new_deaths_text,
  strftime(v.date, '%d/%m/%Y') AS latest_vaccinations_date_text,
  {_FMT.format(c='v.total_vaccinations')} AS global_vaccinations_text,
  {_FMT.format(c='v.daily_vaccinations')} AS new_vaccinations_text
FROM one LEFT JOIN c ON TRUE LEFT JOIN v ON TRUE
"""

SUMMARY_TAB_REFRESH_SQL = with_ctes(_SIDES) + """
SELECT 'headline' AS output, CAST(1 AS BIGINT) AS n_rows
UNION ALL
SELECT 'continent_breakdown', 6 * COUNT(DISTINCT date) FROM aligned
"""
