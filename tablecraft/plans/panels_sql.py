"""SQL statements of the panel reports (DuckDB dialect), used by the tests."""


def _count(text: str) -> str:
    return f"CASE WHEN regexp_matches(trim({text}), '^-?[0-9]+$') THEN TRY_CAST(trim({text}) AS BIGINT) END"


def _last_known(value: str) -> str:
    """Sum over the countries of a roll-up row of each one's largest value on its latest date so far."""
    return f"""(
        SELECT CAST(SUM(latest) AS BIGINT) FROM (
            SELECT arg_max(v, date) AS latest FROM (
                SELECT continent, location, date, MAX({value}) AS v FROM parsed
                WHERE continent IS NOT NULL AND {value} IS NOT NULL AND date <= r.date AND (continent = r.location OR r.location = 'World')
                GROUP BY ALL) GROUP BY continent, location))"""


ROLLUP_RECONCILIATION_SQL = f"""
WITH parsed AS (
    SELECT continent, location, date, {_count('total_cases')} AS cases, {_count('total_deaths')} AS deaths FROM case_reports),
rollups AS (
    SELECT location, date, MAX(cases) AS reported_cases, MAX(deaths) AS reported_deaths FROM parsed
    WHERE continent IS NULL AND (location = 'World' OR location IN (SELECT continent FROM parsed)) GROUP BY ALL),
summed AS (SELECT *, {_last_known('cases')} AS country_cases, {_last_known('deaths')} AS country_deaths FROM rollups r)
SELECT location, date, reported_cases, country_cases, reported_cases - country_cases AS case_difference,
    reported_deaths, country_deaths, reported_deaths - country_deaths AS death_difference
FROM summed
"""

EPIDEMIC_WAVES_SQL = """
WITH reports AS (
    SELECT location, CAST(date AS DATE) AS day, MAX(new_cases) AS cases, MAX(new_deaths) AS deaths, MAX(population) AS population
    FROM case_reports WHERE continent IS NOT NULL GROUP BY ALL),
spans AS (SELECT location, MAX(population) AS population, MIN(day) AS first_day, MAX(day) AS last_day FROM reports GROUP BY location),
days AS (
    SELECT location, population, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans WHERE population > 0),
weekly AS (
    SELECT d.location, d.population, d.day, COALESCE(cases, 0) AS cases, COALESCE(deaths, 0) AS deaths,
        SUM(COALESCE(cases, 0)) OVER (PARTITION BY d.location ORDER BY d.day ROWS 6 PRECEDING) AS weekly
    FROM days d LEFT JOIN reports r ON d.location = r.location AND d.day = r.day),
flagged AS (
    SELECT *, weekly >= population / 2000 AS high, LAG(weekly >= population / 2000) OVER (PARTITION BY location ORDER BY day) AS before FROM weekly),
runs AS (
    SELECT *, SUM(CAST(high AND before IS NOT TRUE AS INT)) OVER (PARTITION BY location ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM flagged)
SELECT location, MIN(day) AS start_date, MAX(day) AS end_date, arg_max(day, (weekly, -epoch(day))) AS peak_date,
    MAX(weekly) / MAX(population) * 100000 AS peak_per_100k, SUM(cases) AS total_cases, SUM(deaths) AS total_deaths
FROM runs WHERE high GROUP BY location, run
"""

FATALITY_BY_VACCINATION_LEVEL_SQL = f"""
WITH doses AS (
    SELECT location, date, {_count('new_vaccinations')} AS n FROM (SELECT DISTINCT * FROM vaccination_reports)),
placed AS (
    SELECT *, (SELECT COALESCE(SUM(n), 0) FROM doses d WHERE d.location = c.location AND d.date <= c.date) AS given
    FROM case_reports c WHERE continent IS NOT NULL)
SELECT CAST(floor(CAST(given AS DOUBLE) / NULLIF(population, 0) * 100 / 50) * 50 AS BIGINT) AS level_from,
    COUNT(DISTINCT location) AS location_count, SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
    SUM(new_deaths) / NULLIF(SUM(new_cases), 0) * 100 AS death_pct
FROM placed GROUP BY ALL
"""
