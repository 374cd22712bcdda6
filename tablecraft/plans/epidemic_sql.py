"""SQL statements of the epidemic panel reports (DuckDB dialect), used by the tests.

The location-specific reports take the location named by an iso_code, matching
the job parameters the tests use.
"""


def parse_sql(text: str) -> str:
    """Count text to BIGINT: trimmed, blank is NULL, '-'? digits parsed, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({text}), '-?[0-9]+') "
        f"THEN TRY_CAST(trim({text}) AS BIGINT) END"
    )


def pct_sql(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)) * 100"


TEST_ISO_CODE = "XAAA"
_LOC = f"(SELECT DISTINCT location FROM case_reports WHERE iso_code = '{TEST_ISO_CODE}')"

COUNTRY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date
"""

FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {pct_sql(parse_sql('total_deaths'), parse_sql('total_cases'))} AS death_pct
FROM case_reports WHERE location IN {_LOC} AND continent IS NOT NULL ORDER BY date
"""

INFECTION_RATE_SQL = f"""
SELECT location, date, population, total_cases,
       {pct_sql(parse_sql('total_cases'), 'population')} AS infected_pct
FROM case_reports WHERE location IN {_LOC} ORDER BY date
"""

PEAK_INFECTION_BY_COUNTRY_SQL = f"""
SELECT location, population, MAX({parse_sql('total_cases')}) AS peak_cases,
       MAX({pct_sql(parse_sql('total_cases'), 'population')}) AS infected_pct
FROM case_reports WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY infected_pct DESC NULLS LAST
"""

PEAK_DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, CAST(MAX({parse_sql('total_deaths')}) AS INTEGER) AS peak_deaths
FROM case_reports WHERE continent IS NOT NULL GROUP BY location ORDER BY peak_deaths DESC NULLS LAST
"""

PEAK_DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, CAST(MAX({parse_sql('total_deaths')}) AS INTEGER) AS peak_deaths
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent ORDER BY peak_deaths DESC NULLS LAST
"""

DAILY_TOTALS_SQL = f"""
SELECT date, SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
       {pct_sql('SUM(new_deaths)', 'SUM(new_cases)')} AS death_pct
FROM case_reports WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""

OVERALL_TOTALS_SQL = f"""
SELECT SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
       {pct_sql('SUM(new_deaths)', 'SUM(new_cases)')} AS death_pct
FROM case_reports WHERE continent IS NOT NULL
"""


def _coverage(where: str) -> str:
    return f"""
WITH paired AS (
    SELECT c.continent, c.location, c.date, c.population,
           {parse_sql('v.new_vaccinations')} AS new_vaccinations
    FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
    {where})
SELECT continent, location, date, population, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
           AS running_vaccinations
FROM paired
"""


VACCINATION_COVERAGE_SQL = f"""
SELECT *, {pct_sql('running_vaccinations', 'population')} AS vaccinated_pct
FROM ({_coverage('WHERE c.continent IS NOT NULL')}) ORDER BY location, date
"""

VACCINATION_COVERAGE_STAGED_SQL = f"""
SELECT continent, location, date, CAST(population AS DECIMAL(18,0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
       CAST(running_vaccinations AS DECIMAL(18,0)) AS running_vaccinations,
       {pct_sql('running_vaccinations', 'CAST(population AS DECIMAL(18,0))')} AS vaccinated_pct
FROM ({_coverage('')})
"""

VACCINATION_COVERAGE_VIEW_SQL = _coverage("WHERE c.continent IS NOT NULL")

PARSE_CASE_MEASURES_SQL = f"""
SELECT location, date, {parse_sql('total_cases')} AS total_cases_n, {parse_sql('total_deaths')} AS total_deaths_n,
       coalesce(nullif(trim(total_cases), '') IS NOT NULL AND NOT regexp_full_match(trim(total_cases), '-?[0-9]+'), false)
       OR coalesce(nullif(trim(total_deaths), '') IS NOT NULL AND NOT regexp_full_match(trim(total_deaths), '-?[0-9]+'), false)
           AS bad_text
FROM case_reports
"""

CONTINENT_DAILY_TOTALS_SQL = """
SELECT continent, date, SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths,
       CAST(COUNT(DISTINCT location) AS BIGINT) AS country_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent, date ORDER BY continent, date
"""

WEEKLY_CASE_TOTALS_SQL = """
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS days_reported
FROM case_reports WHERE continent IS NOT NULL GROUP BY ALL
"""

FIRST_CASE_DATE_SQL = """
SELECT location, MIN(date) FILTER (WHERE new_cases > 0) AS first_case,
       MIN(date) FILTER (WHERE new_deaths > 0) AS first_death,
       CAST(date_diff('day', CAST(MIN(date) FILTER (WHERE new_cases > 0) AS DATE),
                             CAST(MIN(date) FILTER (WHERE new_deaths > 0) AS DATE)) AS INTEGER)
           AS days_to_first_death
FROM case_reports WHERE continent IS NOT NULL GROUP BY location
"""

LOCATION_PEAK_DAY_SQL = """
WITH c AS (SELECT location, date, new_cases FROM case_reports
           WHERE continent IS NOT NULL AND new_cases IS NOT NULL),
m AS (SELECT location, MAX(new_cases) AS peak FROM c GROUP BY location)
SELECT m.location, MIN(c.date) AS peak_date, m.peak AS peak_new_cases
FROM m JOIN c ON c.location = m.location AND c.new_cases = m.peak
GROUP BY m.location, m.peak
"""

ROLLUP_LOCATIONS_SQL = """
SELECT location, MIN(date) AS first_date, MAX(date) AS last_date, CAST(COUNT(*) AS BIGINT) AS row_count
FROM case_reports WHERE continent IS NULL GROUP BY location ORDER BY location
"""

DEATHS_BY_CONTINENT_SUM_SQL = f"""
WITH peaks AS (
    SELECT continent, location, MAX({parse_sql('total_deaths')}) AS peak
    FROM case_reports WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, CAST(SUM(peak) AS BIGINT) AS total_deaths, CAST(COUNT(DISTINCT location) AS BIGINT) AS country_count
FROM peaks GROUP BY continent
"""

VACCINATION_REPORT_GAPS_SQL = f"""
WITH days AS (
    SELECT location, CAST(date AS DATE) AS day, bool_or({parse_sql('new_vaccinations')} IS NOT NULL) AS has_value
    FROM vaccination_reports GROUP BY ALL),
gaps AS (
    SELECT location, MAX(gap) AS max_gap FROM (
        SELECT location, date_diff('day', lag(day) OVER (PARTITION BY location ORDER BY day), day) AS gap
        FROM days WHERE has_value) GROUP BY location)
SELECT d.location, CAST(COUNT(*) AS BIGINT) AS report_days,
       CAST(COUNT(*) FILTER (WHERE NOT has_value) AS BIGINT) AS missing_days,
       CAST(ANY_VALUE(g.max_gap) AS INTEGER) AS max_gap_days
FROM days d LEFT JOIN gaps g ON d.location = g.location GROUP BY d.location
"""

REPORTED_VS_RUNNING_VACCINATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM vaccination_reports),
s AS (
    SELECT location, date, {parse_sql('total_vaccinations')} AS reported_total,
           CAST(SUM({parse_sql('new_vaccinations')}) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS running_sum
    FROM r)
SELECT location, date, reported_total, running_sum, CAST(reported_total - running_sum AS BIGINT) AS difference
FROM s WHERE reported_total IS NOT NULL AND (running_sum IS NULL OR reported_total <> running_sum)
"""

CASE_REPORT_CONFLICTS_SQL = """
SELECT location, date, CAST(COUNT(*) AS BIGINT) AS versions, MIN(new_cases) AS min_new_cases,
       MAX(new_cases) AS max_new_cases
FROM (SELECT DISTINCT * FROM case_reports) GROUP BY location, date HAVING COUNT(*) >= 2
"""

ROLLING_7DAY_CASES_SQL = """
WITH d AS (
    SELECT location, date, SUM(coalesce(new_cases, 0)) AS cases
    FROM case_reports WHERE continent IS NOT NULL GROUP BY location, date)
SELECT a.location, a.date, SUM(b.cases) / 7.0 AS avg_7d, CAST(COUNT(*) AS INTEGER) AS days_present
FROM d a JOIN d b ON a.location = b.location
 AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.location, a.date
"""

CONTINENT_DAILY_VACCINATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM vaccination_reports WHERE continent IS NOT NULL),
d AS (SELECT continent, date, location, {parse_sql('new_vaccinations')} AS doses FROM r)
SELECT continent, date, CAST(SUM(doses) AS BIGINT) AS new_vaccinations,
       CAST(COUNT(DISTINCT location) FILTER (WHERE doses IS NOT NULL) AS BIGINT) AS reporting_countries
FROM d GROUP BY continent, date
"""

CONTINENT_VACCINATION_COVERAGE_SQL = f"""
WITH cov AS ({_coverage('WHERE c.continent IS NOT NULL')}),
days AS (SELECT continent, location, date, MAX(running_vaccinations) AS running FROM cov GROUP BY ALL),
dates AS (SELECT DISTINCT continent, date FROM days),
latest AS (
    SELECT d.continent, d.date, k.location, arg_max(k.running, k.date) AS running
    FROM dates d JOIN days k ON k.continent = d.continent AND k.date <= d.date
    GROUP BY d.continent, d.date, k.location),
pop AS (SELECT continent, SUM(p) AS population
        FROM (SELECT continent, location, MAX(population) AS p FROM case_reports
              WHERE continent IS NOT NULL GROUP BY ALL) GROUP BY continent),
tot AS (SELECT continent, date, CAST(SUM(running) AS BIGINT) AS running_vaccinations FROM latest GROUP BY ALL)
SELECT t.continent, t.date, t.running_vaccinations, p.population,
       {pct_sql('t.running_vaccinations', 'p.population')} AS vaccinated_pct
FROM tot t JOIN pop p ON t.continent = p.continent
"""

LOCATION_CASE_ANOMALIES_SQL = """
WITH d AS (SELECT location, CAST(date AS DATE) AS day, SUM(new_cases) AS new_cases
           FROM case_reports WHERE continent IS NOT NULL GROUP BY ALL),
s AS (SELECT location, day, new_cases,
             AVG(new_cases) OVER w AS recent_mean, STDDEV_SAMP(new_cases) OVER w AS recent_sd,
             COUNT(*) OVER w AS recent_days
      FROM d WHERE new_cases IS NOT NULL
      WINDOW w AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING
                                                       AND INTERVAL 1 DAY PRECEDING))
SELECT location, day, new_cases, recent_mean, recent_sd, (new_cases - recent_mean) / recent_sd AS z_score
FROM s WHERE recent_days >= 2 AND recent_sd > 0 AND abs((new_cases - recent_mean) / recent_sd) > 4
"""
