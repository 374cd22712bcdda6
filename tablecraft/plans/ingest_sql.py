"""SQL statements of the ingest jobs (DuckDB dialect), used by the tests."""

from tablecraft.plans.epidemic_sql import parse_sql


def _bad(text: str) -> str:
    return (f"coalesce(nullif(trim({text}), '') IS NOT NULL "
            f"AND NOT regexp_full_match(trim({text}), '-?[0-9]+'), false)")


_REASON = """
CASE WHEN card_id IS NULL OR ride_date IS NULL OR route_id IS NULL OR board_stop IS NULL OR tap_on_at IS NULL
          THEN 'missing_field'
     WHEN CAST(tap_on_at AS DATE) <> ride_date THEN 'date_mismatch'
     WHEN board_stop NOT IN (SELECT stop_id FROM bus_stops WHERE stop_id IS NOT NULL) THEN 'unknown_board_stop'
     WHEN alight_stop IS NOT NULL AND alight_stop NOT IN (SELECT stop_id FROM bus_stops WHERE stop_id IS NOT NULL)
          THEN 'unknown_alight_stop'
END
"""

QUARANTINE_BAD_RIDES_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM card_rides) WHERE reason IS NOT NULL"

LOAD_CARD_RIDES_SQL = f"""
SELECT card_id, ride_date, route_id, board_stop, alight_stop, tap_on_at, MIN(received_at) AS received_at
FROM (SELECT *, {_REASON} AS reason FROM card_rides) WHERE reason IS NULL
GROUP BY card_id, ride_date, route_id, board_stop, alight_stop, tap_on_at
"""

LOAD_CASE_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM case_reports),
f AS (SELECT *, COUNT(*) OVER (PARTITION BY location, date) > 1 AS conflict FROM d)
SELECT iso_code, continent, location, date, population, {parse_sql('total_cases')} AS total_cases, new_cases,
       {parse_sql('total_deaths')} AS total_deaths, new_deaths, conflict
FROM f WHERE NOT ({_bad('total_cases')} OR {_bad('total_deaths')})
"""

LOAD_VACCINATION_REPORTS_SQL = f"""
SELECT iso_code, continent, location, date, {parse_sql('total_vaccinations')} AS total_vaccinations,
       {parse_sql('new_vaccinations')} AS new_vaccinations
FROM (SELECT DISTINCT * FROM vaccination_reports)
WHERE NOT ({_bad('total_vaccinations')} OR {_bad('new_vaccinations')})
"""
