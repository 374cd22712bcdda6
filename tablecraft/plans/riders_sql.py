"""SQL statements of the rider reports (DuckDB dialect), used by the tests."""

RIDER_RETENTION_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT card_id, old_card_id FROM fare_cards WHERE old_card_id IS NOT NULL),
walk AS (
    SELECT card_id, old_card_id AS reached, 1 AS steps FROM links
    UNION ALL
    SELECT w.card_id, l.old_card_id, w.steps + 1 FROM walk w JOIN links l ON w.reached = l.card_id WHERE w.steps < 1000),
firsts AS (SELECT card_id, reached FROM walk WHERE reached NOT IN (SELECT card_id FROM links)),
active AS (
    SELECT DISTINCT COALESCE(f.reached, r.card_id) AS rider, CAST(date_trunc('month', r.ride_date) AS DATE) AS month
    FROM card_rides r LEFT JOIN firsts f ON r.card_id = f.card_id),
started AS (SELECT *, MIN(month) OVER (PARTITION BY rider) AS start_month FROM active),
counts AS (
    SELECT start_month, CAST(date_diff('month', start_month, month) AS INT) AS months_since, COUNT(*) AS active_riders
    FROM started GROUP BY ALL)
SELECT *, FIRST_VALUE(active_riders) OVER cohort AS cohort_size, active_riders / FIRST_VALUE(active_riders) OVER cohort * 100.0 AS retained_pct
FROM counts WINDOW cohort AS (PARTITION BY start_month ORDER BY months_since)
"""

_LEVEL = """
SELECT '{name}' AS level, {year} AS year, {route} AS route_id, {stop} AS stop_id,
    COUNT(*) AS traffic_count, COUNT(DISTINCT card_id) AS rider_count
FROM ends GROUP BY {by} HAVING COUNT(*) > 0
"""
_LEVELS = (
    ("route_stop", "year", "route_id", "stop_id", "year, route_id, stop_id"),
    ("route", "year", "route_id", "NULL", "year, route_id"),
    ("stop", "year", "NULL", "stop_id", "year, stop_id"),
    ("year", "year", "NULL", "NULL", "year"),
    ("total", "NULL", "NULL", "NULL", "()"),
)
RIDERSHIP_ROLLUP_SQL = """
WITH ends AS (
    SELECT CAST(year(ride_date) AS INT) AS year, route_id, card_id, unnest([board_stop, alight_stop]) AS stop_id FROM card_rides)
""" + "UNION ALL".join(_LEVEL.format(name=n, year=y, route=r, stop=s, by=b) for n, y, r, s, b in _LEVELS)

SHARED_RIDERS_BY_ROUTE_SQL = """
WITH riders AS (SELECT DISTINCT route_id, card_id FROM card_rides),
sizes AS (SELECT route_id, COUNT(*) AS n FROM riders GROUP BY route_id),
shared AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b, COUNT(*) AS n
    FROM riders a JOIN riders b ON a.card_id = b.card_id AND a.route_id < b.route_id GROUP BY ALL)
SELECT a.route_id AS route_a, b.route_id AS route_b, COALESCE(s.n, 0) AS shared_riders, a.n + b.n - COALESCE(s.n, 0) AS either_riders
FROM sizes a JOIN sizes b ON a.route_id < b.route_id
LEFT JOIN shared s ON s.route_a = a.route_id AND s.route_b = b.route_id
"""
