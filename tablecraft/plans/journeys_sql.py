"""SQL statements of the journey reports (DuckDB dialect), used by the tests."""

_RIDES = "SELECT DISTINCT card_id, ride_date, route_id, board_stop, alight_stop, tap_on_at FROM card_rides"
_ORDER = "ORDER BY tap_on_at, route_id, board_stop, alight_stop NULLS LAST"

TRIP_BOARDINGS_SQL = f"""
WITH rides AS ({_RIDES}),
trips AS (
    SELECT route_id, plate_no, start_time, MAX(end_time) AS end_time FROM bus_trips GROUP BY ALL HAVING MAX(end_time) >= start_time),
boarded AS (
    SELECT t.route_id, t.plate_no, t.start_time, ROW_NUMBER() OVER (
        PARTITION BY r.card_id, r.ride_date, r.route_id, r.board_stop, r.alight_stop, r.tap_on_at
        ORDER BY t.start_time DESC, t.plate_no) AS choice
    FROM rides r JOIN trips t ON r.route_id = t.route_id AND r.tap_on_at BETWEEN t.start_time AND t.end_time)
SELECT t.route_id, t.plate_no, t.start_time, t.end_time, COUNT(b.choice) AS boardings
FROM trips t LEFT JOIN boarded b ON b.choice = 1 AND t.route_id = b.route_id AND t.plate_no = b.plate_no AND t.start_time = b.start_time
GROUP BY ALL
"""

CARD_JOURNEYS_SQL = f"""
WITH rides AS ({_RIDES}),
begun AS (
    SELECT *, COALESCE(tap_on_at > LAG(tap_on_at) OVER card + INTERVAL 60 MINUTE, TRUE) AS fresh
    FROM rides WINDOW card AS (PARTITION BY card_id {_ORDER})),
numbered AS (
    SELECT *, SUM(CAST(fresh AS INT)) OVER (PARTITION BY card_id {_ORDER} ROWS UNBOUNDED PRECEDING) AS journey FROM begun),
placed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY card_id, journey {_ORDER}) AS place, COUNT(*) OVER (PARTITION BY card_id, journey) AS n
    FROM numbered)
SELECT card_id, MIN(tap_on_at) AS started_at, MAX(tap_on_at) AS last_tap_at, COUNT(*) AS ride_count,
    MAX(CASE WHEN place = 1 THEN board_stop END) AS board_stop, MAX(CASE WHEN place = n THEN alight_stop END) AS alight_stop
FROM placed GROUP BY card_id, journey
"""

INFER_ALIGHTING_STOPS_SQL = f"""
WITH rides AS ({_RIDES}),
told AS (
    SELECT *, NULLIF(COALESCE(LEAD(board_stop) OVER day, FIRST_VALUE(board_stop) OVER day), board_stop) AS next_stop
    FROM rides WINDOW day AS (PARTITION BY card_id, ride_date {_ORDER}))
SELECT card_id, ride_date, route_id, board_stop, COALESCE(alight_stop, next_stop) AS alight_stop, tap_on_at,
    CASE WHEN alight_stop IS NOT NULL THEN 'recorded' WHEN next_stop IS NOT NULL THEN 'inferred' ELSE 'unknown' END AS alight_source
FROM told
"""

ROUTE_LOAD_PROFILE_SQL = f"""
WITH rides AS ({_RIDES}),
once AS (SELECT route_id, stop_id, MIN(stop_seq) AS stop_seq FROM route_stops GROUP BY ALL),
places AS (SELECT route_id, stop_id, ROW_NUMBER() OVER (PARTITION BY route_id ORDER BY stop_seq, stop_id) AS place FROM once),
legs AS (
    SELECT a.route_id, a.stop_id AS from_stop, b.stop_id AS to_stop, a.place AS from_place, b.place AS to_place
    FROM places a JOIN places b ON a.route_id = b.route_id AND ABS(a.place - b.place) = 1)
SELECT r.route_id, CAST(hour(r.tap_on_at) AS INT) AS hour, l.from_stop, l.to_stop, COUNT(*) AS passengers
FROM rides r
JOIN places b ON r.route_id = b.route_id AND r.board_stop = b.stop_id
JOIN places a ON r.route_id = a.route_id AND r.alight_stop = a.stop_id
JOIN legs l ON l.route_id = r.route_id AND (
    b.place < a.place AND l.from_place < l.to_place AND l.from_place >= b.place AND l.to_place <= a.place
    OR b.place > a.place AND l.from_place > l.to_place AND l.from_place <= b.place AND l.to_place >= a.place)
GROUP BY ALL
"""
