"""SQL statements of the final results of the ride streams (DuckDB dialect), used by the tests."""

_DELAY = "date_diff('microsecond', tap_on_at, received_at)"

STREAM_HOURLY_BOARDINGS_SQL = f"""
SELECT date_trunc('hour', tap_on_at) AS window_start, board_stop, CAST(COUNT(*) AS BIGINT) AS boardings
FROM card_rides WHERE {_DELAY} <= 86400000000 GROUP BY ALL
"""

STREAM_LATE_RIDES_SQL = f"""
SELECT card_id, board_stop, tap_on_at, received_at, CAST(trunc({_DELAY} / 1000000.0) AS BIGINT) AS delay_s
FROM card_rides WHERE {_DELAY} > 86400000000
"""

STREAM_DEDUP_RIDES_SQL = """
SELECT card_id, ride_date, route_id, board_stop, alight_stop, tap_on_at, MIN(received_at) AS received_at
FROM card_rides GROUP BY ALL
"""

STREAM_CARD_RIDE_COUNTS_SQL = """
SELECT card_id, CAST(COUNT(*) AS BIGINT) AS ride_count, MAX(tap_on_at) AS last_tap FROM card_rides GROUP BY card_id
"""
