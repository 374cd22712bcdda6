"""Transit reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecraft.plans import transit as T

from .sql_check import rows_of_spark


def test_minutes_between_boundaries(spark):
    ts = dt.datetime
    rows = [
        (ts(2020, 1, 1, 8, 0, 50), ts(2020, 1, 1, 8, 1, 10)),
        (ts(2020, 1, 1, 8, 0, 0), ts(2020, 1, 1, 8, 0, 59)),
        (ts(2020, 1, 1, 23, 50), ts(2020, 1, 2, 0, 10)),
        (ts(2020, 1, 1, 23, 50), ts(2020, 1, 1, 0, 10)),
        (ts(2020, 1, 1, 23, 50), None),
    ]
    df = spark.createDataFrame(rows, "start_time timestamp_ntz, end_time timestamp_ntz")
    got = [r[0] for r in T.with_trip_minutes(df).select("transit_minutes").collect()]
    assert got == [1, 0, 20, -1420, None]


def test_card_replacement_small(spark):
    cards = spark.createDataFrame(
        [(2, None, 1), (4, None, 3), (6, None, 5), (2, None, 1)],
        "card_id bigint, expiry date, old_card_id bigint",
    )
    rides = spark.createDataFrame([(c,) for c in [1, 1, 2, 2, 2, 5]], "card_id bigint")
    usage = T.replacement_card_usage(cards, rides)
    got = sorted((r.card_id, r.ride_count, r.old_ride_count) for r in usage.collect())
    # card 2 is listed twice, which doubles its own count but not its old card's
    assert got == [(2, 6, 2), (4, 0, 0), (6, 0, 1)]
    assert T.replacements_used_more(usage).first().card_count == 1
    assert T.replacements_even_old_usage(usage).first().card_count == 2


def test_busiest_stops_ties_and_nulls(spark):
    rides = spark.createDataFrame(
        [(dt.date(2020, 3, 1), 1, 2), (dt.date(2020, 3, 1), 1, 1), (dt.date(2020, 3, 1), 3, None),
         (dt.date(2020, 3, 2), 2, None)],
        "ride_date date, board_stop bigint, alight_stop bigint",
    )
    got = [tuple(r) for r in T.busiest_stops(rides, years=[2020], k=3).collect()]
    assert got == [(2020, 1, 3, 1), (2020, 2, 2, 2), (2020, None, 2, 3)]


def test_sorted_outputs(spark, sf):
    d = T.trip_durations_job(spark, sf).select("transit_minutes").collect()
    vals = [r[0] for r in d]
    nn = [v for v in vals if v is not None]
    assert vals[: len(vals) - len(nn)] == [None] * (len(vals) - len(nn)) and nn == sorted(nn)
    b = rows_of_spark(T.busiest_stops_job(spark, sf).select("year", "rank"))
    assert b == sorted(b)
    uncut = T.stop_traffic(T.read_table(spark, sf, "card_rides"), T.TRAFFIC_YEARS)
    total = uncut.agg(F.sum("traffic_count")).first()[0]
    rides = T.read_table(spark, sf, "card_rides").filter(F.year("ride_date").between(2019, 2021)).count()
    assert total == 2 * rides


def test_overlap_small(spark):
    ts = dt.datetime
    trips = spark.createDataFrame(
        [(1, 1, "A", dt.date(2020, 1, 1), ts(2020, 1, 1, 8), ts(2020, 1, 1, 9)),
         (1, 1, "A", dt.date(2020, 1, 1), ts(2020, 1, 1, 8), ts(2020, 1, 1, 9)),  # sent twice: not an overlap
         (1, 2, "B", dt.date(2020, 1, 1), ts(2020, 1, 1, 8, 30), ts(2020, 1, 1, 10)),
         (1, 3, "C", dt.date(2020, 1, 1), ts(2020, 1, 1, 10), ts(2020, 1, 1, 11))],
        "driver_id bigint, route_id bigint, plate_no string, trip_date date, start_time timestamp_ntz, "
        "end_time timestamp_ntz",
    )
    got = [(r.route_id, r.overlapped_until) for r in T.overlapping_driver_trips(trips).collect()]
    assert got == [(2, ts(2020, 1, 1, 9))]


def test_busy_driver_previous_trip_sliced_matches_window(spark):
    from tablecraft.operators.relational import previous_within_groups

    base = dt.datetime(2020, 1, 1, 6)
    rows = []
    for i in range(1200):
        start = base + dt.timedelta(minutes=7 * (i // 3))  # three trips share each start time
        end = None if i % 11 == 0 else start + dt.timedelta(minutes=5 + i % 4)
        rows.append((1 if i % 20 else 2, start, end, f"P{i}"))
    df = spark.createDataFrame(rows, "driver_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, plate_no string")
    fast = previous_within_groups(df, ["driver_id"], "start_time", "end_time", ["end_time"])
    w = Window.partitionBy("driver_id").orderBy("start_time", "end_time")
    plain = df.withColumn("prev_end_time", F.lag("end_time").over(w))
    key = lambda r: (r.driver_id, r.start_time, r.end_time is not None, r.end_time or base, r.prev_end_time or base)
    fast_rows = sorted(fast.collect(), key=key)
    plain_rows = sorted(plain.collect(), key=key)
    # ties on (start, end) make the previous row's other columns arbitrary; its end is what is compared
    assert [(r.driver_id, r.start_time, r.end_time, r.prev_end_time) for r in fast_rows] == [
        (r.driver_id, r.start_time, r.end_time, r.prev_end_time) for r in plain_rows
    ]
