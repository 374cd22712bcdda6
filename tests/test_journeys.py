"""Trips boarded, journeys, inferred stops and loads against their SQL statements and hand-built cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablecraft.plans import journeys as J
from tablecraft.plans import journeys_sql as S
from tablecraft.sources.tables import schema_of

from .sql_check import assert_same_rows, rows_of_spark

CASES = [
    ("trip_boardings", J.trip_boardings_job, S.TRIP_BOARDINGS_SQL),
    ("card_journeys", J.card_journeys_job, S.CARD_JOURNEYS_SQL),
    ("infer_alighting_stops", J.infer_alighting_stops_job, S.INFER_ALIGHTING_STOPS_SQL),
    ("route_load_profile", J.route_load_profile_job, S.ROUTE_LOAD_PROFILE_SQL),
]
DAY = dt.datetime(2021, 3, 27)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def rides_of(spark, rows):
    """Rides from (card, route, board, alight, tap-on minute), each also sent again an hour later."""
    full = [(c, at(t).date(), r, b, a, at(t), at(t + d)) for c, r, b, a, t in rows for d in (0, 60)]
    return spark.createDataFrame(full, schema_of("card_rides"))


def test_each_ride_boards_the_latest_trip_under_way(spark):
    """Many trips at once, some within others, and rides on the edges, against a search of all trips."""
    rng = random.Random(8)
    trips = [(1, r, f"P{p}", DAY.date(), at(s), at(s + rng.choice([-5, 0, 3, 20, 90, 1500]))) for r in (1, 2) for p in range(5) for s in rng.sample(range(0, 1600, 5), 12)]
    trips += [(None, 1, "OPEN", DAY.date(), at(3), None), (None, *trips[0][1:5], at(1700)), (None, *trips[0][1:5], None)]
    rides = [(i, rng.choice([1, 2, 3]), 5, 6, rng.randrange(0, 1700, 5)) for i in range(400)]
    ends = {}
    for _, route, plate, _, start, end in trips:
        if end is not None:
            ends[route, plate, start] = max(end, ends.get((route, plate, start), end))
    expected = {trip: 0 for trip, end in ends.items() if end >= trip[2]}
    for _, route, _, _, tap in rides:
        fits = [t for t in expected if t[0] == route and t[2] <= at(tap) <= ends[t]]
        if fits:
            latest = max(t[2] for t in fits)
            expected[min(t for t in fits if t[2] == latest)] += 1
    found = J.trip_boardings(rides_of(spark, rides), spark.createDataFrame(trips, schema_of("bus_trips"))).collect()
    assert {(r["route_id"], r["plate_no"], r["start_time"]): r["boardings"] for r in found} == expected
    assert len(found) == len(expected)


def test_a_journey_goes_on_past_midnight_until_a_pause_of_more_than_an_hour(spark):
    rides = [(1, 1, 10, 11, t) for t in (1350, 1410, 1470, 1530, 1590.5)] + [(1, 2, 12, None, 1530), (2, 1, 13, None, 1439), (2, 1, 13, 9, 1499)]
    found = sorted(rows_of_spark(J.card_journeys(rides_of(spark, rides))))
    assert found == [(1, at(1350), at(1530), 5, 10, None), (1, at(1590.5), at(1590.5), 1, 10, 11), (2, at(1439), at(1499), 2, 13, 9)]


def test_last_ride_of_a_day_leads_back_to_its_start(spark):
    rides = [(1, 1, 10, None, 500), (1, 1, 20, 25, 600), (1, 1, 30, None, 700), (1, 1, 30, None, 900), (2, 1, 10, None, 500)]
    found = {(r["card_id"], r["tap_on_at"]): (r["alight_stop"], r["alight_source"]) for r in J.infer_alighting_stops(rides_of(spark, rides)).collect()}
    assert found == {
        (1, at(500)): (20, "inferred"), (1, at(600)): (25, "recorded"), (1, at(700)): (None, "unknown"),
        (1, at(900)): (10, "inferred"), (2, at(500)): (None, "unknown"),
    }


def test_load_falls_where_riders_leave(spark):
    stops = spark.createDataFrame([(s, 1, i) for i, s in enumerate([40, 30, 20, 10])] + [(40, 1, 9)], schema_of("route_stops"))
    rides = [(1, 1, 40, 20, 61), (2, 1, 30, 10, 62), (3, 1, 10, 30, 63), (4, 1, 40, 40, 64), (5, 1, 40, 99, 65), (6, 1, 40, None, 66)]
    found = {(r["from_stop"], r["to_stop"]): r["passengers"] for r in J.route_load_profile(rides_of(spark, rides), stops).collect()}
    assert found == {(40, 30): 1, (30, 20): 2, (20, 10): 1, (10, 20): 1, (20, 30): 1}
