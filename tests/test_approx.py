"""Approximate and sampled transit reports checked against exact counts."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from tablecraft.plans import transit as T


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_riders_within_error(spark, data_root, folder):
    rides = T.read_table(spark, f"{data_root}/{folder}", "card_rides")
    est = T.approx_distinct_riders_per_stop(rides)
    exact = rides.groupBy(F.year("ride_date").alias("year"), "board_stop").agg(F.count_distinct("card_id").alias("n"))
    joined = exact.join(est, ["year", "board_stop"], "full").collect()
    assert all(r.n is not None and r.riders is not None for r in joined)
    for r in joined:
        if r.n < 100:
            assert r.riders == r.n
        else:
            assert abs(r.riders - r.n) <= 0.05 * r.n


def _rank_ok(values, v, target, count):
    """The value's ranks (ties span several) come within 1% of the count of the target rank.

    For small groups no whole rank may lie that close, so one rank step is allowed.
    """
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    slack = max(0.01 * count, 1.0)
    return lo - slack <= target * count <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_quantiles_rank_error(spark, data_root, folder):
    trips = T.read_table(spark, f"{data_root}/{folder}", "bus_trips")
    got = {r.route_id: r for r in T.approx_trip_minutes_quantiles(trips).collect()}
    closed = T.with_trip_minutes(trips.filter(F.col("end_time").isNotNull()))
    per_route = {}
    for r in closed.select("route_id", "transit_minutes").collect():
        per_route.setdefault(r.route_id, []).append(r.transit_minutes)
    assert set(got) == set(per_route)
    for route, vals in per_route.items():
        g = got[route]
        assert g.trip_count == len(vals)
        for v, q in ((g.median_minutes, 0.5), (g.p90_minutes, 0.9)):
            assert v in vals and _rank_ok(vals, v, q, len(vals))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_thresholds(spark, data_root, folder):
    rides = T.read_table(spark, f"{data_root}/{folder}", "card_rides")
    got = {(r.year, r.stop_id): r.traffic_estimate for r in T.approx_heavy_hitter_stops(rides).collect()}
    r = rides.select(F.year("ride_date").alias("year"), F.explode(F.array("board_stop", "alight_stop")).alias("s"))
    exact = {(x.year, x.s): x["count"] for x in r.filter("s is not null").groupBy("year", "s").count().collect()}
    totals = {}
    for (y, _), n in exact.items():
        totals[y] = totals.get(y, 0) + n
    for (y, s), n in exact.items():
        if n >= 0.011 * totals[y]:
            assert (y, s) in got
        if n < 0.009 * totals[y]:
            assert (y, s) not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * totals[k[0]]


def test_sample_rate_and_reproducible(spark, sf):
    rides = T.read_table(spark, sf, "card_rides")
    a = T.sample_rides_by_year(rides, 0.01, seed=7)
    b = T.sample_rides_by_year(rides, 0.01, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {r.y: r["count"] for r in a.groupBy(F.year("ride_date").alias("y")).count().collect()}
    for r in rides.groupBy(F.year("ride_date").alias("y")).count().collect():
        n = r["count"]
        assert abs(sizes.get(r.y, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert a.subtract(rides).count() == 0


def test_price_quantiles_rank_error(spark, sf):
    from tablecraft.plans import cleaning as C

    clean = C.clean_sales(C.read_table(spark, sf, "housing_records"))
    got = {(r.city, r.year): r for r in C.approx_price_quantiles_by_city(clean).collect()}
    groups = {}
    for r in clean.filter("sale_price is not null").select(F.trim("property_city").alias("c"), F.year("sale_day").alias("y"), "sale_price").collect():
        groups.setdefault((r.c, r.y), []).append(r.sale_price)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        g = got[k]
        assert g.price_count == len(vals)
        for v, q in ((g.q1_price, 0.25), (g.median_price, 0.5), (g.q3_price, 0.75)):
            assert v in vals and _rank_ok(vals, v, q, len(vals))
