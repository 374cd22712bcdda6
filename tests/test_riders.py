"""Rider reports against their SQL statements, held-out forecasts and hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import riders as R
from tablecraft.plans import riders_sql as S
from tablecraft.sources.tables import read_table, schema_of

from .sql_check import assert_same_rows, duck, run_sql

CASES = [
    ("rider_retention", R.rider_retention_job, S.RIDER_RETENTION_SQL),
    ("ridership_rollup", R.ridership_rollup_job, S.RIDERSHIP_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def rides_of(spark, rows):
    """Rides from (card, day, route, board, alight)."""
    full = [(c, d, r, b, a, dt.datetime.combine(d, dt.time(8)), dt.datetime.combine(d, dt.time(9))) for c, d, r, b, a in rows]
    return spark.createDataFrame(full, schema_of("card_rides"))


def test_riders_are_followed_across_cards_but_not_round_a_cycle(spark):
    cards = [(2, None, 1, "adult"), (3, None, 2, "adult"), (3, None, 2, "adult"), (4, None, 5, "adult"), (5, None, 4, "adult"), (6, None, 5, "adult")]
    month = lambda m: dt.date(2021, m, 15)
    rides = [(1, month(1), 1, 1, 2), (3, month(3), 1, 1, 2), (3, month(3), 1, 1, 2), (4, month(1), 1, 1, 2), (5, month(3), 1, 1, 2), (6, month(4), 1, 1, 2), (9, month(1), 1, 1, 2)]
    found = R.rider_retention(rides_of(spark, rides), spark.createDataFrame(cards, schema_of("fare_cards"))).collect()
    first = dt.date.replace
    assert {tuple(r)[:4] for r in found} == {
        (first(month(1), day=1), 0, 3, 3), (first(month(1), day=1), 2, 1, 3), (first(month(3), day=1), 0, 1, 1), (first(month(4), day=1), 0, 1, 1),
    }


def test_missing_stops_are_no_subtotals(spark):
    day = dt.date(2020, 5, 1)
    found = R.ridership_rollup(rides_of(spark, [(1, day, 7, 10, None), (1, day, 7, 10, 10), (2, day, 8, 10, None)])).collect()
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found}
    assert rows["route_stop", 2020, 7, None] == (1, 1) and rows["route", 2020, 7, None] == (4, 1)
    assert rows["stop", 2020, None, None] == (2, 2) and rows["year", 2020, None, None] == rows["total", None, None, None] == (6, 2)
    assert len(found) == len(rows)
    assert R.ridership_rollup(rides_of(spark, [])).count() == 0


def test_subtotals_do_not_multiply_the_rows_of_cards(spark):
    day = dt.date(2020, 5, 1)
    rides = [(c, day, r, b, a) for c, r, b, a in [(None, 7, 10, 11), (1, None, 10, 10), (1, 7, 10, None), (1, 8, 10, 11), (2, 8, 11, 10)]]
    found = R.ridership_rollup(rides_of(spark, rides))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert rows["total", None, None, None] == (10, 2) and rows["stop", 2020, None, 10] == (6, 2) and rows["route", 2020, 7, None] == (4, 1)
    assert rows["route_stop", 2020, 7, 11] == (1, 0) and rows["route", 2020, None, None] == (2, 1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("card_id" in line for line in expanded)


def test_shared_riders_are_close_to_exact_counts(spark, data_root):
    path = f"{data_root}/sf0.1"
    found = {(r["route_a"], r["route_b"]): (r["shared_riders"], r["either_riders"]) for r in R.shared_riders_by_route_job(spark, path).collect()}
    exact = {(a, b): (both, either) for a, b, both, either in run_sql(path, S.SHARED_RIDERS_BY_ROUTE_SQL)[1]}
    assert found.keys() == exact.keys()
    for pair, (both, either) in exact.items():
        tolerance = (0.01 * either, 0.03 * either) if either >= 1000 else (0, 0)
        assert abs(found[pair][0] - both) <= tolerance[0] and abs(found[pair][1] - either) <= tolerance[1]


def test_summaries_are_estimates_for_more_riders_than_they_hold(spark, tmp_path):
    """100,000 riders on each of two routes, half of them on both."""
    routes = F.expr("explode(CASE WHEN id < 50000 THEN array(1L) WHEN id < 100000 THEN array(1L, 2L) ELSE array(2L) END)")
    day = F.date_add(F.lit(dt.date(2021, 1, 1)), (F.col("id") % 2).cast("int"))
    rides = spark.range(150_000).select(F.col("id").alias("card_id"), routes.alias("route_id"), day.alias("ride_date"))
    summaries = R.RouteRiders(spark, f"{tmp_path}/riders")
    for day in (0, 1, 1):  # the second day is added twice
        summaries.add(rides.filter(F.col("ride_date") == F.lit(dt.date(2021, 1, 1 + day))))
    row = summaries.shared().first()
    assert abs(row["shared_riders"] - 50_000) < 1_500 and abs(row["either_riders"] - 150_000) < 4_500


def test_boarding_forecast_beats_repeating_the_last_week(spark, sf):
    error = """
    WITH daily AS (
        SELECT board_stop, ride_date, COUNT(*) AS n FROM (SELECT DISTINCT * EXCLUDE received_at FROM card_rides) GROUP BY ALL)
    SELECT COUNT(*), AVG((p.predicted_boardings - COALESCE(d.n, 0)) ** 2), AVG((COALESCE(w.n, 0) - COALESCE(d.n, 0)) ** 2)
    FROM forecast p LEFT JOIN daily d ON d.board_stop = p.board_stop AND d.ride_date = p.ride_date
    LEFT JOIN daily w ON w.board_stop = p.board_stop AND w.ride_date BETWEEN '2021-11-24' AND '2021-11-30' AND dayofweek(w.ride_date) = dayofweek(p.ride_date)
    """
    rides = read_table(spark, sf, "card_rides")
    forecast = R.stop_boarding_forecast(rides).toPandas()
    con = duck(sf)
    con.register("forecast", forecast)
    rows, ours, repeated = con.execute(error).fetchone()
    stops = con.execute("SELECT COUNT(DISTINCT board_stop) FROM card_rides WHERE ride_date < '2021-12-01'").fetchone()[0]
    assert rows == 31 * stops and ours <= 0.8 * repeated and forecast["predicted_boardings"].min() >= 0
    early = R.stop_boarding_forecast(rides.filter(F.col("ride_date") < "2021-12-01")).toPandas()
    order = ["board_stop", "ride_date"]
    assert abs(early.sort_values(order)["predicted_boardings"].to_numpy() - forecast.sort_values(order)["predicted_boardings"].to_numpy()).max() < 1e-12


def test_return_forecast_tells_cards_apart(spark, sf):
    forecast = R.card_return_forecast_job(spark, sf).toPandas()
    con = duck(sf)
    con.register("forecast", forecast)
    rows, ours, plain = con.execute("""
    WITH scored AS (
        SELECT return_probability AS p, CAST(card_id IN (SELECT card_id FROM card_rides WHERE ride_date >= '2021-10-01') AS INT) AS y FROM forecast)
    SELECT COUNT(*), AVG((p - y) ** 2), VAR_POP(y) FROM scored
    """).fetchone()
    assert rows == con.execute("SELECT COUNT(DISTINCT card_id) FROM card_rides WHERE ride_date < '2021-10-01'").fetchone()[0]
    assert ours <= 0.8 * plain and forecast["return_probability"].between(0, 1).all()


@pytest.mark.parametrize("forecast", [R.stop_boarding_forecast, R.card_return_forecast])
def test_forecasts_from_no_or_little_history(spark, forecast):
    assert forecast(rides_of(spark, [])).count() == 0
    rows = forecast(rides_of(spark, [(1, dt.date(2019, 1, 1), 1, 1, 2)])).collect()
    assert rows and all(r[-1] is not None and r[-1] >= 0 for r in rows)
