"""Where rides belong: the bus trip they boarded, the journey they are part of, the stops they pass.

A ride may reach the collector several times. Here records that are equal in everything but
their arrival time are one ride.
"""

from __future__ import annotations

import heapq
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.sources.tables import read_table

# Longest pause between two rides of one journey.
PAUSE_MINUTES = 60


def distinct_rides(rides: DataFrame) -> DataFrame:
    """Each ride once, without its arrival time."""
    return rides.drop("received_at").distinct()


def closed_trips(trips: DataFrame) -> DataFrame:
    """One row per (route_id, plate_no, start_time) with its latest end, where that follows the start."""
    latest = trips.groupBy("route_id", "plate_no", "start_time").agg(F.max("end_time").alias("end_time"))
    return latest.filter(F.col("end_time") >= F.col("start_time"))


def _board_latest_trip():
    """Events of a route and hour by time to the number of riders of each trip.

    Trips under way wait in a heap, the latest start first. A trip that has ended when a
    ride begins has ended for all later rides too, so each is added and removed once.
    """

    def boardings(batches):
        place, under_way, riders = None, [], Counter()

        def packed():
            columns = zip(*[(*trip, n) for trip, n in riders.items()])
            kinds = (pa.int64(), pa.string(), pa.timestamp("us"), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["route_id", "plate_no", "start_time", "riders"])

        for batch in batches:
            at, until = (batch.column(c).cast(pa.int64()).to_pylist() for c in ("at", "end_time"))
            others = (batch.column(c).to_pylist() for c in ("route_id", "slot", "plate_no", "riders"))
            for time, end, route, slot, plate, n in zip(at, until, *others):
                if (route, slot) != place:
                    place, under_way = (route, slot), []
                if plate is not None:
                    heapq.heappush(under_way, (-time, plate, end))
                    continue
                while under_way and under_way[0][2] < time:
                    heapq.heappop(under_way)
                if under_way:
                    riders[route, under_way[0][1], -under_way[0][0]] += n
            if len(riders) > 100_000:
                yield packed()
                riders.clear()
        if riders:
            yield packed()

    return boardings


def trip_boardings(rides: DataFrame, trips: DataFrame) -> DataFrame:
    """Riders of every closed trip: each ride belongs to the trip of its route that started last.

    Routes are cut into hours, so a busy route is spread over many tasks; a trip stands in every
    hour that it touches. Inside an hour trips and rides are gone through once in order of time, so the
    work grows with their number, however many trips run at once. Of trips that
    started together the lowest plate takes the riders.
    """
    closed = closed_trips(trips)
    hours = F.sequence(X.hour_start("start_time"), X.hour_start("end_time"), F.expr("INTERVAL 1 HOUR"))
    under_way = closed.select("route_id", F.explode(hours).alias("slot"), F.col("start_time").alias("at"), "end_time", "plate_no", F.lit(0).cast("long").alias("riders"))
    boarded = distinct_rides(rides).groupBy("route_id", F.col("tap_on_at").alias("at")).agg(F.count(F.lit(1)).alias("riders"))
    boarded = boarded.select("route_id", X.hour_start("at").alias("slot"), "at", F.lit(None).cast("timestamp_ntz").alias("end_time"), F.lit(None).cast("string").alias("plate_no"), "riders")
    place = ["route_id", "slot"]
    events = under_way.union(boarded).repartition(*place).sortWithinPartitions(*place, "at", F.col("plate_no").isNull())
    found = events.mapInArrow(_board_latest_trip(), "route_id BIGINT, plate_no STRING, start_time TIMESTAMP_NTZ, riders BIGINT")
    trip = ["route_id", "plate_no", "start_time"]
    counts = found.groupBy(*trip).agg(F.sum("riders").alias("riders"))
    return closed.join(counts, trip, "left").select(*trip, "end_time", F.coalesce("riders", F.lit(0)).cast("bigint").alias("boardings"))


def _in_order() -> Column:
    """Order of a card's rides: tap-on time, ties by route, boarding stop and alighting stop, NULL last."""
    return F.struct("tap_on_at", "route_id", "board_stop", F.col("alight_stop").isNull().alias("open"), "alight_stop")


def card_journeys(rides: DataFrame) -> DataFrame:
    """Rides of each card joined into journeys, a pause of more than an hour starting a new one.

    Journeys are first joined within each day of a card and then across days, so a card
    with a large share of all rides is spread over as many tasks as it has days.
    """
    within_days = distinct_rides(rides).groupBy("card_id", F.to_date("tap_on_at"), F.session_window("tap_on_at", f"{PAUSE_MINUTES} minutes"))
    parts = within_days.agg(F.count(F.lit(1)).alias("rides"), F.min(_in_order()).alias("first"), F.max(_in_order()).alias("last"))
    # each part is open until the pause after its last ride
    length = X.micros_between("first.tap_on_at", "last.tap_on_at") + F.lit(PAUSE_MINUTES * 60_000_000)
    journeys = parts.select("card_id", "rides", "first", "last", F.col("first.tap_on_at").alias("begun"), F.concat(length, F.lit(" microseconds")).alias("length"))
    whole = journeys.groupBy("card_id", F.session_window("begun", F.col("length"))).agg(
        F.sum("rides").alias("ride_count"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return whole.select(
        "card_id",
        F.col("first.tap_on_at").alias("started_at"),
        F.col("last.tap_on_at").alias("last_tap_at"),
        "ride_count",
        "first.board_stop",
        "last.alight_stop",
    )


def infer_alighting_stops(rides: DataFrame) -> DataFrame:
    """Every ride, with a missing alighting stop taken from where the card boards next that day.

    The last ride of a day is taken to lead back to where the day began. A stop equal to
    the boarding stop says nothing, so it stays missing.
    """
    day = Window.partitionBy("card_id", "ride_date").orderBy(_in_order())
    following = F.coalesce(F.lead("board_stop").over(day), F.first("board_stop").over(day))
    guess = distinct_rides(rides).withColumn("next_stop", F.nullif(following, F.col("board_stop")))
    source = F.when(F.col("alight_stop").isNotNull(), "recorded").when(F.col("next_stop").isNotNull(), "inferred").otherwise("unknown")
    return guess.select(
        "card_id", "ride_date", "route_id", "board_stop", F.coalesce("alight_stop", "next_stop").alias("alight_stop"), "tap_on_at", source.alias("alight_source")
    )


def stop_places(route_stops: DataFrame) -> DataFrame:
    """(route_id, stop_id, place): the stops of each route in order, counted from 1."""
    once = route_stops.groupBy("route_id", "stop_id").agg(F.min("stop_seq").alias("stop_seq"))
    along = Window.partitionBy("route_id").orderBy("stop_seq", "stop_id")
    return once.select("route_id", "stop_id", F.row_number().over(along).alias("place"))


def route_load_profile(rides: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Passengers on board between neighbouring stops per route, direction and hour of tap-on.

    Rides are counted per pair of stops. Each pair adds its riders where they board and takes
    them off where they alight, so a running sum along the route gives the load everywhere,
    without listing the stretches of every ride.
    """
    places = stop_places(route_stops)
    pairs = distinct_rides(rides).groupBy("route_id", F.hour("tap_on_at").alias("hour"), "board_stop", "alight_stop").agg(F.count(F.lit(1)).alias("riders"))
    at = lambda column, name: places.select("route_id", F.col("stop_id").alias(column), F.col("place").alias(name))
    placed = pairs.join(at("board_stop", "on_at"), ["route_id", "board_stop"]).join(at("alight_stop", "off_at"), ["route_id", "alight_stop"])
    placed = placed.filter("on_at != off_at").withColumn("forward", F.col("on_at") < F.col("off_at"))
    # the lower place opens the stretch and the higher one closes it, whichever way the bus runs
    ends = F.array(F.struct(F.least("on_at", "off_at").alias("place"), F.col("riders")), F.struct(F.greatest("on_at", "off_at").alias("place"), (-F.col("riders")).alias("riders")))
    way = ["route_id", "hour", "forward"]
    changes = placed.select(*way, F.explode(ends).alias("end")).groupBy(*way, "end.place").agg(F.sum("end.riders").alias("change"))
    along = Window.partitionBy(*way).orderBy("place")
    loads = changes.select(*way, "place", F.lead("place").over(along).alias("until"), F.sum("change").over(along).alias("passengers"))
    legs = loads.filter("passengers > 0").withColumn("place", F.explode(F.sequence("place", F.col("until") - 1)))
    lower = places.select("route_id", "place", F.col("stop_id").alias("lower"))
    upper = places.select("route_id", (F.col("place") - 1).alias("place"), F.col("stop_id").alias("upper"))
    named = legs.join(lower, ["route_id", "place"]).join(upper, ["route_id", "place"])
    return named.select(
        "route_id",
        "hour",
        F.when(F.col("forward"), F.col("lower")).otherwise(F.col("upper")).alias("from_stop"),
        F.when(F.col("forward"), F.col("upper")).otherwise(F.col("lower")).alias("to_stop"),
        "passengers",
    )


def trip_boardings_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_boardings(read_table(spark, folder, "card_rides"), read_table(spark, folder, "bus_trips"))


def card_journeys_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_journeys(read_table(spark, folder, "card_rides"))


def infer_alighting_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return infer_alighting_stops(read_table(spark, folder, "card_rides"))


def route_load_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_load_profile(read_table(spark, folder, "card_rides"), read_table(spark, folder, "route_stops"))
