"""Riders over time: retention, traffic with subtotals, shared routes, and what the next weeks will bring."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.graph import chain_roots
from tablecraft.plans.journeys import distinct_rides
from tablecraft.plans.networks import replacement_links
from tablecraft.session import shared_dir
from tablecraft.sources.tables import read_table

# First day and length of the boarding forecast, and the weeks of history it weighs.
FORECAST_FROM, FORECAST_DAYS, HISTORY_WEEKS = dt.date(2021, 12, 1), 31, 13
# First days of the quarter that the return forecast learns from and of the one it predicts.
LEARN_FROM, RETURN_FROM = dt.date(2021, 7, 1), dt.date(2021, 10, 1)
# Cards with more rides than this are alike to the return forecast, and how many cards' weight the overall share has.
MANY_RIDES, SMOOTHING = 40, 10
# Base-2 logarithm of the riders that a summary holds exactly; larger numbers are estimated from a sample of that size.
SUMMARY_SIZE = 16
# Tasks that count the rides of one split of the input.
PARTS_PER_SPLIT = 8
# Routes compared with each other in one task.
ROUTE_BLOCK = 16


def rider_retention(rides: DataFrame, cards: DataFrame) -> DataFrame:
    """Of the riders of each starting month, how many ride again in every later month.

    A rider is the first card of a replacement chain. Rides become one row per card and month
    before anything else, so neither heavy riders nor resent rides weigh more.
    """
    months = rides.select("card_id", F.trunc("ride_date", "month").alias("month")).distinct()
    firsts = chain_roots(replacement_links(cards)).filter(F.col("root").isNotNull())
    known = months.join(firsts, F.col("card_id") == F.col("node"), "left")
    per_rider = known.groupBy(F.coalesce("root", "card_id").alias("rider")).agg(
        F.min("month").alias("start_month"), F.collect_set("month").alias("months")
    )
    since = F.months_between("month", "start_month").cast("int")
    active = per_rider.select("start_month", F.explode("months").alias("month")).groupBy("start_month", since.alias("months_since"))
    counts = active.agg(F.count(F.lit(1)).alias("active_riders"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_riders"))).over(Window.partitionBy("start_month"))
    return counts.withColumn("cohort_size", cohort).withColumn("retained_pct", F.col("active_riders") / F.col("cohort_size") * 100)


def ridership_rollup(rides: DataFrame) -> DataFrame:
    """Stop traffic and distinct riders per year, route and stop, with all subtotals.

    ``level`` tells which columns a row is grouped by, so that a missing alighting stop is not
    taken for a subtotal. Each card counts at one of its rows per group of a level, so riders
    add up like traffic, and subtotals come from the small table of years, routes and stops.
    """
    # a heavy card is spread over its days; small parts keep the counts per card small
    parts = max(1, rides.rdd.getNumPartitions()) * PARTS_PER_SPLIT
    spread = rides.select("card_id", "ride_date", "route_id", "board_stop", "alight_stop").repartition(parts, "card_id", "ride_date")
    ends = spread.select(F.year("ride_date").alias("year"), "route_id", F.explode(F.array("board_stop", "alight_stop")).alias("stop_id"), "card_id")
    counted = ends.groupBy("year", "route_id", "stop_id", "card_id").agg(F.count(F.lit(1)).alias("traffic")).repartition(parts, "card_id")
    card = Window.partitionBy("card_id").orderBy("year", "route_id", "stop_id")
    new = lambda column: ~F.col(column).eqNullSafe(F.lag(column).over(card))
    first = F.row_number().over(card) == 1
    firsts = {
        "route_stop": F.lit(True),
        "route": first | new("year") | new("route_id"),
        "stop": F.row_number().over(Window.partitionBy("card_id", "year", "stop_id").orderBy("route_id")) == 1,
        "year": first | new("year"),
        "total": first,
    }
    marked = counted.select("*", *[(is_first & F.col("card_id").isNotNull()).cast("long").alias(f"{level}_riders") for level, is_first in firsts.items()])
    riders = [F.sum(f"{level}_riders").alias(f"{level}_riders") for level in firsts]
    small = marked.groupBy("year", "route_id", "stop_id").agg(F.sum("traffic").alias("traffic"), *riders)
    year, route, stop = (F.col(c) for c in ("year", "route_id", "stop_id"))
    grouped = small.groupingSets([[year, route, stop], [year, route], [year, stop], [year], []], year, route, stop).agg(
        F.grouping_id().alias("left_out"), F.sum("traffic").alias("traffic_count"), *riders
    )
    # one bit for each of year, route and stop that a level leaves out
    left_out = dict(zip(firsts, (0b000, 0b001, 0b010, 0b011, 0b111)))
    of_level = lambda value: F.coalesce(*[F.when(F.col("left_out") == bits, value(level)) for level, bits in left_out.items()])
    rider_count = of_level(lambda level: F.col(f"{level}_riders")).alias("rider_count")
    return grouped.select(of_level(F.lit).alias("level"), "year", "route_id", "stop_id", "traffic_count", rider_count)


class RouteRiders:
    """Summaries of the riders of each route and day, kept in the folder ``path``.

    A summary is a theta sketch: a sample of card ids chosen by their hash, so summaries can be
    merged and intersected. New days are added without reading earlier rides. Merging the
    same riders twice changes nothing, so a day may be added again after late rides or a restart.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def add(self, rides: DataFrame) -> None:
        days = rides.groupBy("route_id", "ride_date").agg(F.theta_sketch_agg("card_id", SUMMARY_SIZE).alias("riders"))
        days.write.mode("append").parquet(self.path)

    def per_route(self) -> DataFrame:
        days = self.spark.read.parquet(self.path)
        return days.groupBy("route_id").agg(F.theta_union_agg("riders", SUMMARY_SIZE).alias("riders"))

    def shared(self) -> DataFrame:
        """For every two routes the estimated riders of both and of either.

        Every pair is wanted, so routes are dealt into blocks and pairs of blocks are compared
        apart; a task holds the summaries of two blocks.
        """
        routes = self.per_route().checkpoint()
        blocks = -(-routes.count() // ROUTE_BLOCK)
        block, every = F.pmod(F.xxhash64("route_id"), F.lit(max(1, blocks))), F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))).cast("array<bigint>"))
        left = routes.select(F.col("route_id").alias("route_a"), F.col("riders").alias("riders_a"), block.alias("one"), every.alias("other"))
        right = routes.select(F.col("route_id").alias("route_b"), F.col("riders").alias("riders_b"), block.alias("other"), every.alias("one"))
        pairs = left.join(right, ["one", "other"]).filter("route_a < route_b")
        estimate = lambda merge: F.theta_sketch_estimate(merge("riders_a", "riders_b"))
        return pairs.select(
            "route_a",
            "route_b",
            estimate(F.theta_intersection).alias("shared_riders"),
            estimate(lambda a, b: F.theta_union(a, b, SUMMARY_SIZE)).alias("either_riders"),
        )


def stop_boarding_forecast(rides: DataFrame, first_day: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected boardings of every stop for each day from ``first_day``.

    A stop keeps its share of all boardings of the last weeks, and the network its average for
    each day of the week. Single stops are too quiet for a weekly pattern of their own.
    Stops without recent rides are expected to stay at zero.
    """
    since = first_day - dt.timedelta(weeks=HISTORY_WEEKS)
    known = distinct_rides(rides.filter(F.col("ride_date") < F.lit(first_day)))
    daily = known.groupBy("board_stop", "ride_date").agg(F.count(F.lit(1)).alias("boardings"))
    recent = F.when(F.col("ride_date") >= F.lit(since), F.col("boardings")).otherwise(0)
    stops = daily.groupBy("board_stop").agg(F.sum(recent).alias("boardings"))
    network = daily.filter(F.col("ride_date") >= F.lit(since)).groupBy(F.weekday("ride_date").alias("weekday"))
    week = network.agg(F.sum("boardings").alias("total"), F.count_distinct("ride_date").alias("days"))  # seven rows
    share = F.col("total") / F.sum("total").over(Window.partitionBy(F.lit(0))) / F.col("days")
    profile = week.select("weekday", share.alias("share"))
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
    grid = stops.select("board_stop", "boardings", ahead.alias("ride_date")).withColumn("weekday", F.weekday("ride_date"))
    return grid.join(profile, "weekday", "left").select("board_stop", "ride_date", F.coalesce(F.col("boardings") * F.col("share"), F.lit(0.0)).alias("predicted_boardings"))


def card_return_forecast(rides: DataFrame, learn_from: dt.date = LEARN_FROM, return_from: dt.date = RETURN_FROM) -> DataFrame:
    """Probability that each card used before ``return_from`` rides again in the quarter from then on.

    Learnt from the quarter before: of the cards that had so many rides when it began, the
    share that rode in it, drawn towards the overall share where such cards are few.
    """
    known = rides.filter(F.col("ride_date") < F.lit(return_from))
    before = F.col("ride_date") < F.lit(learn_from)
    cards = known.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("rides"), F.count(F.when(before, 1)).alias("rides_before"), F.max(~before).cast("double").alias("returned")
    )
    band = lambda column: F.least(F.col(column), F.lit(MANY_RIDES)).alias("band")
    learnt = cards.filter("rides_before > 0").groupBy(band("rides_before")).agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("cards"))
    everyone = Window.partitionBy(F.lit(0))  # a row per band
    overall = F.sum("returned").over(everyone) / F.sum("cards").over(everyone)
    chances = learnt.select("band", ((F.col("returned") + SMOOTHING * overall) / (F.col("cards") + SMOOTHING)).alias("chance"), overall.alias("overall"))
    # bands that no card had before take the chance of the nearest lower one
    bands = known.sparkSession.range(1, MANY_RIDES + 1).select(F.col("id").alias("band")).join(chances, "band", "left")
    lower = F.last("chance", ignorenulls=True).over(everyone.orderBy("band"))
    filled = bands.select("band", F.coalesce(lower, F.max("overall").over(everyone), F.lit(0.5)).alias("return_probability"))
    return cards.select("card_id", band("rides")).join(filled, "band").select("card_id", "return_probability")


def rider_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return rider_retention(read_table(spark, folder, "card_rides"), read_table(spark, folder, "fare_cards"))


def ridership_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return ridership_rollup(read_table(spark, folder, "card_rides"))


def shared_riders_by_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of all days of ``folder``, kept in a new shared folder, and the riders that routes share."""
    summaries = RouteRiders(spark, shared_dir(spark, "route_riders", uuid.uuid4().hex))
    summaries.add(read_table(spark, folder, "card_rides"))
    return summaries.shared()


def stop_boarding_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_boarding_forecast(read_table(spark, folder, "card_rides"))


def card_return_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_return_forecast(read_table(spark, folder, "card_rides"))
