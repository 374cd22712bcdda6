"""Streaming ride reports: busiest stops, hourly boardings, late rides, de-duplication, card counts.

Each ``start_*`` function takes a streaming DataFrame of rides and starts a
query writing under ``out`` with its progress kept in ``checkpoint``; a restart
with the same checkpoint resumes after the last committed micro-batch, so rows
are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import top_k_per_group
from tablecraft.plans.journeys import card_journeys
from tablecraft.plans.transit import TRAFFIC_TOP_K, TRAFFIC_YEARS, stop_traffic
from tablecraft.streaming.sinks import BatchCounts, UpsertLog

ON_TIME_SECONDS = 24 * 3600
RIDE_KEY = ("card_id", "ride_date", "route_id", "board_stop", "alight_stop", "tap_on_at")


def _delay_us() -> F.Column:
    return X.micros_between("tap_on_at", "received_at")


def start_busiest_stops(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Traffic per (year, stop) kept in streaming state; every batch re-ranks and logs the top stops.

    The aggregate has one row per stop and year, so the complete result handed
    to each batch stays small however many rides arrive.
    """
    log = UpsertLog(f"{out}/ranks", ["year", "rank"])
    traffic = stop_traffic(rides, TRAFFIC_YEARS)

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_per_group(
            batch, ["year"], [F.col("traffic_count").desc(), F.col("stop_id").asc_nulls_last()], TRAFFIC_TOP_K
        )
        log.append(ranked.select("year", "stop_id", "traffic_count", F.col("rank").cast("int")), batch_id)

    writer = traffic.writeStream.outputMode("complete").foreachBatch(rank).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_busiest_stops(spark: SparkSession, out: str) -> DataFrame:
    return UpsertLog(f"{out}/ranks", ["year", "rank"]).last_batch(spark).orderBy("year", "rank")


def start_hourly_boardings(
    rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Boardings per stop and tap-on hour from on-time rides, and the late rides set aside.

    A ride is on time when it reaches the collector at most a day after tap-on. Every
    batch logs its own counts, which readers add up, so rides may come in any order and
    clocks may run ahead. Late rides go to their own table through the exactly-once
    file sink.
    """
    delay = _delay_us()
    on_time = rides.filter(delay <= F.lit(ON_TIME_SECONDS * 1_000_000)).select("tap_on_at", "board_stop")
    log = BatchCounts(f"{out}/hourly", ["window_start", "board_stop"], "boardings")
    t = trigger or {"availableNow": True}
    hourly = (
        on_time.writeStream.foreachBatch(lambda b, i: log.append(b.withColumn("window_start", X.hour_start("tap_on_at")), i))
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .trigger(**t)
        .start()
    )
    late = rides.filter(delay > F.lit(ON_TIME_SECONDS * 1_000_000)).select(
        "card_id", "board_stop", "tap_on_at", "received_at", (delay / F.lit(1_000_000)).cast("bigint").alias("delay_s")
    )
    side = (
        late.writeStream.format("parquet")
        .option("path", f"{out}/late")
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(**t)
        .start()
    )
    return hourly, side


def read_hourly_boardings(spark: SparkSession, out: str) -> DataFrame:
    return BatchCounts(f"{out}/hourly", ["window_start", "board_stop"], "boardings").total(spark)


def read_late_rides(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/late")


def start_dedup_rides(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log the earliest copy of each ride of a batch; readers take the earliest of all.

    A resend may come at any time after the ride and in any order. Few rides are resent,
    so the log is hardly larger than the result.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        earliest_copies(batch).write.mode("append").parquet(f"{out}/rides")

    return (
        rides.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def earliest_copies(rides: DataFrame) -> DataFrame:
    """One row per ride, with the time its first copy was received.

    Nearly all rides are different, so combining them before the shuffle would hold almost
    every row of a file in memory to no effect. Copies are sorted where they meet, by tap-on
    time first, which alone tells most rides apart.
    """
    ride = Window.partitionBy("tap_on_at", *(c for c in RIDE_KEY if c != "tap_on_at"))
    copy = F.row_number().over(ride.orderBy(F.col("received_at").asc_nulls_last()))
    return rides.repartition(*RIDE_KEY).withColumn("copy", copy).where("copy = 1").select(*RIDE_KEY, "received_at")


def read_dedup_rides(spark: SparkSession, out: str) -> DataFrame:
    return earliest_copies(spark.read.parquet(f"{out}/rides"))


def read_card_journeys(spark: SparkSession, out: str) -> DataFrame:
    """Journeys from the rides that ``start_dedup_rides`` has logged so far.

    A late ride can join two journeys at any time, so no journey is ever final; they are
    put together on reading.
    """
    return card_journeys(spark.read.parquet(f"{out}/rides"))


def start_card_ride_counts(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-card ride count and latest tap-on, upserted into a log as cards change."""
    counts = rides.groupBy("card_id").agg(F.count(F.lit(1)).alias("ride_count"), F.max("tap_on_at").alias("last_tap"))
    log = UpsertLog(f"{out}/cards", ["card_id"])
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: log.append(b, i))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_card_ride_counts(spark: SparkSession, out: str) -> DataFrame:
    return UpsertLog(f"{out}/cards", ["card_id"]).latest(spark)
