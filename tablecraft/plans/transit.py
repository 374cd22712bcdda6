"""Transit reports: trip lengths, stop search, card replacement and stop traffic.

Functions named after a report take DataFrames and return a lazy DataFrame.
Functions ending in ``_job`` take a SparkSession and the folder holding the raw
tables, read what the report needs and return the report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import previous_within_groups, top_k_per_group
from tablecraft.sources.tables import read_table

# Months and year the trip-length report covers.
TRIP_REPORT_YEAR = 2020
TRIP_REPORT_MONTHS = (5, 7, 10, 11)
# Years the stop-traffic reports rank, and how many stops they keep per year.
TRAFFIC_YEARS = (2019, 2020, 2021)
TRAFFIC_TOP_K = 4
# Keywords of the stop search, by the column they are looked for in.
STOP_SEARCH_KEYWORDS = {"description": ("bridge",), "address": ("changi",)}
# The central interchange, origin of the transfer-reach report.
CENTRAL_INTERCHANGE = 10000


def with_trip_minutes(trips: DataFrame) -> DataFrame:
    return trips.withColumn("transit_minutes", X.minutes_between("start_time", "end_time"))


def trip_durations(
    trips: DataFrame,
    drivers: DataFrame,
    year: int = TRIP_REPORT_YEAR,
    months: Sequence[int] = TRIP_REPORT_MONTHS,
) -> DataFrame:
    """Trips of ``year`` in ``months`` with a known driver, shortest first.

    The year is a half-open date range so the scan prunes row groups; the inner
    join drops trips whose driver is NULL or unknown.
    """
    t = trips.filter(X.in_years("trip_date", [year]) & F.month("trip_date").isin(*months))
    d = drivers.select("driver_id", "driver_name", "national_id")
    return (
        t.join(d, t["driver_id"] == d["driver_id"], "inner")
        .select(
            d["driver_name"],
            d["national_id"],
            F.month(t["trip_date"]).alias("month"),
            X.minutes_between(t["start_time"], t["end_time"]).alias("transit_minutes"),
            t["plate_no"],
            t["route_id"],
        )
        .orderBy(F.col("transit_minutes").asc_nulls_first())
    )


def stop_search(
    stops: DataFrame,
    route_stops: DataFrame,
    routes: DataFrame,
    frequencies: DataFrame,
    keywords: Mapping[str, Sequence[str]] | None = STOP_SEARCH_KEYWORDS,
    case_sensitive: bool = False,
) -> DataFrame:
    """Matching stops with every route through them, route type and frequency band.

    ``keywords=None`` keeps every stop.

    The chain of left joins follows the bridge: the route id shown is the one found
    in ``routes``, so a stop without a bridge row, or whose route is unknown, keeps
    one row with a NULL route, type Express and band Low.
    """
    s = stops.filter(X.any_keyword(keywords, case_sensitive)) if keywords else stops
    rs = route_stops.select(F.col("stop_id").alias("rs_stop"), F.col("route_id").alias("rs_route"))
    sv = routes.select(F.col("route_id").alias("sv_route"), "is_normal")
    fq = frequencies.select(F.col("route_id").alias("fq_route"), "weekday_freq")
    joined = (
        s.join(rs, s["stop_id"] == rs["rs_stop"], "left")
        .join(sv, F.col("rs_route") == F.col("sv_route"), "left")
        .join(fq, F.col("sv_route") == F.col("fq_route"), "left")
    )
    return joined.select(
        "stop_id",
        "description",
        "address",
        F.col("sv_route").alias("route_id"),
        X.route_type("is_normal").alias("route_type"),
        "weekday_freq",
        X.frequency_band("weekday_freq").alias("frequency_band"),
    ).orderBy(F.col("stop_id").desc(), F.col("route_id").desc_nulls_last())


def replacement_card_usage(cards: DataFrame, rides: DataFrame) -> DataFrame:
    """Rides on each replacement card and on the card it replaced, least used first.

    Rides are counted per card once (partial aggregation, then a many-to-one join
    for each side), instead of joining every ride to its card. A card row listed
    several times multiplies the new card's count, as grouping the joined rows
    would; the old card's count is never multiplied.
    """
    triples = (
        cards.filter(F.col("old_card_id").isNotNull())
        .groupBy("card_id", "expiry", "old_card_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    counts = rides.groupBy(F.col("card_id").alias("ride_card")).agg(F.count(F.lit(1)).alias("n"))
    new = counts.select(F.col("ride_card").alias("new_card"), F.col("n").alias("new_n"))
    old = counts.select(F.col("ride_card").alias("old_card"), F.col("n").alias("old_n"))
    out = triples.join(new, triples["card_id"] == new["new_card"], "left").join(
        old, triples["old_card_id"] == old["old_card"], "left"
    )
    return out.select(
        "card_id",
        "expiry",
        (F.coalesce(F.col("new_n"), F.lit(0)) * F.col("copies")).cast("bigint").alias("ride_count"),
        "old_card_id",
        F.coalesce(F.col("old_n"), F.lit(0)).cast("bigint").alias("old_ride_count"),
    ).orderBy("ride_count")


def replacements_used_more(usage: DataFrame) -> DataFrame:
    """One row: replacement cards used strictly more than the card they replaced."""
    return usage.agg(F.count(F.when(F.col("ride_count") > F.col("old_ride_count"), 1)).alias("card_count"))


def replacements_even_old_usage(usage: DataFrame) -> DataFrame:
    """One row: replacement cards whose replaced card has an even ride count (0 included)."""
    return usage.agg(F.count(F.when(F.col("old_ride_count") % 2 == 0, 1)).alias("card_count"))


def stop_traffic(rides: DataFrame, years: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Boardings plus alightings per (year, *by, stop_id) from one scan.

    Each ride is exploded into its two stop values, so a NULL alighting stop is a
    stop value of its own and a ride starting and ending at one stop counts twice.
    The count is aggregated partially before the shuffle, so the busy interchange
    costs no more than any other stop.
    """
    r = rides.filter(X.in_years("ride_date", years))
    return (
        r.select(
            F.year("ride_date").alias("year"),
            *by,
            F.explode(F.array("board_stop", "alight_stop")).alias("stop_id"),
        )
        .groupBy("year", *by, "stop_id")
        .agg(F.count(F.lit(1)).alias("traffic_count"))
    )


def busiest_stops(
    rides: DataFrame,
    years: Sequence[int] = TRAFFIC_YEARS,
    k: int = TRAFFIC_TOP_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` stops with most traffic per year (and per ``by`` columns), by rank.

    Ties are broken by stop_id ascending with NULL last, so ranks never repeat.
    """
    traffic = stop_traffic(rides, years, by)
    ranked = top_k_per_group(
        traffic,
        ["year", *by],
        [F.col("traffic_count").desc(), F.col("stop_id").asc_nulls_last()],
        k,
    )
    return ranked.select(
        "year", *by, "stop_id", "traffic_count", F.col("rank").cast("int").alias("rank")
    ).orderBy("year", *by, "rank")


# --- Further transit reports ------------------------------------------------


def trip_minutes(trips: DataFrame) -> DataFrame:
    """Every trip with its length in minutes and whether it was closed."""
    return trips.select(
        "driver_id",
        "route_id",
        "plate_no",
        "trip_date",
        "start_time",
        X.minutes_between("start_time", "end_time").alias("transit_minutes"),
        F.col("end_time").isNotNull().alias("closed"),
    )


def stops_without_route(stops: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Stops that appear in no stop-route bridge row (anti join)."""
    return stops.join(route_stops.select("stop_id"), "stop_id", "left_anti").select(
        "stop_id", "description", "address"
    ).orderBy("stop_id")


def rides_per_card(cards: DataFrame, rides: DataFrame) -> DataFrame:
    """Rides, active days and first and last ride date of every registered card."""
    per_card = rides.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.count_distinct("ride_date").alias("active_days"),
        F.min("ride_date").alias("first_ride"),
        F.max("ride_date").alias("last_ride"),
    )
    registered = cards.select("card_id").distinct()
    return registered.join(per_card, "card_id", "left").select(
        "card_id",
        F.coalesce("ride_count", F.lit(0)).cast("bigint").alias("ride_count"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_ride",
        "last_ride",
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, open trips and total minutes per route and calendar month."""
    return (
        with_trip_minutes(trips)
        .groupBy(
            F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), F.col("route_id")
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count(F.when(F.col("end_time").isNull(), 1)).alias("open_trips"),
            F.sum("transit_minutes").cast("bigint").alias("total_minutes"),
        )
        .orderBy("year", "month", "route_id")
    )


def driver_monthly_minutes(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driving time per known driver and month, with trip count and longest trip.

    Trips are aggregated per (driver, month) before meeting the driver list, so
    the join sees one row per driver-month.
    """
    per_month = (
        with_trip_minutes(trips.filter(F.col("driver_id").isNotNull()))
        .groupBy("driver_id", F.year("trip_date").alias("year"), F.month("trip_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("transit_minutes").cast("bigint").alias("total_minutes"),
            F.max("transit_minutes").cast("int").alias("longest_minutes"),
        )
    )
    d = drivers.select("driver_id", "driver_name")
    return per_month.join(d, "driver_id", "inner").select(
        "driver_id", "driver_name", "year", "month", "trip_count", "total_minutes", "longest_minutes"
    )


def route_frequency_bands(routes: DataFrame, frequencies: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Every bus service with its type, weekday frequency band and distinct stops served."""
    stops = route_stops.groupBy("route_id").agg(F.count_distinct("stop_id").alias("stop_count"))
    fq = frequencies.select("route_id", "weekday_freq")
    return (
        routes.join(fq, "route_id", "left")
        .join(stops, "route_id", "left")
        .select(
            "route_id",
            X.route_type("is_normal").alias("route_type"),
            "weekday_freq",
            X.frequency_band("weekday_freq").alias("frequency_band"),
            F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"),
        )
    )


def stop_keyword_search_any(stops: DataFrame, words: Sequence[str] = ("bridge", "changi")) -> DataFrame:
    """Stops where any keyword occurs in the description or the address, case ignored."""
    flags = {
        f"has_{w}": X.contains_word("description", w) | X.contains_word("address", w) for w in words
    }
    any_hit = F.lit(False)
    for f in flags.values():
        any_hit = any_hit | f
    return (
        stops.filter(any_hit)
        .select("stop_id", "description", "address", *[v.alias(k) for k, v in flags.items()])
        .orderBy(F.col("stop_id").desc())
    )


def yearly_route_ridership(rides: DataFrame) -> DataFrame:
    """Rides, distinct riders and weekend rides per route and year."""
    return (
        rides.groupBy(F.year("ride_date").alias("year"), "route_id")
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            F.count_distinct("card_id").alias("rider_count"),
            F.count(F.when(F.dayofweek("ride_date").isin(1, 7), 1)).alias("weekend_rides"),
        )
        .orderBy("year", F.col("ride_count").desc(), "route_id")
    )


def stop_pair_flows(rides: DataFrame) -> DataFrame:
    """Origin-destination counts: rides per (year, boarding stop, alighting stop)."""
    return rides.groupBy(F.year("ride_date").alias("year"), "board_stop", "alight_stop").agg(
        F.count(F.lit(1)).alias("ride_count")
    )


# Delay bands of ride records, as (label, upper bound in seconds, exclusive).
DELAY_BANDS = (("under_1m", 60), ("1m_to_1h", 3600), ("1h_to_1d", 86400))
OVER_LAST_BAND = "over_1d"


def delay_micros(rides: DataFrame) -> DataFrame:
    """Adds ``delay_us``: microseconds from tap-on to arrival at the collector.

    Computed on the zone-less values, so no session time zone or daylight-saving
    shift enters the difference.
    """
    return rides.withColumn("delay_us", X.micros_between("tap_on_at", "received_at"))


def whole_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, truncated toward zero."""
    return (micros / F.lit(1_000_000)).cast("bigint")


def ride_arrival_delays(rides: DataFrame) -> DataFrame:
    """Rides per tap-on month and delay band, with the largest delay in whole seconds."""
    r = delay_micros(rides)
    band = None
    for label, bound in DELAY_BANDS:
        cond = F.col("delay_us") < F.lit(bound * 1_000_000)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise(OVER_LAST_BAND)
    return r.groupBy(F.trunc(F.col("tap_on_at").cast("date"), "month").alias("month"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        whole_seconds(F.max("delay_us")).alias("max_delay_s"),
    )


def unknown_card_rides(rides: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards seen in rides that are neither registered nor named as a replaced card."""
    known = cards.select(F.col("card_id").alias("k")).union(
        cards.filter(F.col("old_card_id").isNotNull()).select(F.col("old_card_id").alias("k"))
    )
    per_card = rides.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.min("ride_date").alias("first_ride"),
        F.max("ride_date").alias("last_ride"),
    )
    return per_card.join(known, per_card["card_id"] == known["k"], "left_anti").orderBy(
        F.col("ride_count").desc(), "card_id"
    )


def trips_without_driver(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips whose driver id is NULL or not on the driver list."""
    d = drivers.select(F.col("driver_id").alias("known_driver"))
    return trips.join(d, trips["driver_id"] == d["known_driver"], "left_anti")


def plate_daily_usage(trips: DataFrame) -> DataFrame:
    """Trips, distinct routes, minutes and first start per bus plate and day."""
    return (
        with_trip_minutes(trips)
        .groupBy("plate_no", "trip_date")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.sum("transit_minutes").cast("bigint").alias("total_minutes"),
            F.min("start_time").alias("first_start"),
        )
    )


# --- Jobs over a folder of raw tables ---------------------------------------


def trip_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_durations(read_table(spark, folder, "bus_trips"), read_table(spark, folder, "drivers"))


def stop_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_search(
        read_table(spark, folder, "bus_stops"),
        read_table(spark, folder, "route_stops"),
        read_table(spark, folder, "bus_services"),
        read_table(spark, folder, "service_frequencies"),
    )


def replacement_card_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return replacement_card_usage(read_table(spark, folder, "fare_cards"), read_table(spark, folder, "card_rides"))


def replacements_used_more_job(spark: SparkSession, folder: str) -> DataFrame:
    return replacements_used_more(replacement_card_usage_job(spark, folder))


def replacements_even_old_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return replacements_even_old_usage(replacement_card_usage_job(spark, folder))


def busiest_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_stops(read_table(spark, folder, "card_rides"))


def busiest_stops_per_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_stops(read_table(spark, folder, "card_rides"), by=("route_id",))


def trip_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_minutes(read_table(spark, folder, "bus_trips"))


def stops_without_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return stops_without_route(read_table(spark, folder, "bus_stops"), read_table(spark, folder, "route_stops"))


def rides_per_card_job(spark: SparkSession, folder: str) -> DataFrame:
    return rides_per_card(read_table(spark, folder, "fare_cards"), read_table(spark, folder, "card_rides"))


def monthly_trip_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trip_counts(read_table(spark, folder, "bus_trips"))


def driver_monthly_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_monthly_minutes(read_table(spark, folder, "bus_trips"), read_table(spark, folder, "drivers"))


def route_frequency_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_frequency_bands(
        read_table(spark, folder, "bus_services"),
        read_table(spark, folder, "service_frequencies"),
        read_table(spark, folder, "route_stops"),
    )


def stop_keyword_search_any_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_keyword_search_any(read_table(spark, folder, "bus_stops"))


def yearly_route_ridership_job(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_route_ridership(read_table(spark, folder, "card_rides"))


def stop_pair_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_pair_flows(read_table(spark, folder, "card_rides"))


def ride_arrival_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    return ride_arrival_delays(read_table(spark, folder, "card_rides"))


def unknown_card_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_card_rides(read_table(spark, folder, "card_rides"), read_table(spark, folder, "fare_cards"))


def trips_without_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    return trips_without_driver(read_table(spark, folder, "bus_trips"), read_table(spark, folder, "drivers"))


def plate_daily_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return plate_daily_usage(read_table(spark, folder, "bus_trips"))


# --- Approximate and sampled reports ------------------------------------------


def approx_distinct_riders_per_stop(rides: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct cards boarding at each stop each year.

    A HyperLogLog sketch per (year, stop) is built map-side and merged after the
    shuffle, so the shuffle carries sketches rather than card ids. With
    ``lg_config_k=14`` the relative standard error is about 0.8%; small groups
    are held in the sketch's exact list mode, so counts below a few hundred come
    back exact.
    """
    return rides.groupBy(F.year("ride_date").alias("year"), "board_stop").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("card_id", lg_config_k)).alias("riders")
    )


def approx_trip_minutes_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile trip length per route over closed trips.

    ``percentile_approx`` keeps a mergeable quantile summary per route and returns
    values that occur among the route's trips, within ``1 / accuracy`` of the rank.
    """
    closed = with_trip_minutes(trips.filter(F.col("end_time").isNotNull()))
    q = F.percentile_approx("transit_minutes", [0.5, 0.9], accuracy)
    return closed.groupBy("route_id").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q")).select(
        "route_id", "trip_count",
        F.col("q")[0].cast("int").alias("median_minutes"), F.col("q")[1].cast("int").alias("p90_minutes"),
    )


def approx_heavy_hitter_stops(rides: DataFrame, share: float = 0.01) -> DataFrame:
    """Stops carrying at least ``share`` of a year's boardings plus alightings.

    The stop key space is bounded (a city's stops), so the per-(year, stop)
    traffic is counted exactly with partial aggregation: each task ships at most
    one count per stop, and the reported estimates carry no error at all. The
    year totals come from a window over those few counts.
    """
    r = rides.select(F.year("ride_date").alias("year"), F.explode(F.array("board_stop", "alight_stop")).alias("stop_id"))
    traffic = r.filter(F.col("stop_id").isNotNull()).groupBy("year", "stop_id").agg(
        F.count(F.lit(1)).alias("traffic_estimate")
    )
    total = F.sum("traffic_estimate").over(Window.partitionBy("year"))
    return traffic.withColumn("total", total).filter(F.col("traffic_estimate") >= F.col("total") * share).select(
        "year", "stop_id", "traffic_estimate"
    )


def sample_rides_by_year(rides: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each ride kept independently with ``fraction``.

    The same rate applies within every year, so each year is sampled at that rate.
    The draw of a row hashes the seed, its file and its place there, so it does not
    depend on how the files are split. ``rides`` must come straight from Parquet files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return rides.filter(draw < F.lit(int(fraction * (1 << 40))))


def approx_distinct_riders_per_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_riders_per_stop(read_table(spark, folder, "card_rides"))


def approx_trip_minutes_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_trip_minutes_quantiles(read_table(spark, folder, "bus_trips"))


def approx_heavy_hitter_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_stops(read_table(spark, folder, "card_rides"))


def sample_rides_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_rides_by_year(read_table(spark, folder, "card_rides"))


# --- Data-quality reports on trips and routes ----------------------------------


def overlapping_driver_trips(trips: DataFrame) -> DataFrame:
    """Trips that start before an earlier trip of the same driver and day has ended.

    Trips sent twice are taken once. Within each (driver, day), trips are ordered
    by start, end (NULL first), plate and route; ``overlapped_until`` is the
    latest end among the trips before, and a trip is listed when it starts
    before that. The window covers one driver's day, so its size is bounded by
    how many trips a driver makes in a day, not by the table.
    """
    t = trips.filter(F.col("driver_id").isNotNull()).distinct()
    w = (
        Window.partitionBy("driver_id", "trip_date")
        .orderBy("start_time", F.col("end_time").asc_nulls_first(), "plate_no", "route_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        t.withColumn("overlapped_until", F.max("end_time").over(w))
        .filter(F.col("start_time") < F.col("overlapped_until"))
        .select("driver_id", "trip_date", "plate_no", "route_id", "start_time", "end_time", "overlapped_until")
    )


def route_stop_sequence_gaps(route_stops: DataFrame) -> DataFrame:
    """Routes whose stop sequence numbers skip values or give one number to several stops."""
    rows = route_stops.distinct()
    per_seq = rows.groupBy("route_id", "stop_seq").agg(F.count_distinct("stop_id").alias("stops_at_seq"))
    per_route = per_seq.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("seq_count"),
        F.min("stop_seq").alias("first_seq"),
        F.max("stop_seq").alias("last_seq"),
        F.count(F.when(F.col("stops_at_seq") > 1, 1)).alias("shared_seqs"),
    )
    missing = (F.col("last_seq") - F.col("first_seq") + 1 - F.col("seq_count")).cast("bigint")
    return per_route.select(
        "route_id", "first_seq", "last_seq", "seq_count", missing.alias("missing_seqs"), "shared_seqs"
    ).filter((F.col("missing_seqs") > 0) | (F.col("shared_seqs") > 0))


def overlapping_driver_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_driver_trips(read_table(spark, folder, "bus_trips"))


def route_stop_sequence_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_stop_sequence_gaps(read_table(spark, folder, "route_stops"))


def rides_after_expiry(cards: DataFrame, rides: DataFrame) -> DataFrame:
    """Registered cards used after their expiry date: how many such rides and the first one.

    Rides are first counted per (card, day), so the join with the card list sees
    one row per card-day, and a heavy rider's rides are combined map-side.
    """
    per_day = rides.groupBy("card_id", "ride_date").agg(F.count(F.lit(1)).alias("n"))
    expiry = cards.filter(F.col("expiry").isNotNull()).select("card_id", "expiry").distinct()
    late = per_day.join(expiry, "card_id").filter(F.col("ride_date") > F.col("expiry"))
    return late.groupBy("card_id", "expiry").agg(
        F.sum("n").cast("bigint").alias("late_rides"), F.min("ride_date").alias("first_late_ride")
    )


def rides_after_expiry_job(spark: SparkSession, folder: str) -> DataFrame:
    return rides_after_expiry(read_table(spark, folder, "fare_cards"), read_table(spark, folder, "card_rides"))


TRANSFER_WINDOW_MINUTES = 60


def route_transfers(rides: DataFrame, window_minutes: int = TRANSFER_WINDOW_MINUTES) -> DataFrame:
    """Transfers between route pairs per year.

    A ride is a transfer when the same card's previous ride (by tap-on time,
    resends removed) was on another route, alighted at the stop this ride boards
    at, and was tapped on at most ``window_minutes`` earlier. The previous ride
    is found per card with ``previous_within_groups``, which spreads a very busy
    card over several tasks.
    """
    distinct = rides.groupBy(*[c for c in rides.columns if c != "received_at"]).agg(
        F.min("received_at").alias("received_at")
    )
    slim = distinct.select("card_id", "tap_on_at", "received_at", "route_id", "board_stop", "alight_stop", "ride_date")
    prev = previous_within_groups(
        slim, ["card_id"], "tap_on_at", "received_at", ["tap_on_at", "route_id", "alight_stop"]
    )
    gap = X.micros_between("prev_tap_on_at", "tap_on_at")
    hop = prev.filter(
        (F.col("prev_route_id") != F.col("route_id"))
        & (F.col("prev_alight_stop") == F.col("board_stop"))
        & (gap <= F.lit(window_minutes * 60_000_000))
    )
    return hop.groupBy(
        F.year("ride_date").alias("year"), F.col("prev_route_id").alias("from_route"), F.col("route_id").alias("to_route")
    ).agg(F.count(F.lit(1)).alias("transfers"))


def route_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_transfers(read_table(spark, folder, "card_rides"))


def stop_hourly_profile(rides: DataFrame) -> DataFrame:
    """Boardings per stop by weekday (1 = Monday) and hour of tap-on, with the average per such day.

    ``avg_boardings`` divides by the number of distinct ride dates falling on
    that weekday anywhere in the rides, a small per-weekday table.
    """
    weekday = ((F.dayofweek("ride_date") + 5) % 7 + 1).alias("weekday")
    counts = rides.groupBy("board_stop", weekday, F.hour("tap_on_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("boardings")
    )
    days = rides.select("ride_date").distinct().groupBy(weekday).agg(F.count(F.lit(1)).alias("days"))
    return counts.join(days, "weekday").select(
        "board_stop", "weekday", "hour", "boardings", (F.col("boardings") / F.col("days")).alias("avg_boardings")
    )


def stop_hourly_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_hourly_profile(read_table(spark, folder, "card_rides"))


MIN_REST_MINUTES = 10


def driver_rest_gaps(trips: DataFrame, min_rest_minutes: float = MIN_REST_MINUTES) -> DataFrame:
    """Trips that start less than ``min_rest_minutes`` after the driver's previous trip ended.

    Trips sent twice are taken once; a driver's trips are ordered by start, then
    end (NULL first). ``rest_minutes`` is the wall-clock time from the previous
    trip's end to this start, negative when they overlap; a previous trip without
    an end gives no row. The previous trip is found per driver with
    ``previous_within_groups``, which spreads a very busy driver over tasks.
    """
    t = trips.filter(F.col("driver_id").isNotNull()).distinct()
    prev = previous_within_groups(t, ["driver_id"], "start_time", "end_time", ["end_time"])
    rest = X.micros_between("prev_end_time", "start_time") / F.lit(60_000_000.0)
    return (
        prev.withColumn("rest_minutes", rest)
        .filter(F.col("rest_minutes") < F.lit(float(min_rest_minutes)))
        .select("driver_id", "trip_date", "route_id", "plate_no", "start_time", "prev_end_time", "rest_minutes")
    )


def driver_rest_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_rest_gaps(read_table(spark, folder, "bus_trips"))


def plate_idle_gaps(trips: DataFrame) -> DataFrame:
    """Idle time of each bus plate between consecutive trips of a day.

    Trips sent twice are taken once; a plate's trips of a day are ordered by
    start, then end (NULL first). ``idle_minutes`` runs from the previous trip's
    end to this start; a previous trip without an end gives no row, and
    overlapping trips give a negative gap.
    """
    t = trips.distinct()
    prev = previous_within_groups(t, ["plate_no", "trip_date"], "start_time", "end_time", ["end_time"])
    idle = X.micros_between("prev_end_time", "start_time") / F.lit(60_000_000.0)
    return prev.filter(F.col("prev_end_time").isNotNull()).select(
        "plate_no", "trip_date", "route_id", "start_time", "prev_end_time", idle.alias("idle_minutes")
    )


def plate_idle_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return plate_idle_gaps(read_table(spark, folder, "bus_trips"))
