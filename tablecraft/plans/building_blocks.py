"""Single relational steps of the reports, each run over a whole raw table.

Every function here takes a SparkSession and the folder of raw tables and shows
one building block (a scan, a table change, a filter, a join, an aggregate, a
window, a sort, a set operation or a scalar function) on the table it is used
with in the reports. They double as small, checkable examples of how each step
is written in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import match_counts, number_within_groups, running_sum, top_k_per_group
from tablecraft.plans.transit import stop_search
from tablecraft.sources import tables
from tablecraft.sources.tables import read_table

# Each staging example writes its own table, so running one never changes another's result.
TYPED_STAGE = "country_day_typed"
APPENDED_STAGE = "country_day_appended"
RESTAGED_STAGE = "country_day_restaged"
COUNTRY_DAY_DDL = "location STRING, date TIMESTAMP_NTZ, new_cases DECIMAL(18,0)"
ROLLUP_VIEW = "rollup_reports"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --- Scans, staged tables, views and table changes ---------------------------


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """A whole table, every column."""
    return _t(spark, folder, "housing_records")


def _stage_country_days(spark: SparkSession, table: str, df: DataFrame) -> None:
    tables.drop_table_if_exists(spark, table)
    tables.create_typed_table(spark, table, COUNTRY_DAY_DDL)
    tables.insert_select(spark, table, df.select("location", "date", "new_cases"))


def create_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """An empty table with declared types, then filled with the country reports."""
    _stage_country_days(spark, TYPED_STAGE, _t(spark, folder, "case_reports").filter(F.col("continent").isNotNull()))
    return spark.table(TYPED_STAGE)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends by position into one typed table: country rows, then roll-up rows."""
    cases = _t(spark, folder, "case_reports")
    _stage_country_days(spark, APPENDED_STAGE, cases.filter(F.col("continent").isNotNull()))
    rollups = cases.filter(F.col("continent").isNull()).select("location", "date", "new_cases")
    tables.insert_select(spark, APPENDED_STAGE, rollups)
    return spark.table(APPENDED_STAGE)


def drop_table_if_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Staging run twice: dropping first means the second run does not double the rows."""
    countries = _t(spark, folder, "case_reports").filter(F.col("continent").isNotNull())
    _stage_country_days(spark, RESTAGED_STAGE, countries)
    _stage_country_days(spark, RESTAGED_STAGE, countries)
    return spark.table(RESTAGED_STAGE)


def create_view(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up rows of the case panel published under a view name."""
    rollups = _t(spark, folder, "case_reports").filter(F.col("continent").isNull())
    return tables.create_view(rollups, ROLLUP_VIEW)


def add_column(spark: SparkSession, folder: str) -> DataFrame:
    return tables.add_column(_t(spark, folder, "housing_records"), "sale_day", "date")


def update_column(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return tables.update_column(sales, "sale_date", X.midnight("sale_date")).select("unique_id", "sale_date")


def update_from_join(spark: SparkSession, folder: str) -> DataFrame:
    """Missing property addresses updated from another record of the same parcel."""
    sales = _t(spark, folder, "housing_records")
    out = tables.update_from_join(
        sales, sales, ["parcel_id"], "property_address", "property_address", "unique_id",
        where=F.col("property_address").isNull(),
    )
    return out.select("unique_id", "parcel_id", "property_address")


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose sold_as_vacant is 'No' removed; NULL answers stay."""
    return tables.delete_where(_t(spark, folder, "housing_records"), F.col("sold_as_vacant") == "No")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return tables.drop_columns(_t(spark, folder, "housing_records"), "sale_date", "property_address", "owner_address")


# --- Projections and filters --------------------------------------------------


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    trips = _t(spark, folder, "bus_trips")
    return trips.select(
        F.col("driver_id").alias("driver"),
        F.month("trip_date").alias("month"),
        F.col("plate_no").alias("plate"),
        F.col("route_id").alias("route"),
    )


def project_extend(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.withColumn("death_pct", X.percentage("new_deaths", "new_cases"))


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "case_reports").filter(F.col("new_cases") > 1000)


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "fare_cards").filter(F.col("old_card_id").isNotNull())


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "bus_trips").filter(F.month("trip_date").isin(5, 7, 10, 11))


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "service_frequencies").filter(F.col("weekday_freq").between(6, 12))


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive substring patterns, with each spelling listed (as a LIKE search does)."""
    stops = _t(spark, folder, "bus_stops")
    return stops.filter(F.col("description").like("%bridge%") | F.col("description").like("%Bridge%"))


def filter_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Three-valued AND / OR: a row passes only when the whole predicate is true."""
    freq = _t(spark, folder, "service_frequencies")
    return freq.filter(
        ((F.col("weekday_freq") > 12) | (F.col("weekend_freq") > 12)) & (F.col("route_id") > 0)
    )


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    freq = _t(spark, folder, "service_frequencies")
    return freq.select("route_id", "weekday_freq", X.frequency_band("weekday_freq").alias("frequency_band"))


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Named steps: rides per route and month, each route's monthly average, busy months."""
    rides = _t(spark, folder, "card_rides")
    monthly = rides.groupBy("route_id", F.trunc("ride_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    average = monthly.groupBy("route_id").agg(F.avg("rides").alias("avg_rides"))
    return monthly.join(average, "route_id").filter(F.col("rides") > F.col("avg_rides")).select(
        "route_id", "month", "rides"
    )


# --- Joins --------------------------------------------------------------------


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    trips, drivers = _t(spark, folder, "bus_trips"), _t(spark, folder, "drivers")
    return trips.join(drivers, "driver_id", "inner").select("driver_id", "driver_name", "plate_no", "trip_date")


def join_composite(spark: SparkSession, folder: str) -> DataFrame:
    cases, vacc = _t(spark, folder, "case_reports"), _t(spark, folder, "vaccination_reports")
    return cases.join(vacc.select("location", "date", "new_vaccinations"), ["location", "date"], "inner").select(
        "location", "date", "new_cases", "new_vaccinations"
    )


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    stops, bridge = _t(spark, folder, "bus_stops"), _t(spark, folder, "route_stops")
    return stops.join(bridge.select("stop_id", "route_id"), "stop_id", "left").select("stop_id", "route_id")


def join_left_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop through the bridge to its route and frequency; a miss nulls all later hops."""
    return stop_search(
        _t(spark, folder, "bus_stops"), _t(spark, folder, "route_stops"), _t(spark, folder, "bus_services"),
        _t(spark, folder, "service_frequencies"), keywords=None,
    )


def join_self_unequal(spark: SparkSession, folder: str) -> DataFrame:
    """A card joined to the card it replaces (equality plus a not-equal residual).

    The equality relates two different columns, so each card meets only the rows
    of the one card it names, never every other card of a group.
    """
    cards = _t(spark, folder, "fare_cards")
    a, b = cards.alias("a"), cards.alias("b")
    return a.join(
        b, (F.col("a.old_card_id") == F.col("b.card_id")) & (F.col("a.card_id") != F.col("b.card_id")), "inner"
    ).select(
        F.col("a.card_id").alias("card_id"), F.col("a.old_card_id").alias("old_card_id"),
        F.col("b.expiry").alias("old_expiry"),
    )


def correlated_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each replacement card, the rides on the card it replaced (0 when none)."""
    cards = _t(spark, folder, "fare_cards").filter(F.col("old_card_id").isNotNull()).select("card_id", "old_card_id")
    return match_counts(cards, _t(spark, folder, "card_rides"), "old_card_id", "card_id", "old_ride_count")


# --- Aggregates ---------------------------------------------------------------


def group_by_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "case_reports").groupBy("location", "population").agg(F.count(F.lit(1)).alias("reports"))


def group_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped on a computed key and on a key that is then not selected."""
    rides = _t(spark, folder, "card_rides")
    return (
        rides.groupBy(F.year("ride_date").alias("year"), "route_id", F.col("board_stop").alias("stop_id"))
        .agg(F.count(F.lit(1)).alias("traffic_count"))
        .drop("route_id")
    )


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "card_rides").groupBy(F.year("ride_date").alias("year")).agg(F.count("*").alias("rides"))


def count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    cards = _t(spark, folder, "fare_cards")
    return cards.groupBy("card_type").agg(F.count("old_card_id").alias("replacements"))


def sum_grouped(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.groupBy("continent").agg(F.sum("new_cases").alias("new_cases"))


def max_grouped(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.groupBy("continent").agg(F.max(X.parse_count("total_cases")).alias("peak_cases"))


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregates without grouping: exactly one row, even for an empty table."""
    sales = _t(spark, folder, "housing_records")
    return sales.agg(
        F.count(F.lit(1)).alias("records"), F.sum("sale_price").alias("total_price"), F.max("sale_price").alias("top_price")
    )


def ratio_of_sums(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports").filter(F.col("continent").isNotNull())
    return cases.groupBy("continent").agg(
        X.percentage(F.sum("new_deaths"), F.sum("new_cases")).alias("death_pct")
    )


def reaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (year, route, stop) merged to (year, stop)."""
    partial = group_by_expression(spark, folder)
    return partial.groupBy("year", "stop_id").agg(F.sum("traffic_count").alias("traffic_count"))


def select_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "housing_records").select("parcel_id", "land_use").distinct()


# --- Windows, sorts, set operations ---------------------------------------------


def row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each parcel numbered by id, however many records one parcel has."""
    sales = _t(spark, folder, "housing_records").select("unique_id", "parcel_id")
    return number_within_groups(sales, ["parcel_id"], "unique_id", "sale_seq")


def running_sum_block(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative new cases per country by date (rows of one date share a total)."""
    cases = _t(spark, folder, "case_reports").filter(F.col("continent").isNotNull()).select("location", "date", "new_cases")
    return running_sum(cases, ["location"], "date", "new_cases", "running_cases")


def sort_columns(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.select("location", "date", "new_cases").orderBy(F.col("location").asc(), F.col("date").desc())


def sort_computed(spark: SparkSession, folder: str) -> DataFrame:
    trips = _t(spark, folder, "bus_trips")
    return trips.select(
        "plate_no", "start_time", X.minutes_between("start_time", "end_time").alias("transit_minutes")
    ).orderBy("transit_minutes")


def top_k_per_group_block(spark: SparkSession, folder: str) -> DataFrame:
    """The three routes with most rides in each year."""
    rides = _t(spark, folder, "card_rides")
    per_route = rides.groupBy(F.year("ride_date").alias("year"), "route_id").agg(F.count(F.lit(1)).alias("rides"))
    ranked = top_k_per_group(per_route, ["year"], [F.col("rides").desc(), F.col("route_id")], 3)
    return ranked.select("year", "route_id", "rides", F.col("rank").cast("int").alias("rank")).orderBy("year", "rank")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    rides = _t(spark, folder, "card_rides")
    boarded = rides.select("ride_date", F.col("board_stop").alias("stop_id"))
    alighted = rides.select("ride_date", F.col("alight_stop").alias("stop_id"))
    return boarded.union(alighted)


# --- Scalar functions -----------------------------------------------------------


def date_year(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "bus_trips").select("plate_no", "trip_date", F.year("trip_date").alias("year"))


def date_month(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "bus_trips").select("plate_no", "trip_date", F.month("trip_date").alias("month"))


def minutes_between(spark: SparkSession, folder: str) -> DataFrame:
    trips = _t(spark, folder, "bus_trips")
    return trips.select("start_time", "end_time", X.minutes_between("start_time", "end_time").alias("minutes"))


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "housing_records").select("unique_id", F.col("sale_date").cast("date").alias("sale_day"))


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.select("location", "date", X.blank_to_null("total_cases").try_cast("decimal(18,0)").alias("total_cases"))


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.select("location", "date", X.parse_count("total_deaths").cast("int").alias("total_deaths"))


def cast_bigint(spark: SparkSession, folder: str) -> DataFrame:
    vacc = _t(spark, folder, "vaccination_reports")
    return vacc.select("location", "date", X.parse_count("new_vaccinations").alias("new_vaccinations"))


def percentage(spark: SparkSession, folder: str) -> DataFrame:
    cases = _t(spark, folder, "case_reports")
    return cases.select(
        "location", "date", X.percentage(X.parse_count("total_cases"), "population").alias("infected_pct")
    )


def modulo(spark: SparkSession, folder: str) -> DataFrame:
    rides = _t(spark, folder, "card_rides")
    per_card = rides.groupBy("card_id").agg(F.count(F.lit(1)).alias("rides"))
    return per_card.select("card_id", "rides", (F.col("rides") % 2 == 0).alias("even"))


def add_subtract(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    pos = F.locate(",", "property_address")
    return sales.select("unique_id", (pos - 1).alias("street_end"), (pos + 1).alias("city_start"))


def null_fallback(spark: SparkSession, folder: str) -> DataFrame:
    rides = _t(spark, folder, "card_rides")
    return rides.select("card_id", "board_stop", F.coalesce("alight_stop", "board_stop").alias("last_stop"))


def string_substring(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return sales.select("unique_id", F.substr("legal_reference", F.lit(1), F.lit(8)).alias("recorded_on"))


def string_position(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return sales.select("unique_id", F.locate(",", "property_address").alias("comma_at"))


def string_length(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return sales.select("unique_id", X.trimmed_length("owner_name").alias("name_length"))


def string_replace(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return sales.select("unique_id", F.replace("owner_address", F.lit(","), F.lit(".")).alias("dotted"))


def string_part_from_right(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, "housing_records")
    return sales.select("unique_id", X.part_from_right("owner_address", 2, ",.").alias("owner_city"))
