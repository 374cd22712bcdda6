"""Ingest jobs: raw report and ride files into typed, validated tables.

Each job reads files with a declared schema, sends rows that fail validation to a
quarantine table with the reason, and writes the clean table. Each write goes to a
new folder and the table's name follows when it is complete, so an interrupted run
leaves the previous output in place and a rerun produces the same table with no row
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.sources import tables
from tablecraft.sources.tables import read_table

RIDE_FIELDS = ("card_id", "ride_date", "route_id", "board_stop", "tap_on_at")
RIDES_TABLE = "card_rides_clean"
RIDES_QUARANTINE = "card_rides_quarantine"
BAD_RIDES_TABLE = "bad_card_rides"
CASES_TABLE = "case_panel"
CASES_QUARANTINE = "case_panel_quarantine"
VACCINATIONS_TABLE = "vaccination_panel"
VACCINATIONS_QUARANTINE = "vaccination_panel_quarantine"


def ride_rejections(rides: DataFrame, stops: DataFrame) -> DataFrame:
    """Rides with ``reason``: the first failed check, or NULL for a good row.

    Checks in order: a required field missing, tap-on day differing from the ride
    date, an unknown boarding stop, an unknown alighting stop. Stop ids are looked
    up with two left joins against the distinct stop ids.
    """
    known = stops.select(F.col("stop_id")).distinct()
    kb = known.select(F.col("stop_id").alias("kb"))
    ka = known.select(F.col("stop_id").alias("ka"))
    looked = rides.join(kb, rides["board_stop"] == kb["kb"], "left").join(ka, F.col("alight_stop") == ka["ka"], "left")
    missing = F.lit(False)
    for c in RIDE_FIELDS:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, "missing_field")
        .when(F.to_date("tap_on_at") != F.col("ride_date"), "date_mismatch")
        .when(F.col("kb").isNull(), "unknown_board_stop")
        .when(F.col("alight_stop").isNotNull() & F.col("ka").isNull(), "unknown_alight_stop")
    )
    return looked.select(*rides.columns, reason.alias("reason"))


def drop_resends(rides: DataFrame, arrival: str = "received_at") -> DataFrame:
    """One row per set of rows equal in every column but ``arrival``: the earliest arrival."""
    keys = [c for c in rides.columns if c != arrival]
    return rides.groupBy(*keys).agg(F.min(arrival).alias(arrival)).select(*rides.columns)


def quarantine_bad_rides(rides: DataFrame, stops: DataFrame) -> DataFrame:
    return ride_rejections(rides, stops).filter(F.col("reason").isNotNull())


def clean_rides(rides: DataFrame, stops: DataFrame) -> DataFrame:
    good = ride_rejections(rides, stops).filter(F.col("reason").isNull()).drop("reason")
    return drop_resends(good)


def load_card_rides(
    spark: SparkSession, ride_files: str, stops: DataFrame,
    table: str = RIDES_TABLE, quarantine: str = RIDES_QUARANTINE,
) -> DataFrame:
    """Load ride files into the clean ride table, setting bad rows aside first."""
    raw = spark.read.schema(tables.schema_of("card_rides")).parquet(ride_files)
    tables.write_table(quarantine_bad_rides(raw, stops), quarantine)
    return tables.write_table(clean_rides(raw, stops), table)


def _count_checks(columns: tuple[str, ...]) -> tuple[Column, dict[str, Column]]:
    bad = F.lit(False)
    parsed = {}
    for c in columns:
        bad = bad | X.is_bad_count_text(c)
        parsed[c] = X.parse_count(c)
    return bad, parsed


def typed_case_panel(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(panel, quarantine): distinct reports with counts as 64-bit numbers and a revision flag."""
    bad, parsed = _count_checks(("total_cases", "total_deaths"))
    distinct = cases.distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("location", "date"))
    flagged = distinct.withColumn("conflict", versions > 1).withColumn("__bad", bad)
    panel = flagged.filter(~F.col("__bad")).withColumns(parsed).drop("__bad")
    quarantine = flagged.filter(F.col("__bad")).drop("__bad", "conflict")
    return panel.select(*cases.columns, "conflict"), quarantine


def typed_vaccination_panel(vaccinations: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad, parsed = _count_checks(("total_vaccinations", "new_vaccinations"))
    distinct = vaccinations.distinct().withColumn("__bad", bad)
    panel = distinct.filter(~F.col("__bad")).withColumns(parsed).drop("__bad")
    return panel.select(*vaccinations.columns), distinct.filter(F.col("__bad")).drop("__bad")


def load_case_reports(
    spark: SparkSession, report_files: str, table: str = CASES_TABLE, quarantine: str = CASES_QUARANTINE
) -> DataFrame:
    raw = spark.read.schema(tables.schema_of("case_reports")).parquet(report_files)
    panel, bad = typed_case_panel(raw)
    tables.write_table(bad, quarantine)
    return tables.write_table(panel, table)


def load_vaccination_reports(
    spark: SparkSession, report_files: str, table: str = VACCINATIONS_TABLE,
    quarantine: str = VACCINATIONS_QUARANTINE,
) -> DataFrame:
    raw = spark.read.schema(tables.schema_of("vaccination_reports")).parquet(report_files)
    panel, bad = typed_vaccination_panel(raw)
    tables.write_table(bad, quarantine)
    return tables.write_table(panel, table)


def load_card_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_card_rides(spark, tables.table_path(folder, "card_rides"), read_table(spark, folder, "bus_stops"))


def quarantine_bad_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    rides, stops = read_table(spark, folder, "card_rides"), read_table(spark, folder, "bus_stops")
    return tables.write_table(quarantine_bad_rides(rides, stops), BAD_RIDES_TABLE)


def load_case_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_case_reports(spark, tables.table_path(folder, "case_reports"))


def load_vaccination_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_vaccination_reports(spark, tables.table_path(folder, "vaccination_reports"))
