"""Reports that complete the daily panel: roll-ups checked, waves found, fatality by vaccination level.

Locations do not report every day, and the two panels end on different dates. Values are
carried from one report to the next by running sums per location, whose length is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.plans.epidemic import countries
from tablecraft.sources.tables import read_table

WORLD = "World"
# A wave has at least this share of the population reported as cases in seven days.
WAVE_SHARE = 1 / 2000
# Width of the vaccination levels, in doses per 100 people.
LEVEL_WIDTH = 50


def _change(value: str) -> tuple[Column, Column]:
    """What a country adds to its continent's sum at a report: the change of its last known value, and itself once."""
    before = F.last(value, ignorenulls=True).over(
        Window.partitionBy("continent", "country").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col(value) - F.coalesce(before, F.lit(0)), F.when(F.col(value).isNotNull() & before.isNull(), 1)


def rollup_reconciliation(cases: DataFrame) -> DataFrame:
    """Cumulative cases and deaths of continent and world rows against the sum of their countries.

    A country counts with its last known value, so days without a report don't look like
    losses. Only changes are added up, so no panel is filled day by day.
    """
    parsed = cases.select(
        "continent", "location", "date", X.parse_count("total_cases").alias("cases"), X.parse_count("total_deaths").alias("deaths")
    )
    daily = countries(parsed).groupBy("continent", F.col("location").alias("country"), "date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    changes = {f"{value}_{name}": column for value in ("cases", "deaths") for name, column in zip(("change", "known"), _change(value))}
    above = F.explode(F.array_distinct(F.array("continent", F.lit(WORLD)))).alias("location")
    summed = daily.select("*", *[c.alias(n) for n, c in changes.items()]).select(above, "date", *changes, F.lit(True).alias("has_countries"))
    reported = parsed.filter(F.col("continent").isNull()).select(
        "location", "date", F.col("cases").alias("reported_cases"), F.col("deaths").alias("reported_deaths"), F.lit(True).alias("reported")
    )
    both = summed.unionByName(reported, allowMissingColumns=True).groupBy("location", "date")
    merged = both.agg(
        *[F.sum(c).alias(c) for c in changes], *[F.max(c).alias(c) for c in ("reported_cases", "reported_deaths", "reported", "has_countries")]
    )
    so_far = Window.partitionBy("location").orderBy("date")
    total = lambda value: F.when(F.sum(f"{value}_known").over(so_far) > 0, F.sum(f"{value}_change").over(so_far))
    told = merged.select(
        "*", total("cases").alias("country_cases"), total("deaths").alias("country_deaths"), F.max("has_countries").over(Window.partitionBy("location")).alias("is_group")
    )
    return told.filter(F.col("reported") & (F.col("is_group") | (F.col("location") == WORLD))).select(
        "location",
        "date",
        *[
            column
            for value in ("cases", "deaths")
            for column in (f"reported_{value}", f"country_{value}", (F.col(f"reported_{value}") - F.col(f"country_{value}")).alias(f"{value[:-1]}_difference"))
        ],
    )


def epidemic_waves(cases: DataFrame) -> DataFrame:
    """Each country's waves: unbroken runs of days with many cases in the seven days up to each.

    Days without a report count as days without cases. Repeated and revised reports count
    with their largest figures.
    """
    reports = countries(cases).groupBy("location", F.to_date("date").alias("day")).agg(
        F.max("new_cases").alias("cases"), F.max("new_deaths").alias("deaths"), F.max("population").alias("population")
    )
    spans = reports.groupBy("location").agg(F.max("population").alias("population"), F.min("day").alias("begin"), F.max("day").alias("stop"))
    days = spans.filter("population > 0").select("location", "population", F.explode(F.sequence("begin", "stop")).alias("day"))
    by_day = Window.partitionBy("location").orderBy("day")
    filled = days.join(reports.drop("population"), ["location", "day"], "left").fillna(0, ["cases", "deaths"])
    weekly = filled.withColumn("weekly", F.sum("cases").over(by_day.rowsBetween(-6, 0))).filter(F.col("weekly") >= F.col("population") * WAVE_SHARE)
    # days of one run keep their distance to the number of wave days before them
    runs = weekly.withColumn("run", F.date_sub("day", F.row_number().over(by_day)))
    peak = F.max(F.struct("weekly", (-F.unix_date("day")).alias("earliest"), "day"))
    waves = runs.groupBy("location", "population", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), peak.alias("peak"), F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths")
    )
    return waves.select(
        "location", "start_date", "end_date", F.col("peak.day").alias("peak_date"), (F.col("peak.weekly") / F.col("population") * 100_000).alias("peak_per_100k"), "total_cases", "total_deaths"
    )


def fatality_by_vaccination_level(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases at each level of doses per 100 people.

    The level of a report is that of the doses given in its location up to its date. Both panels
    are first summed per location and date; a running sum over the two together then
    gives every report the doses so far, whichever dates the panels share.
    """
    doses = vaccinations.distinct().groupBy("location", "date").agg(F.sum(X.parse_count("new_vaccinations")).alias("doses"))
    reports = countries(cases).groupBy("location", "date", "population").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"), F.lit(True).alias("reported"))
    until = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = reports.unionByName(doses, allowMissingColumns=True).withColumn("doses", F.coalesce(F.sum("doses").over(until), F.lit(0)))
    level = F.floor(X.percentage("doses", "population") / LEVEL_WIDTH) * LEVEL_WIDTH
    return (
        placed.filter("reported")
        .groupBy(level.cast("bigint").alias("level_from"))
        .agg(F.count_distinct("location").alias("location_count"), F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths"))
        .withColumn("death_pct", X.percentage("total_deaths", "total_cases"))
    )


def rollup_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_reconciliation(read_table(spark, folder, "case_reports"))


def epidemic_waves_job(spark: SparkSession, folder: str) -> DataFrame:
    return epidemic_waves(read_table(spark, folder, "case_reports"))


def fatality_by_vaccination_level_job(spark: SparkSession, folder: str) -> DataFrame:
    return fatality_by_vaccination_level(read_table(spark, folder, "case_reports"), read_table(spark, folder, "vaccination_reports"))
