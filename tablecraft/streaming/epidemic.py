"""Streaming epidemic reports: daily totals and vaccination coverage as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import running_sum
from tablecraft.plans.epidemic import countries, paired_vaccinations
from tablecraft.streaming.sinks import UpsertLog


def start_daily_totals(cases: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-date sums over country reports in streaming state, upserted as dates change."""
    sums = countries(cases).groupBy("date").agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    log = UpsertLog(f"{out}/daily", ["date"])
    return (
        sums.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: log.append(b, i))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = UpsertLog(f"{out}/daily", ["date"]).latest(spark)
    return latest.withColumn("death_pct", X.percentage("total_deaths", "total_cases")).orderBy("date")


def start_vaccination_pairs(
    cases: DataFrame, vaccinations: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pair country case reports with vaccination reports of the same location and date.

    A stream-stream join: each side's reports wait in streaming state until
    their partner arrives, whichever comes first. Pairs are appended through the
    exactly-once file sink.
    """
    pairs = paired_vaccinations(cases, vaccinations, countries_only=True)
    return (
        pairs.writeStream.format("parquet")
        .option("path", f"{out}/pairs")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_vaccination_coverage(spark: SparkSession, out: str) -> DataFrame:
    """Coverage over the pairs received so far: running totals per location, then the share."""
    pairs = spark.read.parquet(f"{out}/pairs")
    rows = running_sum(pairs, ["location"], "date", "new_vaccinations", "running_vaccinations")
    return rows.select(
        "continent", "location", "date", "population", "new_vaccinations",
        F.col("running_vaccinations").cast("bigint").alias("running_vaccinations"),
        X.percentage("running_vaccinations", "population").alias("vaccinated_pct"),
    )
