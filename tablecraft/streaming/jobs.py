"""Streaming jobs over a folder of raw tables: run to the end of the input, return the result.

Outputs and checkpoints live under the session's shared checkpoint directory,
in a folder named after the job and the input folder, so running a job again on
the same input resumes where it stopped instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tablecraft.session import shared_dir
from tablecraft.streaming import epidemic as se
from tablecraft.streaming import housing as sh
from tablecraft.streaming import rides as sr
from tablecraft.streaming.sources import stream_table


# Layout version of the streaming state and outputs; raised whenever a job's
# state or output columns change, so old checkpoints are never resumed by new code.
STATE_VERSION = 3


def job_dirs(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    root = shared_dir(spark, "streams", f"v{STATE_VERSION}", job, tag)
    return f"{root}/out", f"{root}/checkpoint"


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_busiest_stops_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = job_dirs(spark, "busiest_stops", folder)
    _finish(sr.start_busiest_stops(stream_table(spark, folder, "card_rides"), out, ck))
    return sr.read_busiest_stops(spark, out)


def _hourly(spark: SparkSession, folder: str) -> str:
    out, ck = job_dirs(spark, "hourly_boardings", folder)
    _finish(*sr.start_hourly_boardings(stream_table(spark, folder, "card_rides"), out, ck))
    return out


def stream_hourly_boardings_job(spark: SparkSession, folder: str) -> DataFrame:
    return sr.read_hourly_boardings(spark, _hourly(spark, folder))


def stream_late_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return sr.read_late_rides(spark, _hourly(spark, folder))


def _dedup(spark: SparkSession, folder: str) -> str:
    out, ck = job_dirs(spark, "dedup_rides", folder)
    _finish(sr.start_dedup_rides(stream_table(spark, folder, "card_rides"), out, ck))
    return out


def stream_dedup_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return sr.read_dedup_rides(spark, _dedup(spark, folder))


def stream_card_journeys_job(spark: SparkSession, folder: str) -> DataFrame:
    return sr.read_card_journeys(spark, _dedup(spark, folder))


def stream_card_ride_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = job_dirs(spark, "card_ride_counts", folder)
    _finish(sr.start_card_ride_counts(stream_table(spark, folder, "card_rides"), out, ck))
    return sr.read_card_ride_counts(spark, out)


def stream_daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = job_dirs(spark, "daily_totals", folder)
    _finish(se.start_daily_totals(stream_table(spark, folder, "case_reports"), out, ck))
    return se.read_daily_totals(spark, out)


def stream_vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = job_dirs(spark, "vaccination_coverage", folder)
    cases = stream_table(spark, folder, "case_reports")
    vacc = stream_table(spark, folder, "vaccination_reports")
    _finish(se.start_vaccination_pairs(cases, vacc, out, ck))
    return se.read_vaccination_coverage(spark, out)


def stream_clean_housing_records_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = job_dirs(spark, "clean_housing_records", folder)
    _finish(sh.start_clean_housing(stream_table(spark, folder, "housing_records"), out, ck))
    return sh.read_clean_housing(spark, out)
