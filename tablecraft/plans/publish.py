"""Entry points that run a family of reports and write each under its own name.

Every report is written as a catalog table named ``prefix + report``; a rerun
replaces each table rather than appending to it. The returned DataFrame lists
each written report with the number of rows it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import epidemic, transit
from tablecraft.sources import tables

Job = Callable[[SparkSession, str], DataFrame]

TRANSIT_REPORTS: Mapping[str, Job] = {
    "trip_durations": transit.trip_durations_job,
    "stop_search": transit.stop_search_job,
    "replacement_card_usage": transit.replacement_card_usage_job,
    "replacements_used_more": transit.replacements_used_more_job,
    "replacements_even_old_usage": transit.replacements_even_old_usage_job,
    "busiest_stops": transit.busiest_stops_job,
}


def publish_reports(spark: SparkSession, folder: str, reports: Mapping[str, Job], prefix: str = "") -> DataFrame:
    written = []
    for name, job in reports.items():
        out = tables.write_table(job(spark, folder), prefix + name)
        written.append((name, out.count()))
    return spark.createDataFrame(written, "report string, row_count bigint")


def publish_transit_reports(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    return publish_reports(spark, folder, TRANSIT_REPORTS, prefix)


def publish_epidemic_reports(
    spark: SparkSession, folder: str, location: str | None = None, iso_code: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Write the epidemic reports for one location, refresh the staged coverage table and the view.

    The staged table and the view are rebuilt as part of the run; the result lists the
    reports alone.
    """
    reports: dict[str, Job] = {
        "country_series": epidemic.country_series_job,
        "fatality_rate": lambda s, f: epidemic.fatality_rate_job(s, f, location, iso_code),
        "infection_rate": lambda s, f: epidemic.infection_rate_job(s, f, location, iso_code),
        "peak_infection_by_country": epidemic.peak_infection_by_country_job,
        "peak_deaths_by_country": epidemic.peak_deaths_by_country_job,
        "peak_deaths_by_continent": epidemic.peak_deaths_by_continent_job,
        "daily_totals": epidemic.daily_totals_job,
        "overall_totals": epidemic.overall_totals_job,
        "vaccination_coverage": epidemic.vaccination_coverage_job,
    }
    written = publish_reports(spark, folder, reports, prefix)
    epidemic.vaccination_coverage_staged_job(spark, folder)
    epidemic.vaccination_coverage_view_job(spark, folder)
    return written
