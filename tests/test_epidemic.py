"""Epidemic panel reports against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import epidemic as E
from tablecraft.plans import epidemic_sql as S

from .sql_check import assert_same_rows, rows_of_spark

ISO = S.TEST_ISO_CODE

CASES = [
    ("country_series", E.country_series_job, S.COUNTRY_SERIES_SQL),
    ("fatality_rate", functools.partial(E.fatality_rate_job, iso_code=ISO), S.FATALITY_RATE_SQL),
    ("infection_rate", functools.partial(E.infection_rate_job, iso_code=ISO), S.INFECTION_RATE_SQL),
    ("peak_infection_by_country", E.peak_infection_by_country_job, S.PEAK_INFECTION_BY_COUNTRY_SQL),
    ("peak_deaths_by_country", E.peak_deaths_by_country_job, S.PEAK_DEATHS_BY_COUNTRY_SQL),
    ("peak_deaths_by_continent", E.peak_deaths_by_continent_job, S.PEAK_DEATHS_BY_CONTINENT_SQL),
    ("daily_totals", E.daily_totals_job, S.DAILY_TOTALS_SQL),
    ("overall_totals", E.overall_totals_job, S.OVERALL_TOTALS_SQL),
    ("vaccination_coverage", E.vaccination_coverage_job, S.VACCINATION_COVERAGE_SQL),
    ("vaccination_coverage_staged", E.vaccination_coverage_staged_job, S.VACCINATION_COVERAGE_STAGED_SQL),
    ("vaccination_coverage_view", E.vaccination_coverage_view_job, S.VACCINATION_COVERAGE_VIEW_SQL),
    ("parse_case_measures", E.parse_case_measures_job, S.PARSE_CASE_MEASURES_SQL),
    ("continent_daily_totals", E.continent_daily_totals_job, S.CONTINENT_DAILY_TOTALS_SQL),
    ("weekly_case_totals", E.weekly_case_totals_job, S.WEEKLY_CASE_TOTALS_SQL),
    ("first_case_date", E.first_case_date_job, S.FIRST_CASE_DATE_SQL),
    ("location_peak_day", E.location_peak_day_job, S.LOCATION_PEAK_DAY_SQL),
    ("rollup_locations", E.rollup_locations_job, S.ROLLUP_LOCATIONS_SQL),
    ("deaths_by_continent_sum", E.deaths_by_continent_sum_job, S.DEATHS_BY_CONTINENT_SUM_SQL),
    ("vaccination_report_gaps", E.vaccination_report_gaps_job, S.VACCINATION_REPORT_GAPS_SQL),
    ("reported_vs_running_vaccinations", E.reported_vs_running_vaccinations_job,
     S.REPORTED_VS_RUNNING_VACCINATIONS_SQL),
    ("case_report_conflicts", E.case_report_conflicts_job, S.CASE_REPORT_CONFLICTS_SQL),
    ("rolling_7day_cases", E.rolling_7day_cases_job, S.ROLLING_7DAY_CASES_SQL),
    ("continent_daily_vaccinations", E.continent_daily_vaccinations_job, S.CONTINENT_DAILY_VACCINATIONS_SQL),
    ("continent_vaccination_coverage", E.continent_vaccination_coverage_job, S.CONTINENT_VACCINATION_COVERAGE_SQL),
    ("location_case_anomalies", E.location_case_anomalies_job, S.LOCATION_CASE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_parse_count(spark):
    from tablecraft.functions.expressions import is_bad_count_text, parse_count

    df = spark.createDataFrame([("12",), (" 7 ",), ("",), (" ",), ("abc",), ("-3",), ("1.5",), (None,)], "t string")
    got = [tuple(r) for r in df.select(parse_count("t"), is_bad_count_text("t")).collect()]
    assert got == [(12, False), (7, False), (None, False), (None, False), (None, True), (-3, False),
                   (None, True), (None, False)]


def test_peak_deaths_compares_numbers(spark):
    cases = spark.createDataFrame(
        [("A", "X", "9"), ("A", "X", "10"), ("A", "X", None), ("A", "Y", "7")],
        "continent string, location string, total_deaths string",
    )
    assert E.peak_deaths_by_country(cases).filter("location = 'X'").first().peak_deaths == 10
    # two countries peaking at 10 and 7: the continent shows 10, not 17
    assert E.peak_deaths_by_continent(cases).first().peak_deaths == 10


def test_daily_totals_zero_guard(spark):
    d = dt.datetime
    cases = spark.createDataFrame(
        [("A", d(2020, 1, 1), 0.0, 1.0), ("A", d(2020, 1, 2), 8.0, 1.0)],
        "continent string, date timestamp_ntz, new_cases double, new_deaths double",
    )
    assert [r.death_pct for r in E.daily_totals(cases).collect()] == [None, 12.5]


def test_running_sum_range_frame(spark):
    d = dt.datetime
    cases = spark.createDataFrame(
        [("A", "L", d(2020, 1, day), 100.0) for day in (1, 2, 3)],
        "continent string, location string, date timestamp_ntz, population double",
    )
    vacc = spark.createDataFrame(
        [("L", d(2020, 1, 1), None), ("L", d(2020, 1, 2), "5"), ("L", d(2020, 1, 2), "7"), ("L", d(2020, 1, 3), None)],
        "location string, date timestamp_ntz, new_vaccinations string",
    )
    got = [r.running_vaccinations for r in E.vaccination_coverage(cases, vacc).collect()]
    assert got == [None, 12, 12, 12]


def test_coverage_sorted_and_last_equals_total(spark, sf):
    cov = E.vaccination_coverage_job(spark, sf)
    keys = rows_of_spark(cov.select("location", "date"))
    assert keys == sorted(keys)
    last = cov.groupBy("location").agg(F.max_by("running_vaccinations", "date").alias("last"))
    totals = cov.groupBy("location").agg(F.sum("new_vaccinations").alias("total"))
    bad = last.join(totals, "location").filter(~F.col("last").eqNullSafe(F.col("total")))
    assert bad.count() == 0


def test_staged_rerun_does_not_double(spark, sf):
    first = E.vaccination_coverage_staged_job(spark, sf).count()
    assert E.vaccination_coverage_staged_job(spark, sf).count() == first
    assert dict(spark.table(E.COVERAGE_STAGE_TABLE).dtypes)["population"] == "decimal(18,0)"


def test_view_is_replaced_and_reads_current_tables(spark, data_root, tmp_path):
    import shutil

    for t in ("case_reports", "vaccination_reports"):
        shutil.copyfile(f"{data_root}/sf0.001/{t}.parquet", tmp_path / f"{t}.parquet")
    first = E.vaccination_coverage_view_job(spark, str(tmp_path)).count()
    # swap in larger tables under the same paths: the view must follow them
    for t in ("case_reports", "vaccination_reports"):
        shutil.copyfile(f"{data_root}/sf0.01/{t}.parquet", tmp_path / f"{t}.parquet")
    spark.catalog.clearCache()
    later = spark.table(E.COVERAGE_VIEW).count()
    assert later == E.vaccination_coverage_job(spark, f"{data_root}/sf0.01").count()
    assert later != first
