"""Panel reports against their SQL statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import panels as P
from tablecraft.plans import panels_sql as S
from tablecraft.plans.epidemic import overall_totals_job
from tablecraft.sources.tables import schema_of

from .sql_check import assert_same_rows

CASES = [
    ("rollup_reconciliation", P.rollup_reconciliation_job, S.ROLLUP_RECONCILIATION_SQL),
    ("epidemic_waves", P.epidemic_waves_job, S.EPIDEMIC_WAVES_SQL),
    ("fatality_by_vaccination_level", P.fatality_by_vaccination_level_job, S.FATALITY_BY_VACCINATION_LEVEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def day(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=n)


def reports(spark, rows):
    """Case reports from (continent, location, day, total_cases, new_cases)."""
    return spark.createDataFrame(
        [("X", c, loc, day(d), 10_000.0, total, new, None, new and new / 10) for c, loc, d, total, new in rows], schema_of("case_reports")
    )


def test_countries_count_with_their_last_known_value(spark):
    """B reports nothing on day 2 and a text that is no number on day 3; A's day 2 is sent twice."""
    rows = [
        ("Ka", "A", 1, "10", None), ("Ka", "B", 1, "5", None), ("Ka", "A", 2, "12", None), ("Ka", "A", 2, " 13 ", None), ("Ka", "B", 3, "x", None),
        ("Lo", "C", 2, "100", None), (None, "Ka", 0, "7", None), (None, "Ka", 2, "18", None), (None, "Ka", 2, "17", None), (None, "Ka", 4, None, None),
        (None, "World", 3, "118", None), (None, "High income", 3, "1", None),
    ]
    found = {(r["location"], r["date"]): (r["reported_cases"], r["country_cases"], r["case_difference"], r["country_deaths"]) for r in P.rollup_reconciliation(reports(spark, rows)).collect()}
    assert found == {
        ("Ka", day(0)): (7, None, None, None), ("Ka", day(2)): (18, 18, 0, None), ("Ka", day(4)): (None, 18, None, None), ("World", day(3)): (118, 118, 0, None),
    }


def test_a_wave_goes_on_over_days_without_a_report(spark):
    """Five cases in a week make a wave of 10,000 people."""
    rows = [("Ka", "A", d, None, n) for d, n in [(0, 0.0), (3, 5.0), (3, 4.0), (8, 6.0), (30, 5.0), (36, 0.0)]] + [(None, "Ka", 3, None, 100.0)]
    found = sorted((r["start_date"], r["end_date"], r["peak_date"], r["peak_per_100k"], r["total_cases"]) for r in P.epidemic_waves(reports(spark, rows)).collect())
    date = lambda n: day(n).date()
    assert found == [(date(3), date(14), date(8), pytest.approx(110), 11.0), (date(30), date(36), date(30), pytest.approx(50), 5.0)]


def test_levels_add_up_to_the_overall_totals(spark, sf):
    levels = P.fatality_by_vaccination_level_job(spark, sf).agg(F.sum("total_cases"), F.sum("total_deaths")).first()
    overall = overall_totals_job(spark, sf).first()
    assert tuple(levels) == pytest.approx((overall["total_cases"], overall["total_deaths"]))
