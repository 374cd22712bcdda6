"""Ingest jobs against SQL, plus reruns and hand-built bad rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tablecraft.plans import ingest as I
from tablecraft.plans import ingest_sql as S

from .sql_check import assert_same_rows, rows_of_spark

CASES = [
    ("load_card_rides", I.load_card_rides_job, S.LOAD_CARD_RIDES_SQL),
    ("quarantine_bad_rides", I.quarantine_bad_rides_job, S.QUARANTINE_BAD_RIDES_SQL),
    ("load_case_reports", I.load_case_reports_job, S.LOAD_CASE_REPORTS_SQL),
    ("load_vaccination_reports", I.load_vaccination_reports_job, S.LOAD_VACCINATION_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_rerun_gives_same_table(spark, sf):
    first = sorted(rows_of_spark(I.load_card_rides_job(spark, sf)), key=repr)
    second = sorted(rows_of_spark(I.load_card_rides_job(spark, sf)), key=repr)
    assert first == second and len(first) == len(set(first))


def test_reasons_first_failure_wins(spark):
    t = dt.datetime(2020, 1, 1, 8)
    d = dt.date(2020, 1, 1)
    rides = spark.createDataFrame(
        [
            (1, d, 1, 5, 6, t, t),  # good
            (1, d, 1, 5, 6, t, t + dt.timedelta(minutes=9)),  # resend of the good row
            (None, d, 1, 99, 6, t, t),  # missing card and unknown stop: missing wins
            (2, dt.date(2020, 1, 2), 1, 99, 6, t, t),  # date mismatch and unknown stop
            (3, d, 1, 99, None, t, t),
            (4, d, 1, 5, 98, t, t),
            (5, d, 1, 5, None, t, t),
        ],
        "card_id bigint, ride_date date, route_id bigint, board_stop bigint, alight_stop bigint, "
        "tap_on_at timestamp_ntz, received_at timestamp_ntz",
    )
    stops = spark.createDataFrame([(5,), (6,)], "stop_id bigint")
    reasons = [r.reason for r in I.quarantine_bad_rides(rides, stops).orderBy("tap_on_at", "alight_stop").collect()]
    assert sorted(reasons) == sorted(["missing_field", "date_mismatch", "unknown_board_stop", "unknown_alight_stop"])
    clean = I.clean_rides(rides, stops).collect()
    assert sorted((r.card_id, r.received_at) for r in clean) == [(1, t), (5, t)]
