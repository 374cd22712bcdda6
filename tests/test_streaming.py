"""Streaming jobs end equal to the batch results, also when files arrive in parts and the job restarts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tablecraft.plans import cleaning_sql, epidemic_sql
from tablecraft.plans.cleaning import clean_sales
from tablecraft.plans.journeys_sql import CARD_JOURNEYS_SQL
from tablecraft.plans.transit import busiest_stops
from tablecraft.sources.tables import read_table, schema_of
from tablecraft.streaming import epidemic as se
from tablecraft.streaming import housing as sh
from tablecraft.streaming import jobs as J
from tablecraft.streaming import rides as sr
from tablecraft.streaming import rides_sql as S
from tablecraft.streaming.sources import stream_files

from .sql_check import assert_same_rows, rows_of_spark

CASES = [
    ("stream_hourly_boardings", J.stream_hourly_boardings_job, S.STREAM_HOURLY_BOARDINGS_SQL),
    ("stream_late_rides", J.stream_late_rides_job, S.STREAM_LATE_RIDES_SQL),
    ("stream_dedup_rides", J.stream_dedup_rides_job, S.STREAM_DEDUP_RIDES_SQL),
    ("stream_card_journeys", J.stream_card_journeys_job, CARD_JOURNEYS_SQL),
    ("stream_card_ride_counts", J.stream_card_ride_counts_job, S.STREAM_CARD_RIDE_COUNTS_SQL),
    ("stream_daily_totals", J.stream_daily_totals_job, epidemic_sql.DAILY_TOTALS_SQL),
    ("stream_vaccination_coverage", J.stream_vaccination_coverage_job, epidemic_sql.VACCINATION_COVERAGE_SQL),
    ("stream_clean_housing_records", J.stream_clean_housing_records_job, cleaning_sql.CLEAN_HOUSING_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_result_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def _land_in_parts(src: str, landing: str, parts: int, first: int) -> list[str]:
    """Split a table file, in stored order, into ``parts`` files; land the first ``first`` of them."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(landing, f"part-{i:03d}.parquet")
        chunk = table.slice(i * step, step)
        names.append((name, chunk))
    os.makedirs(landing, exist_ok=True)
    for name, chunk in names[:first]:
        pq.write_table(chunk, name)
    return names


def _land_rest(names, first: int) -> None:
    for name, chunk in names[first:]:
        pq.write_table(chunk, name)


def _bag(df):
    return sorted(rows_of_spark(df), key=repr)


def test_ride_streams_resume_after_stop(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.01/card_rides.parquet"
    landing = str(tmp_path / "landing")
    names = _land_in_parts(src, landing, parts=4, first=2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        rides = stream_files(spark, landing, "card_rides", max_files_per_trigger=1)
        for q in (sr.start_busiest_stops(rides, f"{out}/b", f"{ck}/b"),
                  *sr.start_hourly_boardings(rides, f"{out}/h", f"{ck}/h"),
                  sr.start_dedup_rides(rides, f"{out}/d", f"{ck}/d"),
                  sr.start_card_ride_counts(rides, f"{out}/c", f"{ck}/c")):
            q.awaitTermination()

    run()
    partial = sr.read_card_ride_counts(spark, f"{out}/c").agg({"ride_count": "sum"}).first()[0]
    arrived = spark.read.schema(read_table(spark, f"{data_root}/sf0.01", "card_rides").schema).parquet(landing)
    # ranks are kept current: after the first wave they equal the batch ranking of what has arrived
    assert _bag(sr.read_busiest_stops(spark, f"{out}/b")) == _bag(busiest_stops(arrived))
    assert partial == arrived.count()
    _land_rest(names, 2)
    run()
    full = read_table(spark, f"{data_root}/sf0.01", "card_rides")
    assert partial < full.count()
    assert _bag(sr.read_busiest_stops(spark, f"{out}/b")) == _bag(busiest_stops(full))
    folder = f"{data_root}/sf0.01"
    assert_same_rows(sr.read_hourly_boardings(spark, f"{out}/h"), folder, S.STREAM_HOURLY_BOARDINGS_SQL)
    assert_same_rows(sr.read_late_rides(spark, f"{out}/h"), folder, S.STREAM_LATE_RIDES_SQL)
    assert_same_rows(sr.read_dedup_rides(spark, f"{out}/d"), folder, S.STREAM_DEDUP_RIDES_SQL)
    assert_same_rows(sr.read_card_ride_counts(spark, f"{out}/c"), folder, S.STREAM_CARD_RIDE_COUNTS_SQL)
    assert_same_rows(sr.read_card_journeys(spark, f"{out}/d"), folder, CARD_JOURNEYS_SQL)


def test_rides_are_combined_only_where_copies_meet(spark):
    t = dt.datetime(2020, 5, 10, 8, 30)
    ride = lambda card, stop, minutes: (card, t.date(), 1, stop, None, t, None if minutes is None else t + dt.timedelta(minutes=minutes))
    rows = [ride(1, 10, 5), ride(1, 10, 2), ride(1, 10, 2), ride(1, None, 3), ride(None, 10, None), ride(None, 10, 4), ride(2, 10, None), (None,) * 7, (None,) * 7]
    found = sr.earliest_copies(spark.createDataFrame(rows, schema_of("card_rides")))
    assert _bag(found) == sorted(rows_of_spark(spark.createDataFrame([rows[i] for i in (1, 3, 5, 6, 7)], found.schema)), key=repr)
    steps = re.findall(r"Exchange|Aggregate|Sort|Window", found._jdf.queryExecution().executedPlan().initialPlan().toString())
    assert steps.count("Exchange") == steps.count("Sort") == 1 and steps[-1] == "Exchange"


def test_case_and_housing_streams_in_parts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    cl, vl, hl = (str(tmp_path / n) for n in ("cases", "vacc", "housing"))
    cn = _land_in_parts(f"{folder}/case_reports.parquet", cl, 3, 1)
    vn = _land_in_parts(f"{folder}/vaccination_reports.parquet", vl, 3, 2)
    hn = _land_in_parts(f"{folder}/housing_records.parquet", hl, 3, 1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        cases = stream_files(spark, cl, "case_reports", 1)
        vacc = stream_files(spark, vl, "vaccination_reports", 1)
        houses = stream_files(spark, hl, "housing_records", 1)
        for q in (se.start_daily_totals(cases, f"{out}/t", f"{ck}/t"),
                  se.start_vaccination_pairs(cases, vacc, f"{out}/v", f"{ck}/v"),
                  sh.start_clean_housing(houses, f"{out}/h", f"{ck}/h")):
            q.awaitTermination()

    run()
    _land_rest(cn, 1)
    _land_rest(vn, 2)
    _land_rest(hn, 1)
    run()
    assert_same_rows(se.read_daily_totals(spark, f"{out}/t"), folder, epidemic_sql.DAILY_TOTALS_SQL)
    assert_same_rows(se.read_vaccination_coverage(spark, f"{out}/v"), folder, epidemic_sql.VACCINATION_COVERAGE_SQL)
    cleaned = sh.read_clean_housing(spark, f"{out}/h")
    assert _bag(cleaned) == _bag(clean_sales(read_table(spark, folder, "housing_records")))


def test_upsert_log_snapshots_keep_reads_exact(spark, tmp_path):
    from pyspark.sql import functions as F

    from tablecraft.streaming.sinks import UpsertLog

    log = UpsertLog(str(tmp_path / "log"), ["k"], snapshot_every=3)
    expected = {}
    for b in range(10):
        rows = [(k, b * 10 + k) for k in range(b % 4, 6)]
        for k, v in rows:
            expected[k] = v
        log.append(spark.createDataFrame(rows, "k int, v int"), b)
    log.append(spark.createDataFrame([(5, 95)], "k int, v int"), 9)  # batch 9 replayed
    got = {r.k: r.v for r in log.latest(spark).collect()}
    assert got == expected
    assert spark.read.parquet(str(tmp_path / "log_snapshots")).select(F.max("upto")).first()[0] == 9
