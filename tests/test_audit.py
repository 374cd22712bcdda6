"""Audits and comparable sales against their SQL statements and hand-built cases."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tablecraft.plans import audit as A
from tablecraft.plans.audit_sql import AUDIT_RAW_TABLES_SQL
from tablecraft.plans.cleaning import clean_sales
from tablecraft.plans.cleaning_sql import CLEANING_CHANGE_LOG_SQL, COMPARABLE_SALES_SQL
from tablecraft.plans.comparables import comparable_sales, comparable_sales_job
from tablecraft.sources.tables import read_table, schema_of

from .sql_check import assert_same_rows

CASES = [
    ("audit_raw_tables", A.audit_raw_tables_job, AUDIT_RAW_TABLES_SQL),
    ("cleaning_change_log", A.cleaning_change_log_job, CLEANING_CHANGE_LOG_SQL),
    ("comparable_sales", comparable_sales_job, COMPARABLE_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_audit_reads_each_table_once_and_lists_empty_ones(spark):
    stops = spark.createDataFrame([(1, "é ", None), (2, "  ", ""), (3, None, "")], schema_of("bus_stops"))
    bridge = spark.createDataFrame([(1, 5, 1), (9, 5, 1), (9, 5, 1)], schema_of("route_stops"))
    services = spark.createDataFrame([], schema_of("bus_services"))
    found = A.audit_tables({"bus_stops": stops, "route_stops": bridge, "bus_services": services})
    rows = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in found.collect()}
    assert len(rows) == 9
    assert rows["bus_stops", "description"] == (3, 1, 2, 1, 2, None)
    assert rows["bus_stops", "address"] == (3, 1, 1, 2, 0, None)
    assert rows["route_stops", "stop_id"] == (3, 0, 2, None, None, 2)
    assert rows["route_stops", "route_id"] == (3, 0, 1, None, None, 3)
    assert rows["bus_services", "operator_code"] == (0, 0, 0, 0, None, None)


def test_audit_shuffles_each_value_once(spark):
    cards = spark.createDataFrame([(1, None, 2, "adult"), (3, dt.date(2024, 1, 1), 1, "")], schema_of("fare_cards"))
    found = A.audit_tables({"fare_cards": cards})
    assert {r["column_name"]: r["unmatched_count"] for r in found.collect()} == {"card_id": 0, "expiry": None, "old_card_id": 1, "card_type": None}
    plan = found._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\b(?:text|value)#", plan)) == 1


def test_audit_spreads_times_of_day_without_combining_them(spark):
    noon, epoch = dt.datetime(2020, 5, 10, 12), dt.datetime(1970, 1, 1)
    times = [(noon, None), (noon, None), (noon + dt.timedelta(microseconds=1), epoch), (epoch, epoch), (epoch, None), (None, noon.replace(hour=0))]
    trips = spark.createDataFrame([(1, 1, "A", on.date() if on else None, on, off) for on, off in times], schema_of("bus_trips"))
    found = A.audit_tables({"bus_trips": trips})
    counts = {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_count"], r["longest_text"]) for r in found.collect()}
    assert counts["start_time"] == (6, 1, 3, None) and counts["end_time"] == (6, 3, 2, None) and counts["trip_date"] == (6, 1, 2, None)
    plan = found._jdf.queryExecution().executedPlan().initialPlan().toString()
    below = plan[re.search(r"Exchange hashpartitioning\(moment#", plan).end() :]
    assert not re.match(r"[^\n]*\n[^\n]*Aggregate", below)


def test_records_without_a_duplicate_row_are_the_cleaned_table(spark, sf):
    sales = read_table(spark, sf, "housing_records")
    log = A.cleaning_change_log(sales)
    left = {r[0] for r in sales.select("unique_id").collect()} - {r[0] for r in log.filter("change = 'duplicate'").collect()}
    assert left == {r[0] for r in clean_sales(sales).select("unique_id").collect()}


def test_comparables_match_a_search_of_all_sales(spark):
    """Few parcels and days, so that one parcel often has all of the latest sales."""
    rng = random.Random(6)
    day = lambda n: dt.date(2015, 1, 1) + dt.timedelta(days=n)
    rows = [
        (i, rng.choice("AAAABCDE"), day(rng.randrange(12)), rng.choice([None, 1e5, 2e5]), "HOUSE", rng.choice([None, 3]), rng.choice([" X", "X ", "Y", None]))
        for i in rng.sample(range(1000), 400)
    ]
    clean = spark.createDataFrame(rows, "unique_id BIGINT, parcel_id STRING, sale_day DATE, sale_price DOUBLE, land_use STRING, bedrooms INT, property_city STRING")
    expected = set()
    for row in rows:
        if row[6] is not None:
            fits = [o for o in rows if o[6] and o[6].strip() == row[6].strip() and o[5] == row[5] and o[1] != row[1] and o[2] < row[2] and o[3]]
            fits.sort(key=lambda o: (-o[2].toordinal(), o[0]))
            expected |= {(row[0], n + 1, o[0], o[2], o[3]) for n, o in enumerate(fits[:3])}
    found = [tuple(r) for r in comparable_sales(clean).collect()]
    assert set(found) == expected and len(found) == len(expected)
