"""Jobs that run again, stop half-way or get their input late and out of order."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.plans import epidemic, ingest, pricing, transit
from tablecraft.plans.epidemic import continent_vaccination_coverage
from tablecraft.plans.incremental import SaleRecordStore, append_attempt, read_attempts
from tablecraft.session import shared_dir
from tablecraft.sources import tables
from tablecraft.sources.tables import schema_of
from tablecraft.streaming import rides as sr

RUN = """
import sys
from pyspark.sql import SparkSession
from tablecraft.plans import building_blocks, cleaning, epidemic, ingest, publish
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
jobs = [cleaning.clean_housing_records_job, epidemic.vaccination_coverage_staged_job, ingest.load_card_rides_job,
        ingest.quarantine_bad_rides_job, ingest.load_case_reports_job, ingest.load_vaccination_reports_job,
        publish.publish_transit_reports, building_blocks.create_typed_table, building_blocks.insert_select,
        building_blocks.drop_table_if_exists]
print("ROWS", [job(spark, sys.argv[2]).count() for job in jobs])
"""


def test_writing_jobs_run_again_in_a_new_process(data_root, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(tables.__file__)))
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    args = [sys.executable, "-c", RUN, str(tmp_path / "warehouse"), f"{data_root}/sf0.001"]
    told = []
    for _ in range(2):
        done = subprocess.run(args, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-3000:]
        told.append(done.stdout.split("ROWS")[1])
    assert told[0] == told[1]


def test_a_failed_write_leaves_the_table_readable(spark):
    tables.write_table(spark.range(3), "kept_table")
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        tables.write_table(broken, "kept_table")
    assert spark.table("kept_table").count() == 3


def test_unfinished_attempts_are_never_read(spark, tmp_path):
    path = str(tmp_path / "log")
    half = spark.range(1).withColumns({"gen": F.lit(1), "attempt": F.lit("0")})
    half.write.mode("append").partitionBy("gen", "attempt").parquet(path)
    assert read_attempts(spark, path, "gen") is None
    append_attempt(spark.range(5), path, "gen", 1, "b")
    append_attempt(spark.range(5), path, "gen", 1, "a")
    assert read_attempts(spark, path, "gen").count() == 5


def test_a_store_ignores_a_half_written_merge(spark, sf, tmp_path):
    sales = tables.read_table(spark, sf, "housing_records").limit(200)
    store = SaleRecordStore(spark, str(tmp_path / "store"))
    store.merge(sales, 1)
    whole = store.cleaned().count()
    for path in (store.raw_path, store.clean_path):
        part = spark.read.parquet(path).drop("gen", "attempt").limit(3)
        part.withColumns({"gen": F.lit(1), "attempt": F.lit("0")}).write.mode("append").partitionBy("gen", "attempt").parquet(path)
    assert store.cleaned().count() == whole > 3


@pytest.fixture
def late_rides(spark, tmp_path):
    """Files of invented rides, one per batch: a resend after five days, a clock three days ahead, older rides last."""
    t = dt.datetime(2020, 5, 10, 8, 30)
    ride = lambda card, on, received: (card, on.date(), 1, 10, 11, on, received)
    day, minute = dt.timedelta(days=1), dt.timedelta(minutes=1)
    batches = [
        [ride(1, t, t + minute), ride(2, t + 3 * day, t + 2 * minute)],
        [ride(3, t + 10 * minute, t + 12 * minute), ride(1, t, t + 5 * day)],
        [ride(4, t - day, t - day + minute), ride(1, t, t)],
    ]
    folder = tmp_path / "rides"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema_of("card_rides")).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_ride_streams_take_rides_in_any_order(spark, late_rides, tmp_path):
    rides = lambda: spark.readStream.schema(schema_of("card_rides")).option("maxFilesPerTrigger", 1).parquet(late_rides)
    out, marks = str(tmp_path / "out"), str(tmp_path / "marks")
    for query in (sr.start_dedup_rides(rides(), out, f"{marks}/d"), *sr.start_hourly_boardings(rides(), out, f"{marks}/h")):
        query.awaitTermination()
    t = dt.datetime(2020, 5, 10, 8, 30)
    first = {r["card_id"]: r["received_at"] for r in sr.read_dedup_rides(spark, out).collect()}
    assert len(first) == 4 and first[1] == t
    hours = {r["window_start"]: r["boardings"] for r in sr.read_hourly_boardings(spark, out).collect()}
    # card 1 three times but once late, card 3, card 4 the day before, card 2 on its own fast clock
    assert sorted(hours.values()) == [1, 1, 3]
    assert [r["card_id"] for r in sr.read_late_rides(spark, out).collect()] == [1]


def test_sample_does_not_depend_on_file_splits(spark, sf):
    found = []
    for size in ("64k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(repr, transit.sample_rides_by_year_job(spark, sf).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and 200 < len(found[0]) < 500


def test_counts_beyond_64_bits_are_set_aside(spark):
    rows = spark.createDataFrame([("12",), ("9" * 25,), (" ",), (None,), ("x",)], "n STRING")
    assert [r[0] for r in rows.select(X.is_bad_count_text("n")).collect()] == [False, True, False, False, True]
    case = ("A", "C", "L", dt.datetime(2020, 1, 1), 1.0, "9" * 25, 1.0, "1", 0.0)
    panel, bad = ingest.typed_case_panel(spark.createDataFrame([case], schema_of("case_reports")))
    assert panel.count() == 0 and bad.count() == 1


def test_continent_population_includes_countries_without_doses(spark):
    day = dt.datetime(2021, 1, 1)
    cases = [("A", "C", "One", day, 100.0, "1", 1.0, "0", 0.0), ("B", "C", "Two", day, 300.0, "1", 1.0, "0", 0.0)]
    doses = [("A", "C", "One", day, "50", "50")]
    found = continent_vaccination_coverage(
        spark.createDataFrame(cases, schema_of("case_reports")), spark.createDataFrame(doses, schema_of("vaccination_reports"))
    ).collect()
    assert [(r["running_vaccinations"], r["population"], r["vaccinated_pct"]) for r in found] == [(50, 400.0, 12.5)]


def test_price_model_takes_any_number_of_cities(spark):
    sales = spark.range(4000).select(
        F.col("id").alias("unique_id"), (F.lit(100_000.0) + F.col("id") % 7 * 1000).alias("sale_price"),
        F.date_add(F.lit("2013-01-01"), (F.col("id") % 1400).cast("int")).alias("sale_day"), F.lit("HOME").alias("land_use"),
        F.concat(F.lit("CITY "), F.col("id") % 2000).alias("property_city"), F.lit("No").alias("sold_as_vacant"),
        F.lit(1.0).alias("acreage"), F.lit(3).alias("bedrooms"), F.lit(1990).alias("year_built"),
    )
    found = pricing.sale_price_model(sales)
    low, high = found.agg(F.min("predicted_price"), F.max("predicted_price")).first()
    assert 90_000 < low <= high < 120_000


def test_a_stored_view_follows_its_tables_in_later_sessions(spark, data_root, tmp_path):
    opened = None
    for size in ("sf0.001", "sf0.01"):
        for name in ("case_reports", "vaccination_reports"):
            shutil.copyfile(f"{data_root}/{size}/{name}.parquet", tmp_path / f"{name}.parquet")
        # stored over the smaller tables, the view then reads the larger ones put in their place
        if opened is None:
            opened = epidemic.stored_coverage_view_job(spark, str(tmp_path))
        else:
            opened = opened.sparkSession.table(epidemic.STORED_COVERAGE_VIEW)
        rows = epidemic.vaccination_coverage_view_job(spark, str(tmp_path)).count()
        assert opened.count() == rows > 0
    with pytest.raises(ValueError, match="no stored view"):
        tables.open_view(spark, shared_dir(spark, "coverage"), "missing")
