"""Small hand-built cases for the column helpers, table changes and the stop search."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.plans import cleaning, transit
from tablecraft.sources import tables


def test_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2.5",), ("-2.5",), ("12345678901",), (" ",)], "t string")
    got = [r[0] for r in df.select(X.to_decimal18(X.blank_to_null("t"))).collect()]
    assert got == [decimal.Decimal(3), decimal.Decimal(-3), decimal.Decimal(12345678901), None]


def test_integer_text_strict_and_lenient(spark):
    df = spark.createDataFrame([("12",), ("",), ("abc",)], "t string")
    assert [r[0] for r in df.select(X.parse_count("t")).collect()] == [12, None, None]
    with pytest.raises(Exception):
        df.select(X.parse_count("t", strict=True)).collect()


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1, "No"), (2, "Yes"), (3, None)], "id int, v string")
    kept = tables.delete_where(df, F.col("v") == "No")
    assert sorted(r.id for r in kept.collect()) == [2, 3]


def test_frequency_band_edges(spark):
    df = spark.createDataFrame([(5,), (6,), (12,), (13,), (None,)], "f int")
    assert [r[0] for r in df.select(X.frequency_band("f")).collect()] == ["Low", "Medium", "Medium", "High", "Low"]


def test_stop_without_bridge_or_known_route(spark):
    stops = spark.createDataFrame(
        [(1, "Opp Footbridge", "1 A Rd"), (2, "Blk 3", "9 CHANGI Ave"), (3, "Blk 4", "2 B St"), (4, None, None)],
        "stop_id bigint, description string, address string",
    )
    bridge = spark.createDataFrame([(2, 77), (2, 77)], "stop_id bigint, route_id bigint")
    routes = spark.createDataFrame([(10, 1)], "route_id bigint, is_normal int")
    freq = spark.createDataFrame([(10, 13)], "route_id bigint, weekday_freq int")
    got = [tuple(r) for r in transit.stop_search(stops, bridge, routes, freq).collect()]
    # stop 2's route is unknown, and its bridge row repeats: two rows, both without a route
    assert got == [
        (2, "Blk 3", "9 CHANGI Ave", None, "Express", None, "Low"),
        (2, "Blk 3", "9 CHANGI Ave", None, "Express", None, "Low"),
        (1, "Opp Footbridge", "1 A Rd", None, "Express", None, "Low"),
    ]


def test_sale_time_to_midnight_in_place_and_as_date(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 1, 14, 30),), (None,)], "sale_date timestamp_ntz")
    out = cleaning.standardize_date(df, "sale_date", into="sale_day").collect()
    assert out[0].sale_date == dt.datetime(2020, 3, 1) and out[0].sale_day == dt.date(2020, 3, 1)
    assert out[1].sale_date is None and out[1].sale_day is None
    assert dict(cleaning.standardize_date(df, "sale_date").dtypes)["sale_date"] == "timestamp_ntz"


def test_accented_letters_are_other_letters(spark):
    texts = ["CHANGI Rd", "CHANG\u0130 RD", "chang\u00ed", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(X.contains_word("t", "changi")).collect()
    assert [r[0] for r in found] == [True, False, False, False]
