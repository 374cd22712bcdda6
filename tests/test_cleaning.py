"""Sale-record cleaning against SQL statements, plus edge cases and properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecraft.operators import relational
from tablecraft.operators.relational import number_within_groups
from tablecraft.plans import cleaning as C
from tablecraft.plans import cleaning_sql as S

from .sql_check import assert_same_rows, rows_of_spark

CASES = [
    ("standardize_sale_date", C.standardize_sale_date_job, S.STANDARDIZE_SALE_DATE_SQL),
    ("sibling_fill_donors", C.sibling_fill_donors_job, S.SIBLING_FILL_DONORS_SQL),
    ("fill_property_address", C.fill_property_address_job, S.FILL_PROPERTY_ADDRESS_SQL),
    ("split_property_address", C.split_property_address_job, S.SPLIT_PROPERTY_ADDRESS_SQL),
    ("split_owner_address", C.split_owner_address_job, S.SPLIT_OWNER_ADDRESS_SQL),
    ("sold_as_vacant_counts", C.sold_as_vacant_counts_job, S.SOLD_AS_VACANT_COUNTS_SQL),
    ("recode_sold_as_vacant", C.recode_sold_as_vacant_job, S.RECODE_SOLD_AS_VACANT_SQL),
    ("find_duplicate_sales", C.find_duplicate_sales_job, S.FIND_DUPLICATE_SALES_SQL),
    ("remove_duplicate_sales", C.remove_duplicate_sales_job, S.REMOVE_DUPLICATE_SALES_SQL),
    ("clean_housing_records", C.clean_housing_records_job, S.CLEAN_HOUSING_RECORDS_SQL),
    ("owner_city_counts", C.owner_city_counts_job, S.OWNER_CITY_COUNTS_SQL),
    ("parcel_sale_history", C.parcel_sale_history_job, S.PARCEL_SALE_HISTORY_SQL),
    ("price_by_city_year", C.price_by_city_year_job, S.PRICE_BY_CITY_YEAR_SQL),
    ("vacant_share_by_year", C.vacant_share_by_year_job, S.VACANT_SHARE_BY_YEAR_SQL),
    ("duplicate_groups_summary", C.duplicate_groups_summary_job, S.DUPLICATE_GROUPS_SUMMARY_SQL),
    ("null_address_report", C.null_address_report_job, S.NULL_ADDRESS_REPORT_SQL),
    ("owner_address_shapes", C.owner_address_shapes_job, S.OWNER_ADDRESS_SHAPES_SQL),
    ("repeat_sale_price_change", C.repeat_sale_price_change_job, S.REPEAT_SALE_PRICE_CHANGE_SQL),
    ("parcel_price_index", C.parcel_price_index_job, S.PARCEL_PRICE_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


SCHEMA = "unique_id bigint, parcel_id string, property_address string"


def test_fill_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", "B"), (3, "P", "A"), (4, "P", None), (5, None, None), (6, None, "A")], SCHEMA
    )
    got = dict(rows_of_spark(C.fill_from_siblings(df, "parcel_id", "unique_id", "property_address")
                             .select("unique_id", "property_address")))
    assert got == {1: "B", 2: "B", 3: "A", 4: "B", 5: None, 6: "A"}


def test_splits(spark):
    df = spark.createDataFrame([("1 A ST, X",), ("1 A ST, X, Y",), ("1 A ST",), (None,)], "a string")
    got = rows_of_spark(C.split_at_first(df, "a", ("s", "c")).select("s", "c"))
    assert got == [("1 A ST", " X"), ("1 A ST", " X, Y"), ("1 A ST", None), (None, None)]
    df = spark.createDataFrame(
        [("1 A RD, X, TN",), ("X, TN",), ("1 ST. JOHN RD, X, TN",), ("a,b,c,d,e",), ("a,,c",)], "a string"
    )
    got = rows_of_spark(C.split_from_right(df, "a", ("st", "ci", "sa")).select("st", "ci", "sa"))
    assert got == [("1 A RD", " X", " TN"), (None, "X", " TN"), (" JOHN RD", " X", " TN"),
                   (None, None, None), ("a", None, "c")]


def test_value_counts_and_recode(spark):
    df = spark.createDataFrame([("Y",), ("Y",), ("No",), (None,)], "v string")
    assert rows_of_spark(C.value_counts(df, "v")) == [(None, 0), ("No", 1), ("Y", 2)]
    df = spark.createDataFrame([("Y",), ("N",), ("Yes",), ("y",), (None,)], "v string")
    once = C.recode_values(df, "v")
    assert [r[0] for r in once.collect()] == ["Yes", "No", "Yes", "y", None]
    assert rows_of_spark(C.recode_values(once, "v")) == rows_of_spark(once)


def test_duplicates_split_table(spark, sf):
    sales = C.read_table(spark, sf, "housing_records")
    dups = C.find_duplicates(sales).drop("row_num")
    kept = C.remove_duplicates(sales)
    assert dups.count() + kept.count() == sales.count()
    assert dups.join(kept, "unique_id").count() == 0
    assert C.remove_duplicates(kept).count() == kept.count()
    addrs = [r[0] for r in C.find_duplicates(sales).select("property_address").collect()]
    nulls = [a for a in addrs if a is None]
    assert addrs[: len(nulls)] == nulls and addrs[len(nulls):] == sorted(a for a in addrs if a is not None)


def test_duplicates_with_null_keys(spark):
    df = spark.createDataFrame(
        [(7, "P", None, 1.0), (3, "P", None, 1.0), (9, "P", None, 1.0)],
        "unique_id bigint, parcel_id string, property_address string, sale_price double",
    )
    keys = ("parcel_id", "property_address", "sale_price")
    assert sorted(r.unique_id for r in C.find_duplicates(df, keys).collect()) == [7, 9]
    assert [r.unique_id for r in C.remove_duplicates(df, keys).collect()] == [3]


def test_hot_group_numbering_matches_window(spark, monkeypatch):
    # one group holds most rows, small groups around it
    rows = [(i, "HOT" if i % 10 else f"K{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "unique_id bigint, parcel_id string")
    monkeypatch.setattr(relational, "SLICE_WIDTH", 100)
    fast = number_within_groups(df, ["parcel_id"], "unique_id")
    numbers = F.row_number().over(Window.partitionBy("parcel_id").orderBy("unique_id"))
    plain = df.withColumn("row_num", numbers)
    assert sorted(rows_of_spark(fast)) == sorted(rows_of_spark(plain))
    hot = fast.filter("parcel_id = 'HOT'").orderBy("unique_id").select("row_num").collect()
    assert [r[0] for r in hot] == list(range(1, len(hot) + 1))


def test_clean_removes_copies_made_by_fill(spark):
    ts = dt.datetime(2014, 1, 1)
    schema = ("unique_id bigint, parcel_id string, land_use string, property_address string, "
              "sale_date timestamp_ntz, sale_price double, legal_reference string, sold_as_vacant string, "
              "owner_name string, owner_address string, acreage double, year_built int, bedrooms int")
    df = spark.createDataFrame(
        [(1, "P", "X", "1 A ST, C", ts, 5.0, "L", "N", None, None, None, None, None),
         (2, "P", "X", None, ts.replace(hour=1), 5.0, "L", "N", None, None, None, None, None)],
        schema,
    )
    out = C.clean_sales(df).collect()
    assert [(r.unique_id, r.sold_as_vacant, r.property_city) for r in out] == [(1, "No", " C")]


def test_clean_job_writes_table(spark, sf):
    out = C.clean_housing_records_job(spark, sf, table="cleaned_check")
    assert spark.table("cleaned_check").count() == out.count()
    assert "sale_date" not in out.columns


def test_hot_parcel_previous_sale_matches_window(spark, monkeypatch):
    from tablecraft.operators.relational import previous_within_groups

    base = dt.date(2014, 1, 1)
    # one parcel holds most sales, with several sales on some days
    rows = [(i, "HOT" if i % 7 else f"P{i % 5}", base + dt.timedelta(days=(i * 37) % 900), float(i)) for i in range(2500)]
    df = spark.createDataFrame(rows, "unique_id bigint, parcel_id string, sale_day date, sale_price double")
    carry = ["unique_id", "sale_price"]
    monkeypatch.setattr(relational, "SLICE_WIDTH", 50)
    fast = previous_within_groups(df, ["parcel_id"], "sale_day", "unique_id", carry)
    w = Window.partitionBy("parcel_id").orderBy("sale_day", "unique_id")
    plain = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    assert sorted(rows_of_spark(fast), key=repr) == sorted(rows_of_spark(plain), key=repr)


def test_hot_parcel_on_one_day_is_split_across_slices(spark, monkeypatch):
    from tablecraft.operators.relational import previous_within_groups

    base = dt.date(2015, 5, 5)
    # most of one parcel's sales fall on a single day
    rows = [(i, "HOT", base if i % 10 else base + dt.timedelta(days=i % 400), float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "unique_id bigint, parcel_id string, sale_day date, sale_price double")
    carry = ["unique_id", "sale_price"]
    monkeypatch.setattr(relational, "SLICE_WIDTH", 50)
    fast = previous_within_groups(df, ["parcel_id"], "sale_day", "unique_id", carry)
    w = Window.partitionBy("parcel_id").orderBy("sale_day", "unique_id")
    plain = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    assert sorted(rows_of_spark(fast), key=repr) == sorted(rows_of_spark(plain), key=repr)
