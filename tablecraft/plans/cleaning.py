"""Record cleaning of property sale records.

The cleaning job standardises sale dates, fills missing property addresses from
other records of the same parcel, splits the property and owner addresses into
parts, spells out single-letter answers and removes records keyed in twice. Each
step is a function from DataFrame to DataFrame; ``clean_sales`` chains them in
the order the duplicate test needs (the duplicate key holds the filled address and
the midnight date, so those come first).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.operators.relational import lowest_per_group, number_within_groups, previous_within_groups
from tablecraft.sources import tables
from tablecraft.sources.tables import read_table

# Columns that identify one sale: records equal in all of them are copies.
SALE_KEYS = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
# Single-letter answers of sold_as_vacant and their spelled-out form.
VACANT_ANSWERS = {"Y": "Yes", "N": "No"}
CLEAN_TABLE = "housing_records_clean"


def standardize_date(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Set the time of day to midnight in place; with ``into``, also add a date column."""
    out = df.withColumn(column, X.midnight(column))
    if into:
        out = out.withColumn(into, F.col(column).cast("date"))
    return out


def sibling_fill_donors(df: DataFrame, key: str, id_col: str, column: str) -> DataFrame:
    """For every record missing ``column``, the record of the same key it is filled from.

    The donor is the lowest ``id_col`` on the key holding a value. Only records
    that lack a value are listed, one row each, so the output never exceeds the
    input however many records share a key.
    """
    donors = (
        df.filter(F.col(column).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(id_col).alias("id"), F.col(column).alias("v"))).alias("d"))
    )
    missing = df.filter(F.col(column).isNull()).select(id_col, key, column)
    return missing.join(donors, key, "left").select(
        id_col,
        key,
        column,
        F.col("d.id").alias(f"donor_{id_col}"),
        F.col("d.v").alias(f"donor_{column}"),
        F.coalesce(F.col(column), F.col("d.v")).alias(f"filled_{column}"),
    )


def fill_from_siblings(df: DataFrame, key: str, id_col: str, column: str) -> DataFrame:
    """Fill a NULL ``column`` from the lowest-id record of the same key holding a value.

    The donor per key is a grouped aggregate (combined map-side, so a key holding
    many records is cheap), and only records that lack a value are joined to it;
    the others pass straight through. Rows with a NULL key are never filled. The
    row count never changes and applying it twice changes nothing.
    """
    donors = (
        df.filter(F.col(column).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.min_by(F.col(column), F.col(id_col)).alias("__donor"))
    )
    missing = df.filter(F.col(column).isNull())
    filled = missing.join(donors, missing[key] == donors["__key"], "left").select(
        *[F.col("__donor").alias(c) if c == column else missing[c] for c in df.columns]
    )
    return df.filter(F.col(column).isNotNull()).unionByName(filled)


def split_at_first(df: DataFrame, column: str, into: Sequence[str], sep: str = ",") -> DataFrame:
    """Split at the first ``sep`` into two untrimmed columns (no separator: text, NULL)."""
    before, after = X.split_first(column, sep)
    return df.withColumns({into[0]: before, into[1]: after})


def split_from_right(df: DataFrame, column: str, into: Sequence[str], seps: str = ",.") -> DataFrame:
    """Split into parts counted from the right, the way a dotted-name splitter does.

    ``into`` names the parts from left to right (street, city, state); the last
    name takes part 1 from the right. Every separator in ``seps`` cuts, so with
    the default a dot inside the street splits it too; ``seps=","`` keeps dots.
    """
    n = len(into)
    return df.withColumns({name: X.part_from_right(column, n - i, seps) for i, name in enumerate(into)})


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value with its count, rarest first; the NULL group reports 0."""
    return df.groupBy(column).agg(F.count(column).alias("value_count")).orderBy("value_count")


def recode_values(
    df: DataFrame, column: str, mapping: Mapping[str, str] = VACANT_ANSWERS, into: str | None = None
) -> DataFrame:
    """Replace exact matches from ``mapping`` in place, or into a new column for a preview."""
    return df.withColumn(into or column, X.recode(column, mapping))


def find_duplicates(
    df: DataFrame, keys: Sequence[str] = SALE_KEYS, order_by: str = "unique_id", sort_by: str = "property_address"
) -> DataFrame:
    """Every record but the first of each group of equal ``keys`` (NULLs equal), numbered.

    Groups are numbered by ``order_by``; groups too large for one task are
    numbered across many (see ``number_within_groups``).
    """
    numbered = number_within_groups(df, keys, order_by, "row_num")
    return numbered.filter(F.col("row_num") > 1).orderBy(F.col(sort_by).asc_nulls_first())


def remove_duplicates(df: DataFrame, keys: Sequence[str] = SALE_KEYS, order_by: str = "unique_id") -> DataFrame:
    """Keep exactly the lowest ``order_by`` record of each group of equal keys."""
    return lowest_per_group(df, keys, order_by)


def clean_sales(sales: DataFrame) -> DataFrame:
    """The whole cleaning job over raw sale records.

    Dates to midnight plus a ``sale_day`` date; missing property addresses filled
    from the parcel; property address split at its first comma; owner address
    split from the right; Y/N spelled out; copies removed on the filled keys; and
    the raw date and both raw addresses dropped. Other columns pass unchanged.
    """
    out = standardize_date(sales, "sale_date", into="sale_day")
    out = fill_from_siblings(out, "parcel_id", "unique_id", "property_address")
    out = split_at_first(out, "property_address", ("property_street", "property_city"))
    out = split_from_right(out, "owner_address", ("owner_street", "owner_city", "owner_state"))
    out = recode_values(out, "sold_as_vacant")
    out = remove_duplicates(out)
    return tables.drop_columns(out, "sale_date", "property_address", "owner_address")


# --- Further profiles and reports on sale records -----------------------------


def owner_city_counts(sales: DataFrame) -> DataFrame:
    city = F.trim(X.part_from_right("owner_address", 2, ",."))
    return (
        sales.groupBy(city.alias("owner_city"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("parcel_id").alias("parcel_count"))
        .orderBy(F.col("record_count").desc(), "owner_city")
    )


def parcel_sale_history(clean: DataFrame) -> DataFrame:
    """Per parcel: sales, first and last sale day and the prices on those days.

    One aggregate: the minimum of (day, id, price) gives the first sale and its
    price; the maximum of (day, -id, price) the last day's lowest-id sale.
    """
    agg = clean.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.min(F.struct("sale_day", "unique_id", "sale_price")).alias("f"),
        F.max(F.struct(F.col("sale_day"), (-F.col("unique_id")).alias("neg_id"), F.col("sale_price"))).alias("l"),
    )
    return agg.select(
        "parcel_id",
        "sale_count",
        F.col("f.sale_day").alias("first_sale"),
        F.col("l.sale_day").alias("last_sale"),
        F.col("f.sale_price").alias("first_price"),
        F.col("l.sale_price").alias("last_price"),
    )


def price_by_city_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.trim("property_city").alias("city"), F.year("sale_day").alias("year")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count("sale_price").alias("priced_count"),
        F.avg("sale_price").alias("avg_price"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def vacant_share_by_year(sales: DataFrame) -> DataFrame:
    v = X.recode("sold_as_vacant", VACANT_ANSWERS)
    out = sales.groupBy(F.year("sale_date").alias("year")).agg(
        F.count(F.when(v == "Yes", 1)).alias("yes_count"),
        F.count(F.when(v == "No", 1)).alias("no_count"),
        F.count(F.when(~F.coalesce(v.isin("Yes", "No"), F.lit(False)), 1)).alias("other_count"),
    )
    return out.withColumn("vacant_pct", X.percentage("yes_count", F.col("yes_count") + F.col("no_count")))


def duplicate_groups_summary(sales: DataFrame) -> DataFrame:
    """Repeated records caught by the raw keys versus the keys after filling and midnight dates.

    Both groupings are sized by grouped counts (combined map-side), tagged and
    unioned, and one global aggregate turns them into the single summary row.
    """
    cleaned = fill_from_siblings(standardize_date(sales, "sale_date"), "parcel_id", "unique_id", "property_address")

    def groups(df: DataFrame, kind: str) -> DataFrame:
        sized = df.groupBy(*SALE_KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
        return sized.select(F.lit(kind).alias("kind"), "n")

    both = groups(sales, "raw").unionByName(groups(cleaned, "clean"))
    cols = []
    for kind in ("raw", "clean"):
        is_kind = F.col("kind") == kind
        cols.append(F.count(F.when(is_kind, 1)).alias(f"{kind}_groups"))
        cols.append(F.coalesce(F.sum(F.when(is_kind, F.col("n") - 1)), F.lit(0)).cast("bigint").alias(f"{kind}_extra"))
    return both.agg(*cols)


def null_address_report(sales: DataFrame) -> DataFrame:
    """Missing property addresses before and after filling, and parcels with none at all.

    One grouped pass per parcel gives its address count and missing count; a
    missing address stays missing exactly when its parcel holds no address (or
    the parcel id itself is NULL), so one global aggregate finishes the report.
    """
    per_parcel = sales.groupBy("parcel_id").agg(
        F.count("property_address").alias("n"),
        F.count(F.when(F.col("property_address").isNull(), 1)).alias("nulls"),
    )
    unfillable = (F.col("n") == 0) | F.col("parcel_id").isNull()
    return per_parcel.agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_before"),
        F.coalesce(F.sum(F.when(unfillable, F.col("nulls"))), F.lit(0)).cast("bigint").alias("null_after"),
        F.count(F.when((F.col("n") == 0) & F.col("parcel_id").isNotNull(), 1)).alias("parcels_without_address"),
    )


def owner_address_shapes(sales: DataFrame) -> DataFrame:
    a = F.col("owner_address")
    parts = F.when(a.isNotNull(), F.size(F.split(a, ",", -1)))
    dotted = F.size(F.split(F.replace(a, F.lit(","), F.lit(".")), "[.]", -1))
    return sales.groupBy(parts.cast("int").alias("part_count")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count(F.when(a.contains("."), 1)).alias("with_dot"),
        F.count(F.when(dotted > 4, 1)).alias("would_lose"),
    )


def repeat_sale_price_change(clean: DataFrame) -> DataFrame:
    """Each resale with the previous sale of its parcel: price, days since and change.

    Records of a parcel are ordered by sale day, then id; very large parcels are
    handled in day-range slices (see ``previous_within_groups``).
    """
    prev = previous_within_groups(
        clean.select("unique_id", "parcel_id", "sale_day", "sale_price"),
        ["parcel_id"], "sale_day", "unique_id", ["unique_id", "sale_day", "sale_price"],
    )
    return prev.filter(F.col("prev_unique_id").isNotNull()).select(
        "unique_id",
        "parcel_id",
        "prev_unique_id",
        F.col("prev_sale_day").alias("prev_day"),
        F.col("prev_sale_price").alias("prev_price"),
        F.datediff("sale_day", "prev_sale_day").alias("days_between"),
        X.percentage(F.col("sale_price") - F.col("prev_sale_price"), "prev_sale_price").alias("change_pct"),
    )


def approx_price_quantiles_by_city(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sale price per city and year; counts are exact.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial
    aggregation), returns values that occur in the group and bounds the rank
    error by ``1 / accuracy`` of the group size.
    """
    priced = clean.filter(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], accuracy)
    out = priced.groupBy(F.trim("property_city").alias("city"), F.year("sale_day").alias("year")).agg(
        F.count(F.lit(1)).alias("price_count"), q.alias("q")
    )
    return out.select(
        "city", "year", "price_count",
        F.col("q")[0].alias("q1_price"), F.col("q")[1].alias("median_price"), F.col("q")[2].alias("q3_price"),
    )


# --- Jobs over a folder of raw tables ---------------------------------------


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing_records")


def standardize_sale_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_date(_sales(spark, folder), "sale_date", into="sale_day").select(
        "unique_id", "sale_date", "sale_day"
    )


def sibling_fill_donors_job(spark: SparkSession, folder: str) -> DataFrame:
    return sibling_fill_donors(_sales(spark, folder), "parcel_id", "unique_id", "property_address")


def fill_property_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_from_siblings(_sales(spark, folder), "parcel_id", "unique_id", "property_address").select(
        "unique_id", "parcel_id", "property_address"
    )


def split_property_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_at_first(_sales(spark, folder), "property_address", ("property_street", "property_city")).select(
        "unique_id", "property_street", "property_city"
    )


def split_owner_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_from_right(
        _sales(spark, folder), "owner_address", ("owner_street", "owner_city", "owner_state")
    ).select("unique_id", "owner_street", "owner_city", "owner_state")


def sold_as_vacant_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(_sales(spark, folder), "sold_as_vacant")


def recode_sold_as_vacant_job(spark: SparkSession, folder: str) -> DataFrame:
    return recode_values(_sales(spark, folder), "sold_as_vacant").select("unique_id", "sold_as_vacant")


def find_duplicate_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return find_duplicates(_sales(spark, folder)).select(
        "unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference", "row_num"
    )


def remove_duplicate_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_duplicates(_sales(spark, folder))


def clean_housing_records_job(spark: SparkSession, folder: str, table: str = CLEAN_TABLE) -> DataFrame:
    """Clean the raw sale records of ``folder`` and write them as catalog table ``table``."""
    return tables.write_table(clean_sales(_sales(spark, folder)), table)


def owner_city_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return owner_city_counts(_sales(spark, folder))


def parcel_sale_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return parcel_sale_history(clean_sales(_sales(spark, folder)))


def price_by_city_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_by_city_year(clean_sales(_sales(spark, folder)))


def vacant_share_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return vacant_share_by_year(_sales(spark, folder))


def duplicate_groups_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups_summary(_sales(spark, folder))


def null_address_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_address_report(_sales(spark, folder))


def owner_address_shapes_job(spark: SparkSession, folder: str) -> DataFrame:
    return owner_address_shapes(_sales(spark, folder))


def repeat_sale_price_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_sale_price_change(clean_sales(_sales(spark, folder)))


def approx_price_quantiles_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_city(clean_sales(_sales(spark, folder)))


# Days in an average quarter, to express growth per quarter.
QUARTER_DAYS = 365.25 / 4
# Resales held less than this long are left out of the price index: a change
# over a few days says little about a quarter's growth and mostly reflects
# nominal transfers.
MIN_HOLD_DAYS = 90


def parcel_price_index(clean: DataFrame) -> DataFrame:
    """Repeat-sales price index per property city and quarter.

    Each resale of a parcel (after the previous cleaned sale of that parcel)
    with both prices positive and at least ``MIN_HOLD_DAYS`` between them gives
    the log price change per quarter elapsed. Per city and quarter of the later
    sale, the median of those is the quarter's growth; the index chains the
    growths over the city's quarters from a base of 100 just before its first
    quarter with resales. Only resales enter, so a parcel's own features cancel
    out of each pair. Windows run per city over its quarters.
    """
    sales = clean.select(
        "unique_id", "parcel_id", "sale_day", "sale_price", F.trim("property_city").alias("city")
    )
    prev = previous_within_groups(sales, ["parcel_id"], "sale_day", "unique_id", ["sale_day", "sale_price"])
    days = F.datediff("sale_day", "prev_sale_day")
    held = (F.col("sale_price") > 0) & (F.col("prev_sale_price") > 0) & (days >= MIN_HOLD_DAYS)
    pairs = prev.filter(held).select(
        "city",
        F.trunc("sale_day", "quarter").alias("quarter"),
        (F.log(F.col("sale_price") / F.col("prev_sale_price")) * F.lit(QUARTER_DAYS) / days).alias("growth"),
    )
    per_quarter = pairs.groupBy("city", "quarter").agg(
        F.count(F.lit(1)).alias("pairs"), F.median("growth").alias("quarterly_growth")
    )
    w = Window.partitionBy("city").orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_quarter.withColumn("price_index", F.lit(100.0) * F.exp(F.sum("quarterly_growth").over(w)))


def parcel_price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return parcel_price_index(clean_sales(_sales(spark, folder)))
