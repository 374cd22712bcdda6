"""Comparable sales: what similar properties sold for just before each sale."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.plans.cleaning import clean_sales
from tablecraft.sources.tables import read_table

COMPARABLES = 3
ENTRY = "STRUCT<day: DATE, unique_id: BIGINT, parcel_id: STRING, price: DOUBLE>"


def _latest_of_day(priced: DataFrame, k: int) -> DataFrame:
    """Sales that can be among the ``k`` comparables of a later sale, whichever parcel that is of.

    Those are the ``k`` lowest ids of each of the k + 1 parcels that come first on a day.
    """
    parcel = Window.partitionBy("similar", "sale_day", "parcel_id").orderBy("unique_id")
    day = Window.partitionBy("similar", "sale_day").orderBy("parcel_first", "parcel_id")
    few = priced.select("*", F.row_number().over(parcel).alias("n"), F.first("unique_id").over(parcel).alias("parcel_first")).filter(F.col("n") <= k)
    return few.withColumn("nth_parcel", F.dense_rank().over(day)).filter(F.col("nth_parcel") <= k + 1)


def _carry(k: int):
    """Days of each group in order, to the sales before each that its records may need."""

    def shortest(sales):
        """The first sales of the list that leave ``k`` whichever parcel is left out."""
        kept, of_parcel = [], Counter()
        for sale in sales:
            if of_parcel[sale["parcel_id"]] < k:
                kept.append(sale)
                of_parcel[sale["parcel_id"]] += 1
                if len(kept) - max(of_parcel.values()) >= k:
                    break
        return kept

    def earlier(batches):
        group, known = None, []
        for batch in batches:
            found = []
            for similar, sales in zip(batch.column("similar").to_pylist(), batch.column("sales").to_pylist()):
                if similar != group:
                    group, known = similar, []
                found.append(known)
                known = shortest(sales + known)
            kind = batch.schema.field("sales").type
            yield pa.RecordBatch.from_arrays([batch.column("similar"), batch.column("sale_day"), pa.array(found, kind)], ["similar", "sale_day", "earlier"])

    return earlier


def comparable_sales(clean: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """The ``k`` latest earlier sales of other parcels with equal land use, bedrooms and city.

    Each day of a group is cut to the few sales that later ones can need. Only these are
    carried from day to day, so no two records are compared and a city with a large
    share of all sales is no burden: what is carried has a fixed size.
    """
    similar = F.struct("land_use", "bedrooms", F.trim("property_city").alias("city"))
    sales = clean.filter(F.col("property_city").isNotNull()).select("unique_id", "parcel_id", "sale_day", "sale_price", similar.alias("similar"))
    sales = sales.checkpoint()
    entry = F.struct(F.col("sale_day").alias("day"), "unique_id", "parcel_id", F.col("sale_price").alias("price"))
    entries = _latest_of_day(sales.filter(F.col("sale_price").isNotNull()), k).select("similar", "sale_day", entry.alias("sale"))
    # days on which no sale has a price need their earlier sales as well
    every_day = sales.select("similar", "sale_day").distinct().withColumn("sale", F.lit(None).cast(entries.schema["sale"].dataType))
    days = entries.union(every_day).groupBy("similar", "sale_day").agg(F.sort_array(F.collect_list("sale")).alias("sales"))
    columns = ", ".join(f"{c} {days.schema[c].dataType.simpleString()}" for c in ("similar", "sale_day"))
    earlier = days.repartition("similar").sortWithinPartitions("similar", "sale_day").mapInArrow(_carry(k), f"{columns}, earlier ARRAY<{ENTRY}>")
    others = F.slice(F.filter("earlier", lambda s: s["parcel_id"] != F.col("parcel_id")), 1, k)
    found = sales.join(earlier, ["similar", "sale_day"]).select("unique_id", F.posexplode(others).alias("place", "sale"))
    return found.select(
        "unique_id",
        (F.col("place") + 1).alias("comp_rank"),
        F.col("sale.unique_id").alias("comp_unique_id"),
        F.col("sale.day").alias("comp_day"),
        F.col("sale.price").alias("comp_price"),
    )


def comparable_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_sales(clean_sales(read_table(spark, folder, "housing_records")))
