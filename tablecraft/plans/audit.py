"""Audits: the raw tables column by column, and what cleaning changed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegralType, StringType, StructField, TimestampNTZType

from tablecraft.functions import expressions as X
from tablecraft.plans.cleaning import SALE_KEYS, VACANT_ANSWERS
from tablecraft.sources.tables import SCHEMAS, read_table, read_tables

# What the id columns name, and the column that lists all ids of that kind.
ID_COLUMNS = {
    "stop": ("stop_id", "board_stop", "alight_stop"),
    "route": ("route_id",),
    "driver": ("driver_id",),
    "card": ("card_id", "old_card_id"),
}
REGISTERS = {"stop": ("bus_stops", "stop_id"), "route": ("bus_services", "route_id"), "driver": ("drivers", "driver_id"), "card": ("fare_cards", "card_id")}

TIME_OF_DAY = 1 << 40  # beyond the number of any day


def id_kind(column: str) -> str | None:
    return next((kind for kind, columns in ID_COLUMNS.items() if column in columns), None)


def _values(df: DataFrame, places: dict[str, tuple[int, int]]) -> DataFrame:
    """One row per cell: the domain and place of its column, and the value as text or number.

    Midnights are numbers as days are; all times of day are one number, their values are counted apart.
    """

    def cell(field: StructField) -> Column:
        value, kind = F.col(field.name), field.dataType
        text = number = F.lit(None)
        if isinstance(kind, IntegralType):
            number = value
        elif isinstance(kind, DateType):
            number = F.unix_date(value)
        elif isinstance(kind, TimestampNTZType):
            number = F.when(value == X.midnight(value), F.unix_date(value.cast("date"))).when(value.isNotNull(), TIME_OF_DAY)
        else:
            text = value + 0.0 if isinstance(kind, DoubleType) else value  # one zero, not two
        domain, place = places[field.name]
        typed = text.cast("string").alias("text"), number.cast("bigint").alias("number")
        return F.struct(F.lit(domain).alias("domain"), F.lit(place).alias("place"), *typed)

    return df.select(F.explode(F.array(*[cell(f) for f in df.schema])).alias("cell")).select("cell.*")


def _different_times(tables: list[tuple[DataFrame, dict[str, int]]]) -> DataFrame:
    """How many different times of day the columns of each table have, by their domain.

    Such times seldom repeat, unlike midnights, which stand for days or missing times. So they
    are not combined before the shuffle, which would fill memory to no effect, and they are
    spread over all shuffle partitions, as millions of them take few bytes there.
    """
    each = lambda domains: F.explode(F.array(*[F.struct(F.lit(d).alias("domain"), F.col(c).alias("moment")) for c, d in domains.items()]))
    times = reduce(DataFrame.union, (df.select(each(domains).alias("time")).select("time.*") for df, domains in tables))
    parts = int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = times.where(F.col("moment") != X.midnight("moment")).repartition(parts, "moment", "domain")
    return spread.distinct().groupBy("domain").agg(F.count("*").alias("times"))


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, blank, distinct and overlong values and broken references of every column.

    Every table is turned into one row per cell. Columns with ids of one kind share a
    domain, others have their own. Cells are counted per domain and value, with one count for each
    column of the domain, so ids meet those of their register without a join and each value is
    shuffled once. Times of day are counted apart, in a second scan of their columns only. All
    counts are exact.
    """
    columns = [(t, f.name, isinstance(f.dataType, StringType), id_kind(f.name)) for t, df in tables.items() for f in df.schema]
    domains: dict[str, list[tuple[str, str]]] = {}
    for table, name, _, kind in columns:
        domains.setdefault(kind or f"{table}.{name}", []).append((table, name))
    places = {column: (d, p) for d, members in enumerate(domains.values()) for p, column in enumerate(members)}
    cells = reduce(DataFrame.union, (_values(df, {f.name: places[t, f.name] for f in df.schema}) for t, df in tables.items()))
    counts = [F.count(F.when(F.col("place") == p, 1)).alias(f"n{p}") for p in range(max(map(len, domains.values())))]
    counted = cells.groupBy("domain", "text", "number").agg(*counts)
    registers = [places[r] for r in REGISTERS.values() if r in places]
    registered = reduce(Column.__or__, [(F.col("domain") == d) & (F.col(f"n{p}") > 0) for d, p in registers], F.lit(False))
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("place"), F.col(f"n{p}").alias("n")) for p in range(len(counts))])).alias("c")
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    met = counted.select("domain", "text", known.alias("known"), registered.alias("registered"), each).select("*", "c.*").where("n > 0")
    number = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    found = met.groupBy("domain", "place").agg(
        F.sum("n").alias("row_count"),
        number(~F.col("known")).alias("null_count"),
        F.count_if("known").alias("distinct_count"),
        number(F.trim("text") == "").alias("blank_count"),
        F.max(F.length("text")).alias("longest_text"),
        number(F.col("known") & ~F.col("registered")).alias("unmatched_count"),
    )
    timed = [(df, {f.name: places[t, f.name][0] for f in df.schema if isinstance(f.dataType, TimestampNTZType)}) for t, df in tables.items()]
    timed = [(df, domains) for df, domains in timed if domains]
    if timed:
        # all times of day were one value above
        found = found.join(_different_times(timed), "domain", "left").withColumn("distinct_count", F.coalesce(F.col("distinct_count") - 1 + F.col("times"), "distinct_count"))
    # tables without rows are listed too
    listed = [(t, name, is_text, kind is not None, *places[t, name]) for t, name, is_text, kind in columns]
    every = cells.sparkSession.createDataFrame(listed, "table_name STRING, column_name STRING, is_text BOOLEAN, is_id BOOLEAN, domain INT, place INT")
    zero = lambda name, where=F.lit(True): F.when(where, F.coalesce(name, F.lit(0))).alias(name)
    return every.join(found, ["domain", "place"], "left").select(
        "table_name",
        "column_name",
        *[zero(c) for c in ("row_count", "null_count", "distinct_count")],
        zero("blank_count", F.col("is_text")),
        F.when(F.col("is_text"), F.col("longest_text")).alias("longest_text"),
        zero("unmatched_count", F.col("is_id")),
    )


def cleaning_change_log(sales: DataFrame) -> DataFrame:
    """Every value that ``cleaning.clean_sales`` changes and every record it removes, one row each.

    Donors of addresses and the kept record of each group of copies are grouped aggregates,
    so a parcel or group with many records is combined before it is shuffled.
    """
    donor = F.min(F.struct(F.col("unique_id").alias("id"), F.col("property_address").alias("address"))).alias("donor")
    donors = sales.filter(F.col("property_address").isNotNull()).groupBy("parcel_id").agg(donor)
    filled = sales.join(donors, "parcel_id", "left").withColumns(
        {"filled": F.coalesce("property_address", "donor.address"), "midnight": X.midnight("sale_date"), "answer": X.recode("sold_as_vacant", VACANT_ANSWERS)}
    )
    # as one struct, missing values are equal to each other
    replaced = {"property_address": "filled", "sale_date": "midnight"}
    keyed = filled.withColumn("sale", F.struct(*[F.col(replaced.get(k, k)).alias(k) for k in SALE_KEYS]))
    kept = keyed.groupBy("sale").agg(F.min("unique_id").alias("kept_id"))
    seen = keyed.join(kept, "sale")
    second = lambda ts: F.date_format(ts, "yyyy-MM-dd HH:mm:ss")

    def change(name: str, condition: Column, old: Column | None = None, new: Column | None = None, source: Column | None = None) -> Column:
        texts = [(F.lit(None) if v is None else v).cast("string").alias(n) for v, n in ((old, "old_value"), (new, "new_value"))]
        return F.when(condition, F.struct(F.lit(name).alias("change"), *texts, (F.lit(None) if source is None else source).cast("bigint").alias("source_id")))

    changes = F.array(
        change("date", F.col("sale_date") != F.col("midnight"), second("sale_date"), second("midnight")),
        change("address", F.col("property_address").isNull() & F.col("filled").isNotNull(), None, F.col("filled"), F.col("donor.id")),
        change("vacant", F.col("sold_as_vacant") != F.col("answer"), F.col("sold_as_vacant"), F.col("answer")),
        change("duplicate", F.col("unique_id") != F.col("kept_id"), source=F.col("kept_id")),
    )
    return seen.select("unique_id", F.explode(F.array_compact(changes)).alias("c")).select("unique_id", "c.*")


def audit_raw_tables_job(spark: SparkSession, folder: str, names: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
    return audit_tables(read_tables(spark, folder, names))


def cleaning_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_change_log(read_table(spark, folder, "housing_records"))
