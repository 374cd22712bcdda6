"""Reading the raw tables, staging typed tables and publishing views.

Raw tables are Parquet files named after the table inside one folder. They are
read with a declared schema, so a file with drifted types fails fast instead of
silently changing every downstream result.

The table-change helpers re-express in-place SQL changes (add, update, delete and
drop columns) as functions from one DataFrame to the next: nothing is rewritten in
place, and a path being read is never the path written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Declared schemas of the raw tables, in file column order.
SCHEMAS: dict[str, str] = {
    "bus_stops": "stop_id BIGINT, description STRING, address STRING",
    "route_stops": "stop_id BIGINT, route_id BIGINT, stop_seq INT",
    "bus_services": "route_id BIGINT, is_normal INT, operator_code STRING",
    "service_frequencies": "route_id BIGINT, weekday_freq INT, weekend_freq INT",
    "drivers": "driver_id BIGINT, driver_name STRING, national_id STRING, hired_on DATE",
    "bus_trips": (
        "driver_id BIGINT, route_id BIGINT, plate_no STRING, trip_date DATE, "
        "start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ"
    ),
    "fare_cards": "card_id BIGINT, expiry DATE, old_card_id BIGINT, card_type STRING",
    "card_rides": (
        "card_id BIGINT, ride_date DATE, route_id BIGINT, board_stop BIGINT, alight_stop BIGINT, "
        "tap_on_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "case_reports": (
        "iso_code STRING, continent STRING, location STRING, date TIMESTAMP_NTZ, population DOUBLE, "
        "total_cases STRING, new_cases DOUBLE, total_deaths STRING, new_deaths DOUBLE"
    ),
    "vaccination_reports": (
        "iso_code STRING, continent STRING, location STRING, date TIMESTAMP_NTZ, "
        "total_vaccinations STRING, new_vaccinations STRING"
    ),
    "housing_records": (
        "unique_id BIGINT, parcel_id STRING, land_use STRING, property_address STRING, "
        "sale_date TIMESTAMP_NTZ, sale_price DOUBLE, legal_reference STRING, sold_as_vacant STRING, "
        "owner_name STRING, owner_address STRING, acreage DOUBLE, year_built INT, bedrooms INT"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def register_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> None:
    """Register raw tables as temporary views under their own names."""
    for n in names or SCHEMAS:
        read_table(spark, folder, n).createOrReplaceTempView(n)


# --- Staged tables and views -------------------------------------------------
#
# Every written table gets a new folder under the warehouse, and its name is then
# pointed there. So a job can run again from a new session that does not know the
# earlier table, and a run that stops leaves the earlier files as they were. Old
# folders are kept; removing them is up to the warehouse's retention.


def new_location(spark: SparkSession, name: str) -> str:
    """A folder of its own for one write of table ``name``."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name.replace('.', '/')}/{uuid.uuid4().hex}"


def _point_to(spark: SparkSession, name: str, location: str, columns: str = "") -> None:
    """Make ``name`` the Parquet table at ``location``."""
    drop_table_if_exists(spark, name)
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {quote(name)} {columns} USING parquet LOCATION '{path}'")


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Remove a staged table (or a temporary view of that name) so a rerun starts clean."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def create_typed_table(spark: SparkSession, name: str, ddl: str) -> None:
    """Create an empty catalog table with declared column types (Parquet)."""
    _point_to(spark, name, new_location(spark, name), f"({ddl})")


def insert_select(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append ``df`` to table ``name`` by column position, converting to its types.

    Each value is cast explicitly to the target type first, so text and doubles
    reach decimal columns with the intended rounding rather than by policy.
    """
    target = spark.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, the insert gives {len(df.columns)}")
    cast = df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )
    cast.write.insertInto(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under a temporary view name, replacing an older one."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def store_view(spark: SparkSession, root: str, name: str, query: str) -> None:
    """Keep the SQL text of view ``name`` under ``root``, where later sessions find it.

    The text is appended; the latest one of a name counts.
    """
    row = spark.range(1).select(F.lit(name).alias("name"), F.lit(query).alias("query"), F.current_timestamp().alias("stored_at"))
    row.write.mode("append").parquet(f"{root}/views")


def open_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored view ``name``: its query over the tables as they are now."""
    found = spark.read.parquet(f"{root}/views").filter(F.col("name") == name).agg(F.max_by("query", "stored_at")).first()[0]
    if found is None:
        raise ValueError(f"no stored view {name}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} AS {found}")
    return spark.table(name)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as catalog table ``name``, replacing its previous contents.

    The name changes over once all files are written. The read back is a fresh
    scan, so later steps no longer depend on the lineage that produced it.
    """
    spark = df.sparkSession
    location = new_location(spark, name)
    df.write.parquet(location)
    _point_to(spark, name, location)
    return spark.table(name)


def write_bucketed(df: DataFrame, name: str, by: str, buckets: int) -> DataFrame:
    """Write ``df`` as catalog table ``name`` hashed into ``buckets`` files by ``by``, sorted within.

    Tables stored this way by the same key and bucket count join and group on
    that key without a shuffle: the rides and the cards of one card id already
    sit in the same bucket of both tables. Pick ``buckets`` so each bucket file
    is a few hundred megabytes.
    """
    location = new_location(df.sparkSession, name)
    df.write.mode("overwrite").format("parquet").option("path", location).bucketBy(buckets, by).sortBy(by).saveAsTable(name)
    return df.sparkSession.table(name)


def quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


# --- Column-level table changes ----------------------------------------------


def add_column(df: DataFrame, name: str, data_type: str | DataType) -> DataFrame:
    """Append a typed column holding NULL on every row."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Recompute a column on all rows; the column keeps its declared type."""
    return df.withColumn(name, value.cast(df.schema[name].dataType))


def update_from_join(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    value_col: str,
    pick_by: str,
    where: Column | None = None,
) -> DataFrame:
    """Update ``column`` of matching target rows from one joined source row.

    The source is first reduced to a single value per key: the non-NULL
    ``value_col`` with the lowest ``pick_by``. That makes the result deterministic
    and the join many-to-one, so the row count never changes. The reduction is a
    grouped aggregate with partial aggregation, so a key holding a large share of
    the rows is combined map-side rather than in one task. ``where`` (evaluated on
    the target) limits which rows may change.
    """
    donors = (
        source.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.col(value_col), F.col(pick_by)).alias("__value"))
    )
    matched = target.join(donors, list(keys), "left")
    cond = F.col("__value").isNotNull()
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    out = matched.withColumn(
        column, F.when(cond, F.col("__value")).otherwise(F.col(column)).cast(target.schema[column].dataType)
    )
    return out.select(*target.columns)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns, failing on a name the table does not have."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))
