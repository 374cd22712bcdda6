"""Streaming sources over folders of raw table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources import tables


def stream_files(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream with ``table``'s declared schema.

    Files are taken in arrival (modification) order; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(tables.schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the single file of ``table`` in ``folder`` (a glob keeps the other tables out)."""
    glob = tables.table_path(folder, table)[:-1] + "[t]"
    return stream_files(spark, glob, table, max_files_per_trigger, base_path=folder)
