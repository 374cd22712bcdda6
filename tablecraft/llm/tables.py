"""Reading the text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_served: set[str] = set()


def serve_package(spark: SparkSession) -> None:
    """Send this package to the executors, where operators run parts of it, once per application."""
    application = spark.sparkContext.applicationId
    if application not in _served and os.path.isdir(PACKAGE):
        target = os.path.join(tempfile.mkdtemp(prefix="tablecraft-"), "tablecraft")
        root, name = os.path.split(PACKAGE)
        spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", root, name))
        _served.add(application)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, through Spark's reader only."""
    serve_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names.

    Where the setting is absent, a local session gets a folder of its own; on a
    cluster there is no safe default, so that is an error.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tablecraft-")
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Later steps then start from files that outlive any executor.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_few_files(df: DataFrame) -> DataFrame:
    """``df`` in twice as many partitions as the cluster has cores, at most.

    For narrow tables of links, which otherwise become a tiny file for each shuffle partition.
    """
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """``saved``, with at most 4 MB of rows, or one longer row, on the way to a Python worker at once.

    Whole texts and shingle sets otherwise fill batches of 64 MB, which each task holds
    several times outside the heap. The session's own setting is put back afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_BYTES)
    conf.set(BATCH_BYTES, "4m")
    try:
        return saved(df, label)
    finally:
        conf.set(BATCH_BYTES, before)


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
