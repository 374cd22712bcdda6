"""Sinks for streaming results that change over time.

``UpsertLog`` keeps keyed results as an append-only log: every micro-batch appends
the rows it changed, tagged with the batch id, and readers take the newest row
of each key. A replayed batch appends rows equal to those it appended before, so
reading stays exact without ever rewriting earlier output.

Every ``snapshot_every`` batches the current rows are also written as a
snapshot tagged with the last batch they include; readers start from the newest
snapshot and read only the log batches after it, so a read costs the size of
the result plus the recent tail rather than the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
UPTO = "upto"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.snapshot_path = self.path + "_snapshots"
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(self.path)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch.sparkSession, batch_id)

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Write the current rows of every key as of batch ``upto`` (idempotent on replay)."""
        current = self._merged(spark, upto)
        current.withColumn(UPTO, F.lit(upto).cast("long")).write.mode("append").partitionBy(UPTO).parquet(
            self.snapshot_path
        )

    def _merged(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Newest snapshot (at or before ``upto``) unioned with the log batches after it."""
        log = spark.read.parquet(self.path)
        if upto is not None:
            log = log.filter(F.col(BATCH) <= upto)
        snaps = _read(spark, self.snapshot_path)
        if snaps is not None and upto is not None:
            snaps = snaps.filter(F.col(UPTO) < upto)
        base = None
        if snaps is not None:
            newest = snaps.agg(F.max(UPTO)).first()[0]
            if newest is not None:
                base = snaps.filter(F.col(UPTO) == newest).dropDuplicates(self.keys).withColumnRenamed(UPTO, BATCH)
                log = log.filter(F.col(BATCH) > newest)
        rows = log if base is None else base.select(*log.columns).unionByName(log)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        packed = F.max_by(F.struct(*values), F.col(BATCH)).alias("__v")
        picked = rows.groupBy(*[F.col(k) for k in self.keys]).agg(packed)
        return picked.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key (one aggregate; replayed copies are equal)."""
        return self._merged(spark)

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """All rows of the newest batch (for results written whole each batch)."""
        log = spark.read.parquet(self.path)
        newest = log.agg(F.max(BATCH).alias("__b"))
        return log.join(newest, log[BATCH] == newest["__b"], "left_semi").drop(BATCH).dropDuplicates()


class BatchCounts:
    """Row counts per key, logged batch by batch and added up on reading.

    A batch that was written twice, or in part and then again, counts once: its counts
    are the same each time, so the largest per key and batch is taken.
    """

    def __init__(self, path: str, keys: Sequence[str], name: str):
        self.path, self.keys, self.name = path, list(keys), name

    def append(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.name))
        counts.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(self.path)

    def total(self, spark: SparkSession) -> DataFrame:
        once = spark.read.parquet(self.path).groupBy(*self.keys, BATCH).agg(F.max(self.name).alias(self.name))
        return once.groupBy(*self.keys).agg(F.sum(self.name).alias(self.name))
