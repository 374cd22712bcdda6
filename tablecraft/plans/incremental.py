"""Incremental maintenance: merging new sale records, appending coverage days.

Both jobs keep their output in append-only storage and never rewrite earlier
results:

* Sale records are cleaned per parcel (filling and duplicate removal never look
  outside a parcel), so a new batch only re-cleans the parcels it touches. Each
  merge appends the touched parcels' raw and cleaned rows under a new
  generation number; the current table takes, for every parcel, the rows of the
  latest generation that touched it.
* Vaccination coverage is extended run by run: a run computes its new days'
  running totals on top of the per-location totals carried from the previous
  run, then appends its rows and its carry.

Every write belongs to an attempt, and an attempt is noted in a list beside the data
once its files are complete. Readers take one noted attempt per generation or run, so
neither a run that stops midway nor its repetition changes the result.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import expressions as X
from tablecraft.plans.cleaning import clean_sales
from tablecraft.plans.epidemic import coverage_rows


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_attempt(df: DataFrame, path: str, unit: str, number: int, attempt: str) -> None:
    """Append ``df`` under ``path`` as one attempt at ``number``, and note when it is complete."""
    tag = {unit: F.lit(number), "attempt": F.lit(attempt)}
    df.withColumns(tag).write.mode("append").partitionBy(unit, "attempt").parquet(path)
    done = df.sparkSession.range(1).select(F.lit(number).alias(unit), F.lit(attempt).alias("attempt"))
    done.coalesce(1).write.mode("append").parquet(path + "_complete")


def read_attempts(spark: SparkSession, path: str, unit: str) -> DataFrame | None:
    """The rows of one complete attempt per ``unit``, or None when there is none."""
    done, log = read_if_present(spark, path + "_complete"), read_if_present(spark, path)
    if done is None or log is None:
        return None
    chosen = done.groupBy(unit).agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, [unit, "attempt"], "left_semi").select(log.columns)


# --- Sale records ---------------------------------------------------------------


def current_by_parcel(log: DataFrame) -> DataFrame:
    """The rows of each parcel's latest generation; tombstones dropped."""
    newest = log.groupBy(F.col("parcel_id").alias("__p")).agg(F.max("gen").alias("__g"))
    cur = log.join(newest, log["parcel_id"].eqNullSafe(newest["__p"]) & (log["gen"] == newest["__g"]), "left_semi")
    return cur.filter(F.col("unique_id").isNotNull()).drop("gen", "attempt")


def merge_sales(raw_log: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Raw rows of every parcel the batch touches, after the merge.

    A batch record replaces the stored record with its unique_id. Touched parcels
    are the batch's parcels and the parcels the replaced records used to be on;
    a parcel left without records gets a tombstone row (NULL unique_id) so the
    reader drops its old rows.
    """
    batch = batch.dropDuplicates(["unique_id"])
    if raw_log is None:
        raw = batch
        touched = batch.select("parcel_id").distinct()
    else:
        # Parcels that held a replaced record in any generation count as touched
        # too (re-cleaning an extra parcel changes nothing). The log is narrowed
        # to touched parcels before any per-parcel grouping, so a merge shuffles
        # only the rows it re-cleans, not the whole history.
        moved = raw_log.join(batch.select("unique_id"), "unique_id", "left_semi").select("parcel_id")
        touched = batch.select("parcel_id").union(moved).distinct()
        near = raw_log.join(touched, raw_log["parcel_id"].eqNullSafe(touched["parcel_id"]), "left_semi")
        stored = current_by_parcel(near)
        kept = stored.join(batch.select("unique_id"), "unique_id", "left_anti")
        raw = kept.unionByName(batch.select(*stored.columns))
    present = raw.select(F.col("parcel_id").alias("__p")).distinct()
    left = touched.join(present, touched["parcel_id"].eqNullSafe(present["__p"]), "left_anti")
    return raw.unionByName(tombstones(left, raw.dtypes))


def tombstones(parcels: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    """One row per parcel with every other column NULL: marks a parcel left empty."""
    return parcels.select(*[F.col("parcel_id") if c == "parcel_id" else F.lit(None).cast(t).alias(c) for c, t in dtypes])


def clean_touched(raw: DataFrame) -> DataFrame:
    """Cleaned rows of the touched parcels, keeping a tombstone for each emptied parcel."""
    records = raw.filter(F.col("unique_id").isNotNull())
    cleaned = clean_sales(records)
    stones = raw.filter(F.col("unique_id").isNull()).select("parcel_id")
    return cleaned.unionByName(tombstones(stones, cleaned.dtypes))


class SaleRecordStore:
    """Append-only raw and cleaned sale records under ``root``, merged batch by batch.

    Every ``snapshot_every`` generations the current rows of both logs are also
    written as a snapshot; reads start from the newest snapshot and add only the
    generations after it, so a merge or a read does not scan the whole history.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw"
        self.clean_path = f"{self.root}/clean"
        self.snapshot_every = snapshot_every

    def _view(self, path: str, before: int | None = None) -> DataFrame | None:
        """Rows with (gen, attempt) as of generation ``before - 1``: newest snapshot plus later generations."""
        log = read_attempts(self.spark, path, "gen")
        if log is not None and before is not None:
            log = log.filter(F.col("gen") < before)
        snaps = read_attempts(self.spark, path + "_snapshots", "upto")
        if snaps is not None and before is not None:
            snaps = snaps.filter(F.col("upto") < before)
        upto = None if snaps is None else snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return log
        base = snaps.filter(F.col("upto") == upto).withColumnRenamed("upto", "gen")
        if log is None:
            return base
        return base.select(*log.columns).unionByName(log.filter(F.col("gen") > upto))

    def merge(self, batch: DataFrame, gen: int) -> None:
        """Merge ``batch`` as generation ``gen`` (earlier generations must be lower numbers).

        The touched parcels' raw rows are written first and read back, and the
        cleaned rows are computed from that read, so both logs of a generation
        come from one evaluation of the merge.
        """
        raw_log = self._view(self.raw_path, before=gen)
        if raw_log is not None and raw_log.limit(1).count() == 0:
            raw_log = None
        attempt = uuid.uuid4().hex
        append_attempt(merge_sales(raw_log, batch), self.raw_path, "gen", gen, attempt)
        written = self.spark.read.parquet(self.raw_path).filter((F.col("gen") == gen) & (F.col("attempt") == attempt))
        append_attempt(clean_touched(written.drop("gen", "attempt")), self.clean_path, "gen", gen, attempt)
        if self.snapshot_every and gen % self.snapshot_every == 0:
            for path in (self.raw_path, self.clean_path):
                current = current_by_parcel(self._view(path, before=gen + 1))
                append_attempt(current, path + "_snapshots", "upto", gen, attempt)

    def cleaned(self) -> DataFrame:
        return current_by_parcel(self._view(self.clean_path))


# --- Vaccination coverage -----------------------------------------------------------


class CoverageStore:
    """Country vaccination coverage under ``root``, extended one run at a time.

    Runs are numbered by the caller; each run's reports must be dated after those
    of earlier runs, in both panels, so a (location, date) pair never spans runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/coverage"
        self.carry_path = f"{self.root}/carry"

    def _carry_before(self, run: int) -> DataFrame | None:
        log = read_attempts(self.spark, self.carry_path, "run")
        if log is None:
            return None
        prev = log.filter(F.col("run") < run)
        last = prev.agg(F.max("run")).first()[0]
        if last is None:
            return None
        return prev.filter(F.col("run") == last).drop("run", "attempt")

    def extend(self, cases: DataFrame, vaccinations: DataFrame, run: int) -> None:
        rows = coverage_rows(cases, vaccinations, countries_only=True)
        carry = self._carry_before(run)
        if carry is not None:
            rows = rows.join(carry.select("location", F.col("running").alias("__c")), "location", "left")
            total = F.when(F.col("__c").isNull(), F.col("running_vaccinations")).when(
                F.col("running_vaccinations").isNull(), F.col("__c")
            ).otherwise(F.col("__c") + F.col("running_vaccinations"))
            rows = rows.withColumn("running_vaccinations", total.cast("bigint")).drop("__c")
        rows = rows.withColumn("vaccinated_pct", X.percentage("running_vaccinations", "population"))
        attempt = uuid.uuid4().hex
        append_attempt(rows, self.rows_path, "run", run, attempt)
        mine = self.spark.read.parquet(self.rows_path).filter((F.col("run") == run) & (F.col("attempt") == attempt))
        w = Window.partitionBy("location")
        last = mine.select(
            "location", "running_vaccinations", "date", F.max("date").over(w).alias("__last")
        ).filter(F.col("date") == F.col("__last")).groupBy("location").agg(F.max("running_vaccinations").alias("running"))
        new_carry = last if carry is None else carry.join(last, "location", "left_anti").unionByName(last)
        append_attempt(new_carry, self.carry_path, "run", run, attempt)

    def coverage(self) -> DataFrame:
        rows = read_attempts(self.spark, self.rows_path, "run")
        return rows.select(
            "continent", "location", "date", "population", "new_vaccinations", "running_vaccinations", "vaccinated_pct"
        )
