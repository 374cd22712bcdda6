"""Sale records cleaned as they arrive, each micro-batch merged by parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.incremental import SaleRecordStore


def start_clean_housing(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of raw sale records into the cleaned store as a new generation.

    A later record may fill an earlier one's address or displace it as the
    lowest-id duplicate: the merge re-cleans every parcel the batch touches. A
    replayed batch merges again under the same generation, which readers take once.
    """
    store = SaleRecordStore(records.sparkSession, out)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, gen=batch_id + 1)

    return (
        records.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_clean_housing(spark: SparkSession, out: str) -> DataFrame:
    return SaleRecordStore(spark, out).cleaned()
