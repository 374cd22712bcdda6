"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def per_class(labelled: DataFrame, label: str, key: str, size: int) -> tuple[DataFrame, dict]:
    """About ``size`` rows of each class, chosen by a hash of ``key``, and each class's full count.

    The choice depends on the rows alone, so it is the same however they are stored.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}  # a row per class
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) / float(1 << 40)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, size / count)).otherwise(share)
    return labelled.where(draw < share), counts
