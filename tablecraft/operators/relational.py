"""Relational building blocks shared by the reports.

Each operator is a composition of DataFrame operations. They are written so that
a key holding a large share of the rows (one stop, one parcel, one group of
copies) is combined by partial aggregation before any shuffle, instead of being
sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType


def match_counts(
    outer: DataFrame, inner: DataFrame, outer_key: str, inner_key: str, name: str
) -> DataFrame:
    """Add ``name``: the number of ``inner`` rows whose key equals this row's key, 0 if none.

    The inner side is counted per key first (partial and final aggregation), so
    the join is many-to-one and its size is bounded by the number of keys.
    """
    counts = inner.groupBy(F.col(inner_key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return (
        outer.join(counts, outer[outer_key] == counts["__k"], "left")
        .withColumn(name, F.coalesce(F.col("__n"), F.lit(0)).cast("bigint"))
        .drop("__k", "__n")
    )


def running_sum(
    df: DataFrame, partition_by: Sequence[str], order_by: str, value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the partition up to this row's order value.

    Rows sharing an order value share one total (a RANGE frame); NULLs are
    skipped and the total is NULL until the first value. The values are first
    summed per (partition, order value), so the window runs over one row per
    distinct order value, never over all rows of a large partition; the totals
    are then joined back on (partition, order value).
    """
    keys = list(partition_by) + [order_by]
    daily = df.groupBy(*keys).agg(F.sum(value).alias("__step"))
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = daily.select(*keys, F.sum("__step").over(w).alias(name))
    return df.join(totals, keys, "left")


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep at most ``k`` rows per group, numbered 1..k by ``order`` (ties add no rows).

    Written as ``row_number() <= k`` so Spark inserts a partial group limit
    before the shuffle of the window.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def lowest_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per group of equal ``keys`` (NULLs equal): the row with the lowest ``order_col``.

    A grouped ``min`` over a struct led by ``order_col`` picks the whole row. It is
    an aggregate, so copies are collapsed map-side and a group holding a third of
    the table costs no more than a small one. ``order_col`` must be unique.
    """
    others = [c for c in df.columns if c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])
    picked = df.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(
        F.min(packed).alias("__row")
    )
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


# Whole numbers that lie in one slice of a group.
SLICE_WIDTH = 65_536


def _slice_columns(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Coarse values of the ``order`` columns that cut each group into consecutive slices.

    Days and other plain values make a slice each and are refined by the next column;
    whole numbers are cut into ranges and timestamps into hours. Slices depend on the
    rows alone, so a repeated task cuts them alike.
    """
    found = []
    for name in order:
        kind = df.schema[name].dataType
        if isinstance(kind, IntegralType):
            return [*found, F.floor(F.col(name) / SLICE_WIDTH)]
        if isinstance(kind, (TimestampType, TimestampNTZType)):
            return [*found, F.date_trunc("hour", F.col(name))]
        found.append(F.col(name))
    return found


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """``df`` with copies of its keys and its slice columns, and the names of both."""
    cuts = _slice_columns(df, order)
    groups, slices = [f"__g{i}" for i in range(len(keys))], [f"__s{i}" for i in range(len(cuts))]
    return df.select("*", *[F.col(k).alias(g) for k, g in zip(keys, groups)], *[c.alias(s) for c, s in zip(cuts, slices)]), groups, slices


def number_within_groups(df: DataFrame, keys: Sequence[str], order_col: str, name: str = "row_num") -> DataFrame:
    """Add ``name``: 1, 2, ... by ``order_col`` ascending inside each group of equal keys.

    Rows are numbered inside slices of their group, which are separate tasks, and the
    sizes of the earlier slices are added. So a group may hold any share of the table.
    """
    keyed, groups, slices = _sliced(df, keys, [order_col])
    place = [*groups, *slices]
    local = keyed.withColumn("__local", F.row_number().over(Window.partitionBy(*place).orderBy(order_col)))
    earlier = Window.partitionBy(*groups).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(*place).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(*[F.col(c).alias(f"{c}o") for c in place], F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    joined = local.join(offsets, _null_safe(place, [f"{c}o" for c in place]))
    return joined.select(*df.columns, (F.col("__local") + F.col("__offset")).cast("int").alias(name))


def _null_safe(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    cond = None
    for a, b in zip(left_cols, right_cols):
        term = F.col(a).eqNullSafe(F.col(b))
        cond = term if cond is None else cond & term
    return cond


def previous_within_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, tie_col: str, carry: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the group.

    Rows are ordered by (``order_col``, ``tie_col``), any orderable columns (a day and an
    id, a timestamp and an arrival time); the first row of a group gets NULLs. Each slice
    of a group is looked at on its own; its first row takes the last row of the slice
    before, found in a table of one row per slice.
    """
    order = [order_col, tie_col]
    keyed, groups, slices = _sliced(df, keys, order)
    place = [*groups, *slices]
    within = Window.partitionBy(*place).orderBy(*order)
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    local = keyed.withColumns({"__before": F.lag(row).over(within), "__first": F.row_number().over(within) == 1})
    last = keyed.groupBy(*place).agg(F.max(row).alias("__last"))
    handed = last.select(
        *[F.col(c).alias(f"{c}o") for c in place], F.lag("__last").over(Window.partitionBy(*groups).orderBy(*slices)).alias("__handed")
    )
    joined = local.join(handed, _null_safe(place, [f"{c}o" for c in place]))
    before = F.when(F.col("__first"), F.col("__handed")).otherwise(F.col("__before"))
    told = joined.withColumn("__before", before)
    return told.select(*df.columns, *[F.col(f"__before.c{i}").alias(prefix + c) for i, c in enumerate(carry)])
