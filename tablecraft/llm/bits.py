"""A filter of bounded size for 64-bit keys: says no only to keys that are not in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """A bit array with the bits of all ``key`` values set.

    It has 16 bits per row, at most ``MOST_BITS``; a fuller filter only lets more pass.
    """
    size = 1 << 16
    rows = keys.count()
    while size < min(MOST_BITS, 16 * rows):
        size *= 2
    place = F.pmod(key, F.lit(size)) + 1
    pages = keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in pages.collect():
        bits[row["page"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each of the unsigned ``keys`` whether the table may hold it."""
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
