"""Bitmaps of hash slots: sets of any size in memory of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one group of Spark's bitmap functions.
GROUP_BITS = 1 << 15


def slot_bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, as bytes, with those set that the column ``slot`` (from 0) names.

    What is gathered is the bitmap itself, so ``bits`` bounds it for any number of rows.
    """
    at = F.col("slot").cast("long") + 1
    groups = slots.groupBy(F.bitmap_bucket_number(at).alias("group")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    bitmap = np.zeros((-(-bits // GROUP_BITS), GROUP_BITS // 8), np.uint8)
    for row in groups:
        bitmap[row["group"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def holds(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of ``slots`` are set."""
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
