"""Keys that occur in more than one row, found before the rows themselves are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 32 << 20


def key_filter(keys: DataFrame, column: str, max_bytes: int = FILTER_BYTES) -> np.ndarray | None:
    """A bitmap of the 64-bit ``keys``, 12 to 24 bits a key, or None if it would take more than ``max_bytes``.

    ``passes`` lets through every key of the table and about one in twenty others.
    Whoever gets None joins with the table of keys instead. Spark packs the bits into
    blocks of four kilobytes, so little more than the bitmap reaches the driver.
    """
    bits = 1 << max(15, (12 * keys.count() - 1).bit_length())
    if bits > 8 * max_bytes:
        return None
    place = F.col(column).bitwiseAND(F.lit(bits - 1)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for block, packed in blocks.toLocalIterator():
        found[block - 1] = np.frombuffer(packed, np.uint8)
    return found.ravel()


def passes(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` the bitmap lets through."""
    place = keys & np.uint64(8 * len(found) - 1)
    return (found[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
