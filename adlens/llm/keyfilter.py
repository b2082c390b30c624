"""A filter for 64-bit keys, to leave out hopeless rows before a shuffle.

It may let a key through by chance, so an exact join must follow. It never loses
a key. Up to its largest size it grows with the number of keys; with still more
keys it lets more through. Every key sets two bits, one by its lowest bits and one
by its upper half, so the keys must be evenly spread hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The least and most bits, as powers of two: 8 to 64 MB on the driver and in each Python worker.
LEAST_BITS, MOST_BITS = 26, 29
#: Bits for each key: one key in 20 that isn't in the filter gets through.
BITS_PER_KEY = 8
#: Bits that one row of Spark's bitmap functions holds.
ROW_BITS = 15


def build_filter(keys: DataFrame, key: str, count: int = 0) -> Broadcast:
    """Collect the bits of about ``count`` keys into a bitmap; it reaches the driver in rows of 4 KB."""
    bits = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_KEY * count).bit_length()))
    places = F.explode(F.array(key, F.shiftrightunsigned(key, 32))).alias("place")
    place = F.col("place").bitwiseAND(F.lit((1 << bits) - 1))
    rows = (
        keys.select(places).select(F.shiftright(place, ROW_BITS).alias("row"), place.bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("bit"))
        .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bitmap = np.zeros((1 << (bits - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for r in rows:
        bitmap[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap.ravel())


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned) may be in the filter."""
    found = _is_set(bitmap, keys)
    found[found] = _is_set(bitmap, keys[found] >> np.uint64(32))
    return found


def _is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    low = places & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
