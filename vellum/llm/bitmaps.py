"""Bitmaps of hashed keys: a filter of fixed size that scans use to pass over rows no join could keep.

A key that was added is always found; others are found now and then, so a join
or an aggregate has to follow. The bitmap's size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 15  # what one value of bitmap_construct_agg holds


def build(keys: DataFrame, key: Column, bits: int) -> np.ndarray:
    """Bytes with one bit set for the low ``bits`` of every hash ``key`` (a long) in ``keys``."""
    place = key.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    parts = keys.groupBy(F.shiftright(place, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << PART_BITS) - 1).cast("long"))).alias("bits")
    )
    bitmap = np.zeros((1 << (bits - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for part, held in parts.toLocalIterator():
        if part is not None:
            bitmap[part] = np.frombuffer(held, np.uint8)
    return bitmap.reshape(-1)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` may have been added."""
    place = hashes.astype(np.int64, copy=False) & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
