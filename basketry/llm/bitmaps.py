"""A bitmap of fixed size that tells whether a 64-bit key may be in a table.

It replaces the broadcast of a table that could grow: the bitmap has the same size for any number of keys. A key of
the table always passes; others pass with a probability that grows with the table, so a join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 32768  # bits in one row of Spark's bitmap aggregate


def key_bitmap(keys: DataFrame, column: str, bits: int = 26) -> np.ndarray:
    """Bitmap of ``2**bits`` bits over the integer keys of ``column``, built on the executors."""
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()  # at most 2**bits / 32768 rows of 4 KB
    )
    bitmap = np.zeros(((1 << bits) // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes the bitmap."""
    place = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
