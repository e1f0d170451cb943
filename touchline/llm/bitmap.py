"""A set of hashes as a bitmap of fixed size, to send to every task.

Its size does not grow with the data.  A hash that is in the set is always
found; others may be taken for members, so users treat a hit as a maybe.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``1 << bits`` bits over the only column of ``hashes``, a long."""
    h = F.col(hashes.columns[0])
    words = hashes.groupBy(F.shiftright(h.bitwiseAND((1 << bits) - 1), 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (64 * len(bitmap) - 1)
    return bitmap[place >> 6] >> (place & 63) & 1 == 1
