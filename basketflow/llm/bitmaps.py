"""A bitmap of keys, to leave out rows before they are shuffled.

The bitmap grows with the number of keys, up to a fixed size.  A row whose key
has no bit is surely not wanted; a row that passes still needs the exact join.
Beyond that size most bits would be set, so there is no bitmap, all rows pass
and the join alone decides.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 29
BITS_PER_KEY = 32


def key_bitmap(keys: DataFrame, most_bits: int = MOST_BITS) -> Broadcast:
    """Bitmap of the single long column of ``keys``, sent to every executor.

    It has ``BITS_PER_KEY`` bits a key or more, fewer only next to ``most_bits``.
    """
    slot = F.col(keys.columns[0]).bitwiseAND(most_bits - 1)
    words = (keys.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr(f"shiftleft(1L, CAST({keys.columns[0]} & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())  # at most most_bits / 64 rows
    places, bits = words["word"].to_numpy(), words["bits"].to_numpy().view(np.uint64)
    held = int(np.bitwise_count(bits).sum())
    if 2 * held > most_bits:
        return keys.sparkSession.sparkContext.broadcast(None)
    size = min(most_bits, max(64, 1 << (held * BITS_PER_KEY - 1).bit_length())) if held else 64
    bitmap = np.zeros(size // 64, np.uint64)
    np.bitwise_or.at(bitmap, places & (len(bitmap) - 1), bits)  # a smaller bitmap is the larger one folded
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the bitmap."""
    if bitmap is None:
        return np.ones(keys.shape, bool)
    slots = keys.view(np.uint64) & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
