"""Sets of 64-bit hashes as bitmaps of fixed size, small enough for every task however many hashes there are.

A bit that several hashes share makes a set seem to have more of them than it has, never fewer.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (16 MB).
BITS = 1 << 27


def bitmap_of(hashes: DataFrame) -> bytes:
    """The bits of column ``hash``, compressed; they are put together in Spark, and at most ``BITS`` of them reach the driver."""
    bit = F.shiftrightunsigned("hash", 20).bitwiseAND(F.lit(BITS - 1)) + 1
    parts = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = bytearray(BITS // 8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = row["bits"]
    return zstandard.compress(bytes(bitmap), 1)


def unpacked(bitmap: bytes | None) -> np.ndarray | None:
    return None if bitmap is None else np.frombuffer(zstandard.decompress(bitmap), "u1")


def has_bits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash's bit is set; bits are numbered from the lowest of each byte."""
    bits = (hashes >> np.uint64(20) & np.uint64(BITS - 1)).astype("i8")
    return (bitmap[bits >> 3] >> (bits & 7).astype("u1") & 1).view(bool)
