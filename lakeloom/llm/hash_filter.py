"""A compact set of 64-bit hashes that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 32_768  # bits in one bucket of Spark's bitmap functions


class HashFilter:
    """Says of any hash whether it may be in the set; never misses one that is.

    Each hash sets two bits. The table is built by a distributed aggregate and
    takes at most ``2**max_log2_bits`` bits, whatever the number of hashes; with
    more hashes than that suits, more others pass, which costs later steps time
    but never changes their results.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: DataFrame, column: str, max_log2_bits: int = 29) -> HashFilter:
        """The filter of the distinct hashes in ``column`` (bigint)."""
        size = hashes.count()
        log2_bits = min(max_log2_bits, max(20, (32 * size).bit_length()))
        low = F.col(column).bitwiseAND(F.lit(2**log2_bits - 1))
        high = F.shiftrightunsigned(column, 64 - log2_bits)
        bits = hashes.select(F.explode(F.array(low, high)).alias("bit"))
        buckets = bits.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits")
        )
        table = np.zeros((2**log2_bits // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
        for row in buckets.toLocalIterator():
            table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        return cls(table.reshape(-1))

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """A boolean for each of ``hashes`` (uint64)."""
        log2_bits = (len(self.table) * 8).bit_length() - 1
        found = self._bit(hashes & np.uint64(2**log2_bits - 1))
        at = np.flatnonzero(found)
        found[at] = self._bit(hashes[at] >> np.uint64(64 - log2_bits))
        return found

    def _bit(self, bits: np.ndarray) -> np.ndarray:
        return (self.table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
