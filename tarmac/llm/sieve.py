"""A bitmap of hashes that tasks use to drop values nobody will ask for.

Its size has a fixed bound, whatever the number of hashes, so it may be broadcast.
When it fills up, more values pass and the exact join that follows does more
of the work; the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
"""log2 of the largest number of bits: 16 MB."""
SPARSE = 256
"""A bitmap with fewer than one in so many bits set is folded to half its size."""


def build(hashes: DataFrame, column: Column, bits: int = BITS) -> Broadcast:
    """Bitmap of the low ``bits`` bits of a column of 64-bit hashes."""
    slot = F.shiftrightunsigned(F.shiftleft(column, 64 - bits), 64 - bits) + 1
    parts = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    )
    table = np.zeros((max(1, (1 << bits) >> 15), 4096), np.uint8)
    for row in parts.toLocalIterator():
        if row["part"] is not None:
            table[row["part"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    table = table.reshape(-1)
    while len(table) > 4096 and SPARSE * int(np.bitwise_count(table).sum(dtype=np.int64)) < 8 * len(table):
        table = table[: len(table) // 2] | table[len(table) // 2 :]
    return hashes.sparkSession.sparkContext.broadcast(table)


def passes(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bitmap; false only for those that are not."""
    table = sieve.value
    slot = hashes.view(np.uint64) & np.uint64(len(table) * 8 - 1)
    return (table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among those of ``rejected``.
    Only rows that the bitmap can't clear are shuffled, not the whole corpus."""
    name = F.xxhash64(F.col("doc_id").cast("string"))
    rejected = rejected.select("doc_id").distinct()
    wanted = build(rejected, name)

    @F.pandas_udf("boolean")
    def suspect(hashes: pd.Series) -> pd.Series:
        return pd.Series(passes(wanted, hashes.to_numpy()))

    doubtful = docs.where(suspect(name)).join(rejected, "doc_id", "left_anti").select(docs.columns)
    return docs.where(~suspect(name)).union(doubtful)
