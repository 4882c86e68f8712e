"""A reproducible global shuffle with computable places.

Rows get gapless global numbers in a fixed order.  A keyed Feistel network
permutes the numbers ``0 .. n-1``; its block is the smallest power of two that
holds ``n``, and a result outside the range is fed through the network again
(cycle walking) until it falls inside, which keeps the mapping one to one.
Dealing the permuted numbers out in turn gives every row a shard and a slot,
and both can be computed, forwards and backwards, from the number alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscope.sources.stores import stored


ROUNDS = 6
ROWS_PER_BUCKET = 200_000


class Permutation:
    """A keyed permutation of ``0 .. size-1`` and its inverse, on whole arrays."""

    def __init__(self, size: int, key: int):
        bits = max(2, (size - 1).bit_length()) if size else 2
        self.size = size
        self.low = np.uint64(bits // 2)
        self.high = np.uint64(bits - bits // 2)
        self.keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)

    @staticmethod
    def _mixed(half: np.ndarray, key: np.uint64, bits: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return (x >> np.uint64(17)) & ((np.uint64(1) << bits) - np.uint64(1))

    def _once(self, x: np.ndarray, inverse: bool) -> np.ndarray:
        left, right = x >> self.low, x & ((np.uint64(1) << self.low) - np.uint64(1))
        for k in range(ROUNDS)[:: -1 if inverse else 1]:
            if k % 2:
                right = right ^ self._mixed(left, self.keys[k], self.low)
            else:
                left = left ^ self._mixed(right, self.keys[k], self.high)
        return (left << self.low) | right

    def _walk(self, numbers, inverse: bool) -> np.ndarray:
        x = self._once(np.asarray(numbers).astype(np.uint64), inverse)
        while (outside := x >= np.uint64(self.size)).any():
            x[outside] = self._once(x[outside], inverse)
        return x.astype(np.int64)

    def forward(self, numbers) -> np.ndarray:
        return self._walk(numbers, False)

    def backward(self, numbers) -> np.ndarray:
        return self._walk(numbers, True)


def place(number, size: int, shards: int, key: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of each global row number."""
    at = Permutation(size, key).forward(number)
    return at % shards, at // shards


def number_at(shard, slot, size: int, shards: int, key: int) -> np.ndarray:
    """Global row number stored at a shard and slot."""
    return Permutation(size, key).backward(np.asarray(slot) * shards + np.asarray(shard))


def numbered(rows: DataFrame, order: list[str], out: str = "number") -> tuple[DataFrame, int]:
    """``rows`` with gapless numbers from 0, and how many there are.

    Rows are hashed on ``order`` into buckets of bounded size; a number is the
    rows in earlier buckets plus the rank within the bucket.  Numbers depend on
    the rows alone, not on how Spark cut them; rows equal in ``order`` share a
    bucket and are numbered in any order.
    """
    total = rows.count()
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET))
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dict(bucketed.groupBy("_bucket").count().collect())
    starts, before = [], 0
    for bucket in range(buckets):
        starts.append((bucket, before))
        before += sizes.get(bucket, 0)
    starts = rows.sparkSession.createDataFrame(starts, "_bucket int, _start long")
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    # One row for each ROWS_PER_BUCKET input rows: small enough to broadcast.
    bucketed = bucketed.withColumn("_within", within).join(F.broadcast(starts), "_bucket")
    return bucketed.withColumn(out, F.col("_start") + F.col("_within") - 1).drop(
        "_bucket", "_start", "_within"
    ), total


def shuffled_shards(docs: DataFrame, shards: int, key: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    Shards hold equal numbers of rows, give or take one.  ``size`` counts the
    UTF-8 bytes of the text plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows, total = numbered(stored(rows, "sizes"), ["doc_id", "size", "text_crc32"])

    @F.pandas_udf("shard int, slot long")
    def places(number: pd.Series) -> pd.DataFrame:
        shard, slot = place(number.to_numpy(), total, shards, key)
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return rows.withColumn("place", places("number")).select(
        "doc_id", "size", "text_crc32", "place.shard", "place.slot"
    )
