"""Reproducible shuffling of a corpus into equal shards.

Documents get global row numbers in an order that depends on their content
alone.  A keyed Feistel network permutes the row numbers: it is a bijection on
a power-of-four range, and numbers that land outside the corpus are permuted
again until they fall inside (cycle walking).  Shard and slot follow from the
permuted number by division, so either can be computed, or inverted, for any
row without a look at the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.common import with_outputs

N_SHARDS = 24
SEED = 20
ROUNDS = 6
# Row numbers are counted inside so many hash buckets, each small enough for one task.
BUCKETS = 4096


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each value under a round key."""
    x = half + np.uint64(key * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(rows: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """The place of each row number in a keyed permutation of ``0 .. n-1``, or the way back."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [seed * ROUNDS + r + 1 for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        return (left << half) | right

    out = once(rows.astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def permuted_column(row: Column, total: Column, seed: int = SEED) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for rows, totals in batches:
            yield pd.Series(permuted(rows.to_numpy(), int(totals.iloc[0]), seed)
                            if len(rows) else [], dtype="int64")
    return of(row, total)


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = SEED,
                    content: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: shard sizes differ by one row at most.

    Slots count from 0 in every shard without gaps.  The order depends on
    the ``content`` columns and the seed, not on files or partitions.  Null ids
    and repeated rows are shuffled like all others; which of several equal
    rows gets which place is left open.

    Two light passes: one counts the rows of each hash bucket, the other
    numbers them inside their bucket.
    """
    key = F.xxhash64(*content)
    bucket = F.pmod(key, F.lit(BUCKETS)).cast("int")
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.agg(F.sort_array(F.collect_list(F.struct("_bucket", "n"))).alias("all"))
    offsets = spread.select(F.inline(F.transform("all", lambda x, i: F.struct(
        x["_bucket"].alias("_bucket"),
        F.aggregate(F.slice("all", 1, i), F.lit(0).cast("long"), lambda s, y: s + y["n"]).alias("_before"),
        F.aggregate("all", F.lit(0).cast("long"), lambda s, y: s + y["n"]).alias("_total")))))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", *content))
    numbered = (docs.withColumns({"_key": key, "_bucket": bucket}).withColumn("_inside", inside)
                .join(F.broadcast(offsets), "_bucket")
                .withColumn("_place", permuted_column(F.col("_before") + F.col("_inside") - 1,
                                                      F.col("_total"), seed)))
    return with_outputs(numbered, {"shard": (F.col("_place") % n_shards).cast("int"),
                                   "slot": F.floor(F.col("_place") / n_shards).cast("long")}).drop(
        "_key", "_bucket", "_inside", "_before", "_total", "_place")
