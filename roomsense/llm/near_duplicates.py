"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of its word shingles'
hashes.  Two documents are linked when their fingerprints differ in at most
``max_distance`` bits; linked documents form groups.

Search by deletion variants: the 64 bits are cut into so few segments that two
linked fingerprints must differ by at most one bit in one of them.  Each
distinct fingerprint is indexed under every whole segment, and under every
segment with one bit left out.  An equality join on those keys finds all
candidates and the bit distance of whole fingerprints verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import connected_components, rows_of_texts, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; a text without words has 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1:])),
                         np.uint64, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(
            0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by one bit at most."""
    count = max_distance // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(u, v)`` of different fingerprints (column ``fp``) within the distance.

    A pair that differs in the left-out bit meets once for that bit: the side
    with the bit clear is joined to the side with the bit set.
    """
    slots = []
    for first, width in _segments(max_distance):
        segment = ((1 << width) - 1) << first
        slots.append((segment, 0))
        slots += [(segment & ~(1 << bit), 1 << bit) for bit in range(first, first + width)]
    # Every slot's kept bits and left-out bit; whole segments leave out none.
    variants = F.array(*[F.struct(F.lit(_signed(kept)).alias("kept"), F.lit(_signed(out)).alias("left_out"))
                         for kept, out in slots])

    def index(name: str, is_set: bool) -> DataFrame:
        bit = F.col("fp").bitwiseAND(F.col("left_out"))
        return (fingerprints.select("fp", F.inline(variants))
                .where(bit == (F.col("left_out") if is_set else F.lit(0)))
                .select(F.col("fp").alias(name), "kept", F.col("fp").bitwiseAND(F.col("kept")).alias("part"),
                        "left_out"))

    # Spark takes the variants for no larger than the fingerprints, and would send all of them through the driver.
    left, right = index("u", False), index("v", True).hint("merge")
    return (left.join(right, (left.kept == right.kept) & (left.part == right.part)
                      & (F.bit_count(left.u.bitwiseXOR(right.v)) <= max_distance)
                      & ((left.left_out != 0) | (left.u < right.v)))
            .select("u", "v"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included; ids that are null are passed over, and a group of null
    ids has a null ``component_id``.  Texts without words share the fingerprint
    0.  ``text_key`` (a hash of the text) tells rows of one id apart.

    Equal fingerprints are merged before the search, so copies cost nothing there.
    """
    rows = stored(docs.select(F.col(id_column).alias("doc_id"),
                              F.xxhash64(F.col(text_column)).alias("text_key"),
                              fingerprint_column(F.col(text_column), shingle_words).alias("fp")),
                  "fingerprints")
    classes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "classes")
    joined = connected_components(links(classes.select("fp"), max_distance))
    rooted = classes.join(joined, classes.fp == joined.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return rows.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", "text_key", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: that of the smallest id.

    Rows without an id stay only if no row of their group has one (the one with
    the smallest text hash); of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    # A group of null ids has no component id, so its fingerprint stands for it.
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))
                          ).agg(first).select("first.doc_id", "first.text_key")
    return rows_of_texts(docs, kept).dropDuplicates(["doc_id", "text"])
