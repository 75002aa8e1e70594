"""Removing lines that repeat across documents.

Lines are compared by key: white space stripped at both ends and A-Z in lower
case.  A key of at least ``min_chars`` code points that several documents hold
loses all its lines except those of the smallest document id.

The repeated keys are indexed by a sharded minimal perfect hash over their
128-bit hashes, which points into compact arrays: a fingerprint that tells
whether a line is indexed at all, the number of documents that hold it and the
smallest of their ids.  The arrays lie in the shared checkpoint folder.
Documents probe them, a shard at a time, and are never shuffled.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import shared_filesystem, shared_folder, stored, with_outputs
from roomsense.llm.perfect_hash import PerfectHash

MIN_CHARS = 10
# Keys that share one hash function, and shards that a task keeps in memory (some 30 bytes a key).
SHARD_KEYS = 250_000
OPEN_SHARDS = 24
NO_ID = -2 ** 63


def line_hash(line: bytes, min_chars: int) -> int | None:
    """The 128-bit hash of a line's key; None for keys that are too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_intdigest(key)


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), np.uint64).reshape(-1, 2)
    return both[:, 1].copy(), both[:, 0].copy()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(high, low, n_docs, first_id)`` of every line key held by several documents."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, hashes = [], []
                part = batch.iloc[at:at + 1000]
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    own = {line_hash(x, min_chars) for x in (text or "").encode("utf-8", "replace").split(b"\n")}
                    own.discard(None)
                    hashes.extend(own)
                    ids.extend([doc_id] * len(own))
                high, low = _halves(hashes)
                yield pd.DataFrame({"high": high.view(np.int64), "low": low.view(np.int64),
                                    "doc_id": np.array(ids, np.int64)})

    slim = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    found = slim.mapInPandas(keys, "high long, low long, doc_id long")
    return found.groupBy("high", "low").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min(F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("first_id")).where("n_docs > 1")


def write_line_index(lines: DataFrame, n_shards: int, path: str) -> None:
    """Index ``lines`` (as from :func:`repeated_lines`) as ``n_shards`` array files under ``path``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        high, low = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low"))
        table = PerfectHash.build(high, low)
        order = np.argsort(table.index(high, low))
        first = rows["first_id"].fillna(NO_ID).to_numpy(np.int64)
        return pd.DataFrame({
            "shard": [rows["shard"].iloc[0]],
            "levels": [[x.tobytes() for x in table.levels]],
            "fingerprints": [high[order].tobytes()],
            "n_docs": [rows["n_docs"].to_numpy(np.int64)[order].tobytes()],
            "first_ids": [first[order].tobytes()]})

    (lines.withColumn("first_id", F.coalesce("first_id", F.lit(NO_ID)))
     .withColumn("shard", F.pmod("high", F.lit(n_shards)).cast("int")).groupBy("shard")
     .applyInPandas(build, "shard int, levels array<binary>, fingerprints binary, n_docs binary, first_ids binary")
     .write.partitionBy("shard").parquet(path))


class LineIndex:
    """Reads the shards of a written index when they are first probed."""

    def __init__(self, path: str, n_shards: int):
        self.path, self.n_shards, self.open = path, n_shards, OrderedDict()

    def _shard(self, k: int):
        if k in self.open:
            self.open.move_to_end(k)
            return self.open[k]
        import pyarrow.parquet as pq
        from pyarrow import fs

        files, root = shared_filesystem(f"{self.path}/shard={k}")
        found = [x.path for x in files.get_file_info(fs.FileSelector(root, allow_not_found=True))
                 if x.path.endswith(".parquet")]
        shard = None
        if found:
            with files.open_input_file(found[0]) as f:
                row = pq.ParquetFile(f).read().to_pylist()[0]
            shard = (PerfectHash([np.frombuffer(x, np.uint64) for x in row["levels"]]),
                     np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["first_ids"], np.int64))
        self.open[k] = shard
        if len(self.open) > OPEN_SHARDS:
            self.open.popitem(last=False)
        return shard

    def first_ids(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The smallest document id that holds each line; NO_ID where nothing is to be dropped."""
        out = np.full(len(high), NO_ID, np.int64)
        shards = high.view(np.int64) % self.n_shards
        for k in np.unique(shards):
            if (shard := self._shard(int(k))) is None:
                continue
            own = np.flatnonzero(shards == k)
            table, fingerprints, first = shard
            at = table.index(high[own], low[own])
            known = (at >= 0) & (fingerprints[at] == high[own])
            out[own[known]] = first[at[known]]
        return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping; a null or empty text is one
    empty line.  Rows without an id count as documents: they lose lines that a
    document with an id holds, and keep lines that only such rows hold.
    Repeated rows of one id keep their lines alike.
    """
    spark = docs.sparkSession
    lines = stored(repeated_lines(docs, min_chars), "repeated-lines")
    n_shards = lines.count() // SHARD_KEYS + 1
    path = shared_folder(spark, "line-index")
    write_line_index(lines, n_shards, path)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = LineIndex(path, n_shards)
        for ids, texts in batches:
            split = [(t or "").encode("utf-8", "replace").split(b"\n") for t in texts]
            where, hashes = [], []
            for row, parts in enumerate(split):
                for k, line in enumerate(parts):
                    if (h := line_hash(line, min_chars)) is not None:
                        where.append((row, k))
                        hashes.append(h)
            own = ids.to_numpy(np.int64)
            dropped: dict[int, set[int]] = {}
            if hashes:
                first = index.first_ids(*_halves(hashes))
                rows = np.array([r for r, _ in where])
                for at in np.flatnonzero((first != NO_ID) & (first != own[rows])):
                    dropped.setdefault(where[at][0], set()).add(where[at][1])
            none: set[int] = set()
            yield pd.DataFrame({
                "text": [b"\n".join(x for k, x in enumerate(parts) if k not in gone).decode("utf-8", "replace")
                         if (gone := dropped.get(row, none)) else b"\n".join(parts).decode("utf-8", "replace")
                         for row, parts in enumerate(split)],
                "n_lines": np.array([len(parts) for parts in split], np.int64),
                "n_dropped": np.array([len(dropped.get(row, none)) for row in range(len(split))], np.int64)})

    done = docs.withColumn("_kept", kept(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text")))
    return with_outputs(done, {name: F.col(f"_kept.{name}") for name in ("text", "n_lines", "n_dropped")}
                        ).drop("_kept")
