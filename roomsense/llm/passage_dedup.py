"""Removing byte passages that occur more than once in a corpus.

A window of ``length`` bytes is repeated if it also starts anywhere else, in the
same text or another one.  Every byte inside a repeated window goes.

Windows are sorted by bucket-pointer refinement, as suffixes are when a suffix
array is built.  A bucket's identifier for twice as many bytes comes from the
identifiers at a place and at a later offset, so each refinement reuses the one
before.  To begin with, windows are put into buckets by the one of their q-grams
that has the smallest identifier, the same for equal windows.  Neighbouring
windows share that q-gram, so a run of them is one row.  Buckets with one run are
done, and so are runs that occur whole elsewhere.  Of the rest, one of all equal
runs is cut into shorter ones, whose buckets are refined with the bytes they have
in common, until runs are single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from roomsense.llm.common import join_texts, stored

LENGTH = 200
GRAM = 32
# Texts are read in blocks of so many windows, so memory doesn't grow with a text.
BLOCK = 1 << 18
BYTE_IDS = np.random.default_rng(42).integers(0, 2 ** 64, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BATCH_ROWS = 1 << 16
BATCH_RUNS = 1 << 12
# Every refinement cuts a run into up to so many parts, or one more.
CELLS = 4
PLACE = ["doc_id", "text_key", "first", "shape"]


def _refined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifiers of two neighbouring or overlapping stretches taken together."""
    ids = first * FACTOR
    ids += later
    ids ^= ids >> np.uint64(31)
    return ids


def bucket_ids(data: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each of the rising ``sizes``, the identifiers of all stretches of so many bytes."""
    ids, width, found = BYTE_IDS[data], 1, []
    for size in sizes:
        while 2 * width <= size:
            ids = _refined(ids[:-width], ids[width:])
            width *= 2
        rest = size - width
        found.append(_refined(ids[:-rest], ids[rest:]) if rest else ids)
    return found


def _runs(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one chosen q-gram: first window, shape, bucket, identifier of the run.

    The shape holds how many windows follow the first, and where the q-gram is.
    """
    grams, windows = bucket_ids(data, [gram, length])
    span = length - gram + 1
    places = np.uint64((1 << 20) - 1)
    # The smallest identifier of each window, the first of equal ones; its place sits in the low bits.
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    at = (least & places).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    at = at[first]
    shape = (last - first) * length + at - first
    return first, shape, grams[at], _refined(_refined(windows[first], windows[last]), shape.astype(np.uint64))


def _blocks(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, data[at:at + BLOCK + length - 1]


def window_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """All windows of ``length`` bytes, as runs: the columns of :data:`PLACE`, ``bucket`` and ``run``."""
    schema = StructType([docs.schema["doc_id"], *[StructField(c, LongType()) for c in [*PLACE[1:], "bucket", "run"]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)

        def rows_of(batch: pa.RecordBatch, rows: list[int], parts: list[tuple]) -> pa.RecordBatch:
            row = pa.array(np.repeat(rows, [len(p[0]) for p in parts]))
            columns = [batch.column(c).take(row) for c in ("doc_id", "text_key")]
            columns += [pa.array(np.concatenate(values).view(np.int64)) for values in zip(*parts)]
            return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

        for batch in batches:
            rows, parts, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                for at, data in _blocks(text.as_py(), length):
                    first, *rest = _runs(data, length, gram)
                    rows.append(row)
                    parts.append((first + at, *rest))
                    size += len(first)
                    if size >= BATCH_ROWS:
                        yield rows_of(batch, rows, parts)
                        rows, parts, size = [], [], 0
            if parts:
                yield rows_of(batch, rows, parts)
    return docs.mapInArrow(run, schema)


def _spans_of_open_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` (columns of :data:`PLACE`) with the bytes of their text that they cover."""
    lists = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "shape")).alias("open"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, key, text, runs_of_text in zip(*[batch[c] for c in ("doc_id", "text_key", "text", "open")]):
                data = text.encode("utf-8", "replace")
                found += [(doc_id, key, r["first"], r["shape"], data[r["first"]:r["first"] + r["shape"] // length + length])
                          for r in runs_of_text]
            yield pd.DataFrame(found, columns=[*PLACE, "span"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return join_texts(docs, lists, "inner").mapInPandas(
        cut, f"doc_id {kind}, text_key long, first long, shape long, span binary")


def _split(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Runs cut into cells of ``width`` windows, with new ``bucket`` and ``run`` identifiers.

    Cells are counted from the run's q-gram, so equal windows share their cell.
    A cell's bucket is what all its windows have in common: the fewer windows,
    the more bytes.
    """
    schema = StructType([*runs.schema.fields, StructField("bucket", LongType()), StructField("run", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        parts = (batch.slice(at, BATCH_RUNS) for batch in batches for at in range(0, batch.num_rows, BATCH_RUNS))
        for batch in parts:
            first, shape = (batch.column(c).to_numpy() for c in ("first", "shape"))
            last, at = first + shape // length, first + shape % length
            text = b"".join(batch.column("span").to_pylist())
            sizes = last - first + length
            offset = np.cumsum(sizes) - sizes - first
            common, windows = bucket_ids(np.frombuffer(text, np.uint8), [length - width + 1, length])
            lowest = (at - last) // width
            n_cells = (at - first) // width - lowest + 1
            row = np.repeat(np.arange(len(first)), n_cells)
            cell = lowest[row] + np.arange(len(row)) - np.repeat(np.cumsum(n_cells) - n_cells, n_cells)
            at, offset = at[row], offset[row]
            low = np.maximum(first[row], at - cell * width - width + 1)
            high = np.minimum(last[row], at - cell * width)
            shape = (high - low) * length + at - low
            bucket = _refined(common[at - cell * width + offset], cell.astype(np.uint64))
            whole = _refined(_refined(windows[low + offset], windows[high + offset]), shape.astype(np.uint64))
            spans = [text[a:b] for a, b in zip((low + offset).tolist(), (high + offset + length).tolist())]
            keys = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
            columns = [*keys, pa.array(low), pa.array(shape), pa.array(spans, pa.binary()),
                       pa.array(bucket.view(np.int64)), pa.array(whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)
    return runs.mapInArrow(run, schema)


def _judged(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repeated, open)`` runs: those that occur whole elsewhere, and those of which a part may.

    A run alone in its bucket is neither.  Of equal runs that stand for others in
    their bucket, one stays open.
    """
    buckets = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
    shared = stored(runs.join(buckets.where("n > 1").select("bucket", (F.col("low") < F.col("high")).alias("differ")), "bucket"),
                    "shared-runs")
    place = F.struct(*PLACE)
    differ = shared.where("differ")
    equal = differ.groupBy("bucket", "run").agg((F.count(F.lit(1)) > 1).alias("again"), F.min(place).alias("one"))
    differ = stored(differ.join(equal, ["bucket", "run"]).select(
        *[c for c in runs.columns if c not in ("bucket", "run")], "again", F.col("one").eqNullSafe(place).alias("open")),
        "differing-runs")
    return (shared.where("not differ").select(*PLACE).union(differ.where("again").select(*PLACE)),
            differ.where("open").drop("again", "open"))


def repeated_windows(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, text_key, first, last)``: stretches of windows that all start elsewhere too.

    ``docs`` holds ``doc_id``, ``text_key`` (a hash of the text) and ``text``.
    """
    repeated, unsettled = _judged(window_runs(docs, length, gram))
    unsettled = stored(_spans_of_open_runs(docs, unsettled, length), "open-runs")
    width = length - gram + 1
    while width > 1:
        width = -(-width // CELLS)
        again, unsettled = _judged(_split(unsettled, length, width))
        repeated = repeated.union(again)
    return repeated.select("doc_id", "text_key", "first", (F.col("first") + F.floor(F.col("shape") / length)).alias("last"))


def _without(texts: Iterator[tuple[pd.Series, pd.Series]], length: int) -> Iterator[pd.DataFrame]:
    for batch in texts:
        found = []
        for text, stretches in zip(*batch):
            data = (text or "").encode("utf-8", "replace")
            kept, end, removed, spans = [], 0, 0, 0
            last_end = -1
            for first, last in sorted((s["first"], s["last"]) for s in (stretches if stretches is not None else [])):
                if first > last_end:
                    kept.append(data[end:first])
                    spans += 1
                    end = first
                stop = last + length
                if stop > end:
                    removed += stop - end
                    end = last_end = stop
            found.append((b"".join([*kept, data[end:]]), len(data), removed, spans))
        yield pd.DataFrame(found, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` of every row of ``docs``.

    ``kept`` holds the UTF-8 bytes outside every window of ``length`` bytes that
    also starts elsewhere, ``n_spans`` counts the stretches removed.  Repeated
    rows are repeats of each other.  A null text is empty, and texts shorter than
    a window stay whole.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    stretches = repeated_windows(texts, length, gram).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("stretches"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        yield from _without(columns, length)
    return join_texts(texts, stretches).select("doc_id", cut("text", "stretches").alias("cut")).select("doc_id", "cut.*")
