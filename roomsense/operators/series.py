"""Ordered-series operators that stay distributed when one series is huge.

A plain ``Window.partitionBy(room)`` puts a whole room's history into one
task; a busy room (or a series with no key at all) would then be processed
by a single core.  These operators split every series into time buckets,
work inside ``(key, bucket)`` partitions and carry the little they need
across bucket edges through small per-bucket summaries:

* :func:`row_index` numbers the rows of each series 0, 1, 2, ... in order,
  from per-bucket counts and their running sums;
* :func:`row_lags` reads the value k rows back, partitioning by fixed-size
  chunks of the row number with a halo of the previous chunk's last rows;
* :func:`nearest_asof` gives each left row the right row nearest in time,
  carrying the last and first right rows of earlier and later buckets.

All three are compositions of built-in window, aggregate and join operators.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.common import time_bucket

DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_CHUNK_ROWS = 100_000


def _w(keys):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def row_index(df: DataFrame, keys: list[str], time_col: str, id_col: str,
              out: str = "_n", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its series.

    Series are the ``keys`` groups ordered by ``(time_col, id_col)``; rows
    with a NULL time must be removed beforehand.
    """
    b = "_b"
    d = df.withColumn(b, time_bucket(time_col, bucket_seconds))
    counts = d.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        *keys, b,
        F.coalesce(F.sum("_c").over(_w(keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    rn = F.row_number().over(Window.partitionBy(*keys, b).orderBy(time_col, id_col)) - 1
    return (d.withColumn("_rn", rn)
            .join(offsets, [*keys, b], "inner")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off", b))


def row_lags(df: DataFrame, keys: list[str], index_col: str, value_col: str,
             lags: list[int], prefix: str = "_lag",
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``{prefix}{k}``: ``value_col`` of the row k positions earlier.

    ``index_col`` must number each series densely from 0 (see
    :func:`row_index`).  Rows are partitioned by ``(keys, index // chunk_rows)``;
    the last ``max(lags)`` rows of a chunk are also sent to the next chunk as a
    halo, so every lag is found locally and no task holds more than
    ``chunk_rows + max(lags)`` rows of a series.
    """
    h = max(lags)
    if chunk_rows <= h:
        raise ValueError("chunk_rows must exceed the largest lag")
    n = F.col(index_col)
    chunk = F.floor(n / F.lit(chunk_rows)).cast("long")
    in_halo = (n % F.lit(chunk_rows)) >= F.lit(chunk_rows - h)
    shifts = F.when(in_halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    d = df.withColumn("_shift", F.explode(shifts)).withColumn("_chunk", chunk + F.col("_shift"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(index_col)
    for k in lags:
        d = d.withColumn(f"{prefix}{k}", F.lag(value_col, k).over(w))
    return d.where(F.col("_shift") == 0).drop("_shift", "_chunk")


def nearest_asof(rows: DataFrame, keys: list[str], is_right: Column | str, time_col: str,
                 id_col: str, payload: list[str], out: str = "_match",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 index_col: str | None = None) -> DataFrame:
    """Nearest-in-time as-of match of left rows to right rows of the same key.

    ``rows`` holds both sides; ``is_right`` marks the right side.  For each
    left row the backward candidate is the last right row at or before its
    time (largest id among equal times) and the forward candidate the first
    at or after it (smallest id).  The closer one wins and a tie goes to the
    backward (earlier) one.  Returns the left rows with ``out``: a struct of
    the matched right row's ``t``, ``id`` and ``payload`` columns, NULL when
    the key has no right rows.

    When ``index_col`` is given, the left rows are also numbered 0, 1, ... in
    (time, id) order per key, sharing the same partitioning and summary, so
    lags can follow without another pass over the input.  Ids are integers.
    """
    r = F.col(is_right) if isinstance(is_right, str) else is_right
    b = "_b"
    right_struct = F.when(r, F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"),
                                      *[F.col(p) for p in payload]))
    d = (rows.withColumn("_r", r).withColumn(b, time_bucket(time_col, bucket_seconds))
         .withColumn("_rs", right_struct))
    part = Window.partitionBy(*keys, b)
    w_back = (part.orderBy(F.col(time_col), F.col("_r").desc(), F.col(id_col))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_fwd = (part.orderBy(F.col(time_col).desc(), F.col("_r").desc(), F.col(id_col).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if index_col:
        # Counted in the order of the backward search, so that rows are not sorted once more.
        d = d.withColumn("_rn", F.count(F.when(~F.col("_r"), 1)).over(w_back) - 1)
    d = (d.withColumn("_back", F.last("_rs", ignorenulls=True).over(w_back))
         .withColumn("_fwd", F.last("_rs", ignorenulls=True).over(w_fwd)))

    # One number per right row that orders them by time, then id.  Numbers can be
    # aggregated in a hash table; for structs every task would first sort its input.
    order = F.when(r, F.unix_micros(time_col).cast("decimal(19,0)") * F.lit(Decimal(1 << 64)) + F.col(id_col))

    def outermost(by: Callable) -> Column:
        return F.when(F.count("_o") > 0, F.struct(by(time_col, "_o").alias("t"), by(id_col, "_o").alias("id"),
                                                  *[by(p, "_o").alias(p) for p in payload]))

    # Per (key, bucket): the last and first right rows and the number of left
    # rows; a window over this small summary carries them across buckets.
    summary = (rows.withColumn("_r", r).withColumn(b, time_bucket(time_col, bucket_seconds)).withColumn("_o", order)
               .groupBy(*keys, b)
               .agg(outermost(F.max_by).alias("_last_r"), outermost(F.min_by).alias("_first_r"),
                    F.sum(F.when(F.col("_r"), F.lit(0)).otherwise(F.lit(1))).alias("_cl")))
    ws = _w(keys)
    before = ws.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [
        F.last("_last_r", ignorenulls=True).over(before).alias("_prev_r"),
        F.last("_first_r", ignorenulls=True).over(
            ws.orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_next_r")]
    if index_col:
        carry_cols.append(F.coalesce(F.sum("_cl").over(before), F.lit(0)).alias("_off"))
    carry = summary.select(*keys, b, *carry_cols)

    left = d.where(~F.col("_r")).join(carry, [*keys, b], "inner")
    back = F.coalesce(F.col("_back"), F.col("_prev_r"))
    fwd = F.coalesce(F.col("_fwd"), F.col("_next_r"))
    t = F.unix_micros(F.col(time_col))
    take_back = fwd.isNull() | (back.isNotNull() & ((t - F.unix_micros(back["t"]))
                                                    <= (F.unix_micros(fwd["t"]) - t)))
    left = left.withColumn(out, F.when(take_back, back).otherwise(fwd))
    if index_col:
        left = left.withColumn(index_col, (F.col("_off") + F.col("_rn")).cast("long"))
    return left.drop("_r", b, "_rs", "_back", "_fwd", "_prev_r", "_next_r", "_rn", "_off")
