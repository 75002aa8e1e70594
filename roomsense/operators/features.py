"""Occupancy features: CO2 level, room size and CO2 changes over row lags.

For k = 3, 6, 30 and 90 readings back (named 30s, 60s, 300s and 900s after
the nominal ten-second sampling period) a reading gets its absolute change
``v - v_k`` and relative change ``(v - v_k) / v_k`` (NULL for a zero base).
Lags count rows, not time; a row needs 90 earlier rows to be complete.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.room_readings import room_series
from roomsense.operators.series import (DEFAULT_BUCKET_SECONDS, DEFAULT_CHUNK_ROWS,
                                        nearest_asof, row_index, row_lags)
from roomsense.functions.json_values import member_value, numeric_value, with_parsed
from roomsense.schemas import FEATURE_NAMES, LAGS, WARMUP_ROWS

CHANGE_COLS = [f"co2_change_{n}" for _, n in LAGS]
REL_COLS = [f"co2_change_{n}_rel" for _, n in LAGS]


def add_changes(df: DataFrame, keys: list[str], time_col: str = "datetime",
                id_col: str = "measurement_id", value_col: str = "co2_value",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, index_col: str = "_n",
                indexed: bool = False) -> DataFrame:
    """Add the change and relative-change columns and the row position ``index_col``.

    With ``indexed`` the rows already carry ``index_col``.
    """
    d = df if indexed else row_index(df, keys, time_col, id_col, out=index_col,
                                     bucket_seconds=bucket_seconds)
    d = row_lags(d, keys, index_col, value_col, [k for k, _ in LAGS], chunk_rows=chunk_rows)
    v = F.col(value_col)
    for k, name in LAGS:
        base = F.col(f"_lag{k}")
        d = d.withColumn(f"co2_change_{name}", v - base)
        d = d.withColumn(f"co2_change_{name}_rel",
                         F.when(base != 0, F.try_divide(v - base, base)))
    return d.drop(*[f"_lag{k}" for k, _ in LAGS])


def co2_series(measurements: DataFrame, rooms: DataFrame, co2_type: str | None) -> DataFrame:
    """Numeric CO2 readings of each room's CO2 device in its interval."""
    return (room_series(measurements, rooms, co2_type=co2_type, with_camera=False)
            .select("room_id", "measurement_id", "datetime", F.col("value").alias("co2_value")))


def co2_changes(measurements: DataFrame, rooms: DataFrame, co2_type: str | None = "co2",
                **kw) -> DataFrame:
    """Every room CO2 reading with its changes; rows lacking history keep NULLs."""
    return add_changes(co2_series(measurements, rooms, co2_type), ["room_id"], **kw)


def _attach_room_size(df: DataFrame, rooms: DataFrame) -> DataFrame:
    sizes = rooms.select("room_id", "m3", "m2")
    return df.join(sizes, "room_id", "inner")


def _complete(df: DataFrame, index_col: str = "_n") -> DataFrame:
    # co2_value, m3 and m2 are non-NULL by construction; only the lag columns
    # need checking (testing the others again would push a copy of the payload
    # parser into the scan stage).
    cond = F.col(index_col) >= WARMUP_ROWS
    for c in CHANGE_COLS + REL_COLS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def scoring_features(measurements: DataFrame, rooms: DataFrame, **kw) -> DataFrame:
    """Complete feature rows of every room's CO2-device history, without labels.

    The CO2 device's readings are taken whatever their type, as the live
    dashboard reads them.  Rooms with 90 or fewer readings give no rows.
    """
    d = co2_changes(measurements, rooms, co2_type=None, **kw)
    d = _attach_room_size(d, rooms)
    return _complete(d).select("room_id", "measurement_id", "datetime", *FEATURE_NAMES)


def latest_features(features: DataFrame) -> DataFrame:
    """Each room's newest complete feature row, by (datetime, measurement_id)."""
    newest = F.max_by(F.struct(*features.columns), F.struct("datetime", "measurement_id"))
    return features.groupBy("room_id").agg(newest.alias("r")).select("r.*")


def labelled_co2(measurements: DataFrame, rooms: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, index_col: str | None = None) -> DataFrame:
    """Each room CO2 reading with the room's nearest camera count.

    Columns: room_id, measurement_id, datetime, co2_value,
    camera_measurement_id, camera_datetime, camera_value (camera columns NULL
    when the room has no camera readings).
    """
    s = room_series(measurements, rooms, co2_type="co2", with_camera=True)
    m = nearest_asof(s, ["room_id"], F.col("role") == "camera", "datetime", "measurement_id",
                     ["value"], out="_cam", bucket_seconds=bucket_seconds, index_col=index_col)
    extra = [index_col] if index_col else []
    return m.select("room_id", "measurement_id", "datetime", F.col("value").alias("co2_value"),
                    F.col("_cam.id").alias("camera_measurement_id"),
                    F.col("_cam.t").alias("camera_datetime"),
                    F.col("_cam.value").alias("camera_value"), *extra)


def training_set(measurements: DataFrame, rooms: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Labelled feature rows for all rooms: the eleven features and camera_value.

    The label is the nearest camera count of the same room; lags run over the
    room's own CO2 series.  Rooms without camera readings give nothing.
    """
    lab = labelled_co2(measurements, rooms, bucket_seconds=bucket_seconds, index_col="_n")
    d = add_changes(lab, ["room_id"], chunk_rows=chunk_rows, indexed=True)
    d = _attach_room_size(d, rooms)
    d = _complete(d).where(F.col("camera_value").isNotNull())
    return d.select("room_id", "measurement_id", "datetime", *FEATURE_NAMES, "camera_value")


def _lowest_room(active: pd.DataFrame) -> pd.DataFrame:
    """Disjoint segments of one time range, each with the lowest room id open in it.

    One sweep over the interval ends with a heap of open rooms: n log n steps for
    any overlap.
    """
    rooms = active.sort_values("start").reset_index(drop=True)
    starts, ends, ids = (rooms[c].tolist() for c in ("start", "end", "room_id"))
    found, opened, following = [], [], 0
    for at in sorted({*starts, *ends}):
        while following < len(starts) and starts[following] == at:
            heapq.heappush(opened, (ids[following], following))
            following += 1
        while opened and ends[opened[0][1]] <= at:
            heapq.heappop(opened)
        winner = opened[0][1] if opened else None
        if found and found[-1][2] is None:
            found[-1][2] = at
        if winner is not None:
            found.append([winner, at, None])
    segments = rooms.iloc[[f[0] for f in found]].copy()
    segments["start"], segments["end"] = [f[1] for f in found], [f[2] for f in found]
    return segments


def room_segments(rooms: DataFrame, first: Column, last: Column, range_seconds: int = 30 * 86_400) -> DataFrame:
    """``(room_id, room_name, m3, m2, start, end)``: who owns which time between ``first`` and ``last``.

    Segments do not overlap; where rooms do, the one with the lowest id wins.
    Times are microseconds, ``end`` excluded.  Ranges of time are swept
    independently of each other.
    """
    size = range_seconds * 1_000_000
    opened = rooms.select("room_id", "room_name", "m3", "m2",
                          F.greatest(F.unix_micros("start_measurements"), F.unix_micros(first)).alias("start"),
                          (F.least(F.unix_micros("end_measurements"), F.unix_micros(last)) + 1).alias("end")
                          ).where(F.col("start") < F.col("end"))
    parts = opened.withColumn("range", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))))
    parts = parts.withColumn("start", F.greatest("start", F.col("range") * size)).withColumn(
        "end", F.least("end", (F.col("range") + 1) * size))
    return parts.groupBy("range").applyInPandas(_lowest_room, parts.schema).drop("range")


def room_by_time(rows: DataFrame, rooms: DataFrame, times: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Attach to each row the lowest-id room whose interval holds its ``datetime``.

    Device ids are ignored.  Rooms are cut into disjoint segments first, so that
    each row looks at one segment only: the last to begin in its time bucket.  Rows
    in no interval are dropped.  ``times`` holds every ``datetime`` of ``rows``; it
    bounds intervals that end in the far future.
    """
    size = bucket_seconds * 1_000_000
    # A struct-valued scalar would be split in two scans; two scalars share one.
    first, last = (times.agg(pick("datetime")).scalar() for pick in (F.min, F.max))
    segments = room_segments(rooms, first, last)
    cut = segments.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))))
    cut = cut.select("bucket", F.greatest("start", F.col("bucket") * size).alias("at"),
                     F.struct("room_id", "room_name", "m3", "m2", "end").alias("room"))
    timed = rows.where("datetime is not null").select(
        F.struct(*rows.columns).alias("row"), F.unix_micros("datetime").alias("at")).withColumn("bucket", F.floor(F.col("at") / size))
    both = timed.unionByName(cut, allowMissingColumns=True)
    # At equal times the segment comes first.
    so_far = Window.partitionBy("bucket").orderBy("at", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("room", F.last("room", ignorenulls=True).over(so_far)).where(
        F.col("row").isNotNull() & (F.col("at") < F.col("room.end"))).select("row.*", "room.*").drop("end")


def training_set_literal(measurements: DataFrame, rooms: DataFrame,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Training rows built the way the first trainer built them.

    CO2 readings of any device take the nearest camera count of any camera
    (only ``{"value": n}`` payloads count as counts), then the lowest-id room
    whose interval holds their time, and lags run over all kept rows as one
    series ordered by (datetime, measurement_id).
    """
    m = measurements.where(F.col("datetime").isNotNull() & F.col("type").isin("co2", "camera"))
    s = with_parsed(m.select("measurement_id", "type", "datetime", "value_json"),
                    _v=F.when(F.col("type") == "co2", numeric_value("value_json")),
                    _vm=F.when(F.col("type") == "camera", member_value("value_json")))
    s = (s.withColumn("value", F.coalesce("_v", "_vm")).where(F.col("value").isNotNull())
         .drop("_v", "_vm"))
    lab = nearest_asof(s, [], F.col("type") == "camera", "datetime", "measurement_id", ["value"],
                       out="_cam", bucket_seconds=bucket_seconds)
    lab = (lab.where(F.col("_cam").isNotNull())
           .select("measurement_id", "datetime", F.col("value").alias("co2_value"),
                   F.col("_cam.value").alias("camera_value")))
    roomed = room_by_time(lab, rooms, m, bucket_seconds)
    d = add_changes(roomed, [], bucket_seconds=bucket_seconds, chunk_rows=chunk_rows)
    d = d.where(F.col("co2_change_900s").isNotNull())
    return d.select("room_id", "measurement_id", "datetime", *FEATURE_NAMES, "camera_value")
