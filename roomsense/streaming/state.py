"""Stateful streaming jobs: latest values, device presence and live occupancy.

Aggregations run in Structured Streaming with their state in the checkpoint
folder, so a restarted query resumes with what it had.  Each micro-batch stores
only the topics, devices or rooms that it changed; readers take the newest row
of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from roomsense.functions.json_values import numeric_value, with_parsed
from roomsense.operators.room_readings import room_devices
from roomsense.schemas import LAGS, MEASUREMENTS

LATENESS_SECONDS = 600
HISTORY_ROWS = max(k for k, _ in LAGS)


# Batches whose changes are stored apart before they are merged into one folder.
MERGE_EVERY = 20


def newest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Of the stored ``changes``, the newest row of every key."""
    others = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row")).select(*keys, "_row.*")


def changes_writer(out_path: str, keys: list[str], merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function that stores the rows that each micro-batch changed.

    They go to ``<out_path>/batch=<id>``, so output grows with the changes and a
    replayed batch replaces its own folder; :func:`newest_rows` merges them on
    reading.  Now and then a batch takes in all earlier ones.  The folders that this
    writer made and that are no longer needed are removed once a later batch begins,
    when the merged one is sure to stay.
    """
    made: list[str] = []
    replaced: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for path in replaced:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        replaced.clear()
        own = f"{out_path.rstrip('/')}/batch={batch_id}"
        if len(made) >= merge_every:
            stored = spark.read.schema(batch.schema).option("basePath", out_path).parquet(*made)
            batch = newest_rows(stored.unionByName(batch.withColumn("batch", F.lit(batch_id))), keys)
            replaced.extend(made)
            made.clear()
        batch.write.mode("overwrite").parquet(own)
        made.append(own)
    return write


DISPLAY_TOPIC = "sensor/co2"


def latest_value_per_topic(messages: DataFrame) -> DataFrame:
    """Last payload per topic by (received_at, message_id); works on streams and tables.

    ``label`` is the text of the display, which listens to one topic only.
    """
    newest = F.max_by(F.struct("payload", "received_at", "message_id"),
                      F.struct("received_at", "message_id"))
    return (messages.groupBy("topic").agg(newest.alias("r"))
            .select("topic", "r.payload", "r.received_at", "r.message_id",
                    F.when(F.col("topic") == DISPLAY_TOPIC,
                           F.concat(F.lit("CO2: "), F.col("r.payload"), F.lit(" ppm"))).alias("label")))


def device_presence(measurements: DataFrame) -> DataFrame:
    """Last time heard and reading count per (type, device)."""
    return (measurements.where(F.col("datetime").isNotNull())
            .groupBy("type", "device_id")
            .agg(F.max("datetime").alias("last_seen"), F.count(F.lit(1)).alias("n_readings")))


def with_liveness(presence: DataFrame, as_of=None, horizon: str = "5 minutes") -> DataFrame:
    now = presence.select(F.max("last_seen")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    return presence.withColumn("live", F.col("last_seen") >= now - F.expr(f"INTERVAL {horizon}"))


def room_co2_stream_rows(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Numeric readings of each room's CO2 device in its interval (type not checked)."""
    devs = room_devices(rooms, roles=("co2",))
    m = with_parsed(measurements.where(F.col("datetime").isNotNull())
                    .select("measurement_id", "device_id", "datetime", "value_json"),
                    _v=numeric_value("value_json"))
    cond = ((m["device_id"] == devs["device_id"]) & (m["datetime"] >= devs["start_measurements"])
            & (m["datetime"] <= devs["end_measurements"]))
    return (m.join(devs, cond).where(F.col("_v").isNotNull())
            .select(devs["room_id"], "measurement_id", m["datetime"], F.col("_v").alias("co2_value")))


def latest_room_reading(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("measurement_id", "datetime", "co2_value"),
                      F.struct("datetime", "measurement_id"))
    return rows.groupBy("room_id").agg(newest.alias("r")).select(
        "room_id", "r.measurement_id", "r.datetime", "r.co2_value")


# Live occupancy -----------------------------------------------------------

OCC_INPUT = "room_id long, measurement_id long, datetime timestamp, co2_value double, is_end boolean"
OCC_OUTPUT = ("kind string, room_id long, measurement_id long, datetime timestamp, co2_value double, "
              "n long, lag3 double, lag6 double, lag30 double, lag90 double, newest timestamp")
OCC_COLUMNS = [column.split()[0] for column in OCC_OUTPUT.split(", ")]
OCC_STATE = ("high long, n_final long, tail array<double>, "
             "buf_id array<long>, buf_t array<long>, buf_v array<double>")


READING = (np.int64, np.int64, np.float64)  # a reading's id, time in microseconds and value
PORTION = 10_000  # rows that leave the state function at a time


def _occupancy_rows(kind: str, room: int, ids: np.ndarray, times: np.ndarray, values: np.ndarray, **others: np.ndarray):
    """Result rows of one ``kind``, some at a time; columns that are not given are null."""
    for at in range(0, len(ids), PORTION):
        part = slice(at, at + PORTION)
        given = {"measurement_id": ids[part], "datetime": times[part], "co2_value": values[part],
                 **{name: column[part] for name, column in others.items()}}
        rows = pd.DataFrame({"kind": kind, "room_id": room, **{c: given.get(c) for c in OCC_COLUMNS[2:]}},
                            columns=OCC_COLUMNS)
        for c in ("datetime", "newest"):
            rows[c] = pd.to_datetime(rows[c], unit="us", utc=True)
        yield rows


def _occupancy_step(lateness_us: int):
    """State function: per room, order readings and release them once final.

    A reading is late (and dropped) when its time is more than the lateness
    bound before the newest time of the room's earlier readings.  A pending
    reading is final once its time is at or before ``newest - lateness``:
    anything earlier arriving afterwards would be late.  The state keeps the
    newest time, the count and last 90 values of released readings, and the
    pending ones.  An end-of-input row releases everything.
    """
    def step(key, batches, state):
        room = int(key[0])
        high, n_final, tail, *waiting = state.get if state.exists else (None, 0, [], [], [], [])

        # Readings are kept as plain numbers, as one call may bring a room's whole history.
        end, parts = False, [tuple(np.zeros(0, kind) for kind in READING)]
        for batch in batches:
            is_end = batch["is_end"].fillna(False).to_numpy(bool)
            end, data = end or bool(is_end.any()), batch[~is_end]
            times = data["datetime"].astype("datetime64[us]").astype("int64")
            parts.append(tuple(np.asarray(c, kind) for c, kind in zip((data["measurement_id"], times, data["co2_value"]), READING)))
        ids, times, values = (np.concatenate(part) for part in zip(*parts))
        arrived = np.argsort(ids, kind="stable")
        ids, times, values = ids[arrived], times[arrived], values[arrived]

        if len(ids):
            # The newest time before each reading, and after the last; late readings never raise it.
            newest = np.maximum.accumulate(np.append(times[0] if high is None else high, times))
            late, high = times < newest[:-1] - lateness_us, int(newest[-1])
            yield from _occupancy_rows("late", room, ids[late], times[late], values[late], newest=newest[:-1][late])
            ids, times, values = ids[~late], times[~late], values[~late]
        ids, times, values = (np.append(np.array(old, kind), new) for old, new, kind in zip(waiting, (ids, times, values), READING))
        order = np.lexsort((ids, times))
        ids, times, values = ids[order], times[order], values[order]
        # The final readings lead the ordered ones.
        n = len(ids) if end else int(np.searchsorted(times, (high or 0) - lateness_us, side="right"))
        # Before a room's first readings there is nothing to look back on.
        series = np.concatenate([np.full(HISTORY_ROWS - len(tail), np.nan), tail, values[:n]])
        lags = {f"lag{k}": series[HISTORY_ROWS - k:len(series) - k] for k, _ in LAGS}
        yield from _occupancy_rows("row", room, ids[:n], times[:n], values[:n], n=n_final + np.arange(n), **lags)
        n_final += n
        tail = series[-min(HISTORY_ROWS, n_final):].tolist() if n_final else []
        state.update((high, n_final, tail, ids[n:].tolist(), times[n:].tolist(), values[n:].tolist()))
    return step


def occupancy_state(rows: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Apply the per-room ordering state to a stream of (room, reading, end) rows."""
    return rows.groupBy("room_id").applyInPandasWithState(
        _occupancy_step(lateness_seconds * 1_000_000), OCC_OUTPUT, OCC_STATE, "append",
        GroupStateTimeout.NoTimeout)


def measurement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    r = spark.readStream.schema(MEASUREMENTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source)


def lag_rows_to_features(rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """Released rows with lags to the eleven features; incomplete rows are dropped."""
    v = F.col("co2_value")
    d = rows
    for k, name in LAGS:
        base = F.col(f"lag{k}")
        d = d.withColumn(f"co2_change_{name}", v - base)
        d = d.withColumn(f"co2_change_{name}_rel", F.when(base != 0, F.try_divide(v - base, base)))
    cond = F.col("n") >= HISTORY_ROWS
    for _, name in LAGS:
        cond = cond & F.col(f"co2_change_{name}").isNotNull() & F.col(f"co2_change_{name}_rel").isNotNull()
    sizes = rooms.select("room_id", "m3", "m2")
    return d.where(cond).join(sizes, "room_id")


def end_rows(spark: SparkSession, rooms: DataFrame) -> DataFrame:
    return rooms.select(F.col("room_id").cast("long"), F.lit(None).cast("long").alias("measurement_id"),
                        F.lit(None).cast("timestamp").alias("datetime"),
                        F.lit(None).cast("double").alias("co2_value"), F.lit(True).alias("is_end"))


