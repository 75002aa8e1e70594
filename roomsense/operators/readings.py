"""Browsing and monitoring queries over the measurement store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.json_values import numeric_value, with_parsed
from roomsense.functions.labels import co2_label, device_label
from roomsense.operators.common import seconds_between, time_bucket
from roomsense.operators.room_readings import (readings_in_rooms, room_all_readings,
                                               room_devices, room_series)
from roomsense.operators.series import DEFAULT_BUCKET_SECONDS

LIVENESS_HORIZON = "5 minutes"


def newest_datetime(measurements: DataFrame) -> Column:
    """Scalar subquery: the largest non-NULL datetime (the default 'now')."""
    return measurements.select(F.max("datetime")).scalar()


def room_device_list(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Distinct (device, type) pairs in each room's readings, in first-seen order."""
    r = room_all_readings(measurements, rooms)
    g = (r.groupBy("room_id", "device_id", "type")
         .agg(F.min("measurement_id").alias("first_seen_id")))
    w = Window.partitionBy("room_id").orderBy("first_seen_id", "device_id", "type")
    return g.select("room_id", "device_id", "type",
                    device_label("device_id", "type").alias("label"), "first_seen_id",
                    F.row_number().over(w).cast("int").alias("position"))


def device_series(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Numeric series of both devices of every room within the room's interval."""
    r = room_all_readings(measurements, rooms)
    v = numeric_value("value_json", member=(F.col("type") == "camera"))
    return (with_parsed(r, value=v)
            .select("room_id", "device_id", "type", "datetime", "measurement_id", "value")
            .where(F.col("value").isNotNull()))


def room_co2_values(measurements: DataFrame, rooms: DataFrame, co2_type: str | None = None) -> DataFrame:
    """Numeric readings of each room's CO2 device in its interval."""
    return (room_series(measurements, rooms, co2_type=co2_type, with_camera=False)
            .select("room_id", "measurement_id", "datetime", F.col("value").alias("co2_value")))


def latest_reading(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each room's newest numeric CO2-device reading (type not checked), with its label."""
    s = room_co2_values(measurements, rooms, co2_type=None)
    newest = F.max_by(F.struct("measurement_id", "datetime", "co2_value"),
                      F.struct("datetime", "measurement_id"))
    return (s.groupBy("room_id").agg(newest.alias("r"))
            .select("room_id", "r.measurement_id", "r.datetime", "r.co2_value",
                    co2_label(F.col("r.co2_value")).alias("label")))


def reading_gaps(measurements: DataFrame, threshold_seconds: float = 60.0,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Silences longer than ``threshold_seconds`` between consecutive readings of a device.

    Consecutive pairs inside a time bucket come from a window partitioned by
    (device, type, bucket); the pair that straddles a bucket edge is formed
    from a small per-bucket summary (first and last reading), so a chatty
    device is never processed by a single task.
    """
    keys = ["device_id", "type"]
    m = (measurements.where(F.col("datetime").isNotNull())
         .select(*keys, "datetime", "measurement_id")
         .withColumn("_b", time_bucket("datetime", bucket_seconds)))
    w = Window.partitionBy(*keys, "_b").orderBy("datetime", "measurement_id")
    inner = (m.withColumn("_prev", F.lag("datetime").over(w))
             .where(F.col("_prev").isNotNull())
             .select(*keys, F.col("_prev").alias("gap_start"), F.col("datetime").alias("gap_end"),
                     F.col("measurement_id").alias("after_id")))
    summ = m.groupBy(*keys, "_b").agg(
        F.min_by(F.struct("datetime", "measurement_id"), F.struct("datetime", "measurement_id")).alias("_first"),
        F.max("datetime").alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    edges = (summ.withColumn("_prev_last", F.lag("_last").over(ws))
             .where(F.col("_prev_last").isNotNull())
             .select(*keys, F.col("_prev_last").alias("gap_start"),
                     F.col("_first.datetime").alias("gap_end"),
                     F.col("_first.measurement_id").alias("after_id")))
    pairs = inner.unionByName(edges)
    secs = seconds_between("gap_end", "gap_start")
    return (pairs.withColumn("gap_seconds", secs)
            .where(F.col("gap_seconds") > F.lit(float(threshold_seconds)))
            .select(*keys, "gap_start", "gap_end", "gap_seconds", "after_id"))


def redelivered_measurements(measurements: DataFrame) -> DataFrame:
    """Readings stored more than once: same device, type, time and payload, different ids."""
    keys = ["device_id", "type", "datetime", "value_json"]
    return (measurements.where(F.col("datetime").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("measurement_id")).alias("ids"),
                 F.min("measurement_id").alias("first_id"))
            .where(F.col("copies") >= 2))


def unassigned_devices(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per device, readings that no room claims (device and interval)."""
    m = measurements.where(F.col("datetime").isNotNull()).select(
        "measurement_id", "device_id", "type", "datetime")
    # Anti join against the (small, broadcast) device list: no shuffle of
    # the measurements.
    devs = room_devices(rooms)
    cond = ((m["device_id"] == devs["device_id"])
            & (m["datetime"] >= devs["start_measurements"])
            & (m["datetime"] <= devs["end_measurements"]))
    free = m.join(devs, cond, "left_anti")
    return (free.groupBy("type", "device_id")
            .agg(F.count(F.lit(1)).alias("n_unclaimed"),
                 F.min("datetime").alias("first_unclaimed"),
                 F.max("datetime").alias("last_unclaimed")))


def room_coverage(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Usable CO2 readings and camera labels per room."""
    s = room_series(measurements, rooms, co2_type="co2", with_camera=True)
    agg = s.groupBy("room_id").agg(
        F.count_if(F.col("role") == "co2").alias("n_co2"),
        F.count_if(F.col("role") == "camera").alias("n_camera"),
        F.min(F.when(F.col("role") == "co2", F.col("datetime"))).alias("first_co2"),
        F.max(F.when(F.col("role") == "co2", F.col("datetime"))).alias("last_co2"))
    out = rooms.select("room_id").join(agg, "room_id", "left")
    return out.select("room_id",
                      F.coalesce("n_co2", F.lit(0)).cast("long").alias("n_co2"),
                      F.coalesce("n_camera", F.lit(0)).cast("long").alias("n_camera"),
                      "first_co2", "last_co2",
                      (F.coalesce("n_co2", F.lit(0)) >= 91).alias("featured"))


def recent_devices(measurements: DataFrame, as_of=None, horizon: str = LIVENESS_HORIZON) -> DataFrame:
    """Devices of each type heard at or after ``as_of - horizon`` (no upper bound).

    ``as_of`` defaults to the newest reading's time.
    """
    m = measurements.where(F.col("datetime").isNotNull())
    now = _as_of_col(m, as_of)
    cutoff = now - F.expr(f"INTERVAL {horizon}")
    return (m.where(F.col("datetime") >= cutoff)
            .groupBy("type", "device_id").agg(F.max("datetime").alias("last_seen")))


def _as_of_col(m: DataFrame, as_of) -> Column:
    if as_of is None:
        return m.select(F.max("datetime")).scalar()
    return F.lit(as_of).cast("timestamp")


def room_device_liveness(measurements: DataFrame, rooms: DataFrame, as_of=None,
                         horizon: str = LIVENESS_HORIZON) -> DataFrame:
    """Whether each room's CO2 sensor and camera were heard within the horizon."""
    live = recent_devices(measurements, as_of, horizon).select("type", "device_id")
    co2 = live.where(F.col("type") == "co2").select(F.col("device_id").alias("_co2"))
    cam = live.where(F.col("type") == "camera").select(F.col("device_id").alias("_cam"))
    r = (rooms.select("room_id", "co2_device_uuid", "camera_device_uuid")
         .join(co2, F.col("co2_device_uuid") == F.col("_co2"), "left")
         .join(cam, F.col("camera_device_uuid") == F.col("_cam"), "left"))
    return r.select("room_id", F.col("_co2").isNotNull().alias("co2_live"),
                    F.col("_cam").isNotNull().alias("camera_live"))


def occupancy_hourly(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Observed camera people-counts per room and UTC hour."""
    s = room_series(measurements, rooms, co2_type="co2", with_camera=True) \
        .where(F.col("role") == "camera")
    return (s.groupBy("room_id", F.date_trunc("hour", "datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("avg_people"),
                 F.max("value").alias("max_people")))


def co2_quantiles_approx(measurements: DataFrame, rooms: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile CO2 per room (mergeable sketch)."""
    s = room_series(measurements, rooms, co2_type="co2", with_camera=False)
    return (s.groupBy("room_id", F.to_date("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"))
            .select("room_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def active_devices_approx(measurements: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct devices per type and UTC hour (HyperLogLog++ sketch)."""
    m = measurements.where(F.col("datetime").isNotNull())
    return (m.groupBy("type", F.date_trunc("hour", "datetime").alias("hour"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("n_readings")))
