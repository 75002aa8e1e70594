"""Matching readings to rooms.

A room binds its CO2 sensor and its camera to a closed time interval.  A
reading belongs to a room when its device is one of the room's devices and
its time lies in the interval; a reading in two rooms' intervals belongs to
both.  Rooms are few, so the device list is broadcast (after a size check)
and the measurements stream past it without a shuffle, which also keeps a
busy device from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.json_values import (measurement_value, member_value, numeric_value,
                                             with_parsed)

ROLES = ("co2", "camera")


def room_devices(rooms: DataFrame, roles=ROLES) -> DataFrame:
    """One row per (room, role, device): the devices a room listens to.

    Columns: room_id, role, device_id, start_measurements, end_measurements.
    Rooms with a NULL device for a role, or whose interval is empty (start
    after end), contribute nothing for it.
    """
    col_of = {"co2": "co2_device_uuid", "camera": "camera_device_uuid"}
    entries = F.array(*[F.struct(F.lit(r).alias("role"), F.col(col_of[r]).alias("device_id"))
                        for r in roles])
    return (rooms
            .where(F.col("start_measurements") <= F.col("end_measurements"))
            .select("room_id", "start_measurements", "end_measurements",
                    F.explode(entries).alias("d"))
            .select("room_id", F.col("d.role").alias("role"), F.col("d.device_id").alias("device_id"),
                    "start_measurements", "end_measurements")
            .where(F.col("device_id").isNotNull()))


def readings_in_rooms(measurements: DataFrame, rooms: DataFrame, roles=ROLES) -> DataFrame:
    """Measurements joined to the rooms whose devices sent them inside the interval.

    One row per (room, role, measurement); ``type`` is not checked.  Columns
    are the measurement's plus room_id and role.
    """
    devs = room_devices(rooms, roles)
    m = measurements.where(F.col("datetime").isNotNull())
    cond = ((m["device_id"] == devs["device_id"])
            & (m["datetime"] >= devs["start_measurements"])
            & (m["datetime"] <= devs["end_measurements"]))
    return m.join(devs, cond, "inner").select(
        devs["room_id"], devs["role"], m["measurement_id"], m["device_id"], m["type"],
        m["datetime"], m["value_json"])


def room_co2_readings(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Readings of each room's CO2 device inside its interval (type not checked)."""
    return readings_in_rooms(measurements, rooms, roles=("co2",)).select(
        "room_id", "measurement_id", "device_id", "type", "datetime", "value_json")


def room_all_readings(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """Readings of both of a room's devices inside its interval, once per room.

    When a room lists the same device as CO2 sensor and camera the device is
    matched once, so a reading appears once for the room.
    """
    devs = room_devices(rooms).groupBy("room_id", "device_id", "start_measurements",
                                       "end_measurements").agg(F.min("role").alias("role"))
    m = measurements.where(F.col("datetime").isNotNull())
    cond = ((m["device_id"] == devs["device_id"])
            & (m["datetime"] >= devs["start_measurements"])
            & (m["datetime"] <= devs["end_measurements"]))
    return m.join(devs, cond, "inner").select(
        devs["room_id"], m["measurement_id"], m["device_id"], m["type"], m["datetime"],
        m["value_json"])


def measurement_page(measurements: DataFrame, rooms: DataFrame) -> DataFrame:
    """All readings of the rooms' devices with the device's label and the value to plot.

    Readings without a finite number keep a null ``value``.
    """
    rows = with_parsed(room_all_readings(measurements, rooms), value=measurement_value())
    return rows.select("room_id", "measurement_id", F.concat_ws(" - ", "device_id", "type").alias("label"), "device_id",
                       "type", "datetime", "value_json", "value")


def room_series(measurements: DataFrame, rooms: DataFrame, co2_type: str | None = "co2",
                with_camera: bool = True) -> DataFrame:
    """Numeric CO2 and camera readings of every room, tagged by role.

    Columns: room_id, role ('co2' or 'camera'), measurement_id, datetime, value.
    CO2 rows come from the room's CO2 device; when ``co2_type`` is given they
    must also carry exactly that type.  Camera rows come from the room's
    camera, carry type exactly ``camera``, and may hold the count as
    ``{"value": n}``.  Rows without a finite number are dropped.

    Payloads are parsed once per measurement, before the join, so the parser
    is not copied into the join condition by the optimizer.
    """
    roles = ROLES if with_camera else ("co2",)
    m = measurements.where(F.col("datetime").isNotNull())
    if co2_type is not None:
        m = m.where(F.col("type").isin(co2_type, "camera") if with_camera
                    else F.col("type") == co2_type)
    vals = {"_v": numeric_value("value_json")}
    if with_camera:
        vals["_vm"] = F.when(F.col("type") == "camera", member_value("value_json"))
    m = with_parsed(m.select("measurement_id", "device_id", "type", "datetime", "value_json"),
                    **vals).drop("value_json")
    devs = room_devices(rooms, roles)
    cond = ((m["device_id"] == devs["device_id"])
            & (m["datetime"] >= devs["start_measurements"])
            & (m["datetime"] <= devs["end_measurements"]))
    j = m.join(devs, cond, "inner")
    co2_ok = (F.col("role") == "co2")
    if co2_type is not None:
        co2_ok = co2_ok & (F.col("type") == co2_type)
    if with_camera:
        cam_ok = (F.col("role") == "camera") & (F.col("type") == "camera")
        value = F.when(F.col("role") == "camera", F.coalesce(F.col("_v"), F.col("_vm"))) \
            .otherwise(F.col("_v"))
        keep = co2_ok | cam_ok
    else:
        value, keep = F.col("_v"), co2_ok
    return (j.where(keep)
            .select(devs["room_id"], "role", "measurement_id", m["datetime"], value.alias("value"))
            .where(F.col("value").isNotNull()))


def measurement_values(measurements: DataFrame) -> DataFrame:
    """Every measurement with a finite numeric value, as a double."""
    m = measurements.select("measurement_id", "device_id", "type", "datetime", "value_json")
    return (with_parsed(m, value=measurement_value()).drop("value_json")
            .where(F.col("value").isNotNull()))
