"""Browsing and monitoring jobs over the measurement store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators import readings as rd
from roomsense.operators import room_readings as rr
from roomsense.operators.rooms import chosen_rooms
from roomsense.sources.tables import Tables


def room_co2_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of each room's CO2 device inside the room's interval."""
    t = Tables(spark, tables)
    return rr.room_co2_readings(t.measurements, t.rooms)


def room_all_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of both of each room's devices inside its interval."""
    t = Tables(spark, tables)
    return rr.room_all_readings(t.measurements, t.rooms)


def room_measurement_page(spark: SparkSession, tables: str, room_ids: list[int] | None = None) -> DataFrame:
    """The measurement page of chosen rooms (default: the one with the smallest id)."""
    t = Tables(spark, tables)
    return rr.measurement_page(t.measurements, chosen_rooms(t.rooms, room_ids))


def room_device_list(spark: SparkSession, tables: str) -> DataFrame:
    """Device picker entries per room, in first-seen order."""
    t = Tables(spark, tables)
    return rd.room_device_list(t.measurements, t.rooms)


def device_series(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric series of every room device within the room's interval."""
    t = Tables(spark, tables)
    return rd.device_series(t.measurements, t.rooms)


def latest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's newest CO2 reading."""
    t = Tables(spark, tables)
    return rd.latest_reading(t.measurements, t.rooms)


def reading_gaps(spark: SparkSession, tables: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Silences of more than a minute in each device's series."""
    return rd.reading_gaps(Tables(spark, tables).measurements, threshold_seconds)


def redelivered_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """Readings stored more than once under different ids."""
    return rd.redelivered_measurements(Tables(spark, tables).measurements)


def measurement_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored measurement with a numeric value."""
    return rr.measurement_values(Tables(spark, tables).measurements)


def unassigned_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Readings no room claims, per device."""
    t = Tables(spark, tables)
    return rd.unassigned_devices(t.measurements, t.rooms)


def room_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Usable CO2 readings and camera labels per room."""
    t = Tables(spark, tables)
    return rd.room_coverage(t.measurements, t.rooms)


def recent_devices(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Devices heard within five minutes of ``as_of`` (default: newest reading)."""
    return rd.recent_devices(Tables(spark, tables).measurements, as_of)


def room_device_liveness(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Whether each room's devices are currently sending."""
    t = Tables(spark, tables)
    return rd.room_device_liveness(t.measurements, t.rooms, as_of)


def occupancy_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Observed people-counts per room and hour."""
    t = Tables(spark, tables)
    return rd.occupancy_hourly(t.measurements, t.rooms)


def co2_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate daily CO2 median and 95th percentile per room."""
    t = Tables(spark, tables)
    return rd.co2_quantiles_approx(t.measurements, t.rooms)


def active_devices_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct reporting devices per type and hour."""
    return rd.active_devices_approx(Tables(spark, tables).measurements)
