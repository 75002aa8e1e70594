"""Feature-building jobs over stored tables.

Each function takes a session and the folder holding the tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.hashing import is_test_row
from roomsense.functions.json_values import member_value, numeric_value, with_parsed
from roomsense.operators import features as fe
from roomsense.operators.room_readings import room_series
from roomsense.plans.reference_sql import (COMPLETE, FEATURES, NEAREST_CAMERA, ROOM_CAMERA,
                                           ROOM_CO2, VALUED_MEASUREMENTS, lag_features)
from roomsense.sources.store import run_folder, stored_table
from roomsense.sources.tables import Tables


def training_set(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Labelled occupancy features of every room (the model's training rows), written as a table."""
    t = Tables(spark, tables)
    return stored_table(fe.training_set(t.measurements, t.rooms), out or run_folder(spark, "training-set"))


def asof_nearest_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every room CO2 reading with the same room's nearest camera count."""
    t = Tables(spark, tables)
    return fe.labelled_co2(t.measurements, t.rooms)


def co2_change(spark: SparkSession, tables: str) -> DataFrame:
    """Absolute CO2 change over 3, 6, 30 and 90 readings back, per room."""
    t = Tables(spark, tables)
    return fe.co2_changes(t.measurements, t.rooms).select(
        "room_id", "measurement_id", "datetime", "co2_value", *fe.CHANGE_COLS)


def co2_change_relative(spark: SparkSession, tables: str) -> DataFrame:
    """Relative CO2 change over 3, 6, 30 and 90 readings back, per room."""
    t = Tables(spark, tables)
    return fe.co2_changes(t.measurements, t.rooms).select(
        "room_id", "measurement_id", *fe.REL_COLS)


def scoring_features(spark: SparkSession, tables: str) -> DataFrame:
    """The eleven model features of every room's CO2 history, unlabelled."""
    t = Tables(spark, tables)
    return fe.scoring_features(t.measurements, t.rooms)


def latest_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's newest complete feature row."""
    return fe.latest_features(scoring_features(spark, tables))


def training_set_literal(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows built like the first trainer: unkeyed match, time-only rooms, one series."""
    t = Tables(spark, tables)
    return fe.training_set_literal(t.measurements, t.rooms)


def room_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric CO2 readings matched to the lowest-id room whose interval holds them."""
    t = Tables(spark, tables)
    m = t.measurements.where((F.col("type") == "co2") & F.col("datetime").isNotNull())
    rows = (with_parsed(m.select("measurement_id", "datetime", "value_json"), _v=numeric_value("value_json"))
            .where(F.col("_v").isNotNull()).select("measurement_id", "datetime"))
    return fe.room_by_time(rows, t.rooms, t.measurements).select("measurement_id", "room_id", "room_name", "m3", "m2")


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows flagged as test rows by a hash of their measurement id."""
    return training_set(spark, tables).select("room_id", "measurement_id",
                                              is_test_row().alias("is_test"))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts after each stage of building the training rows."""
    t = Tables(spark, tables)
    m = t.measurements
    v = numeric_value("value_json")
    cam_v = F.coalesce(v, member_value("value_json"))
    has_t = F.col("datetime").isNotNull()
    counts = m.agg(
        F.count_if(F.col("type") == "co2").alias("n_co2"),
        F.count_if(F.col("type") == "camera").alias("n_camera"),
        F.count_if((F.col("type") == "co2") & has_t & v.isNotNull()).alias("n_co2_numeric"),
        F.count_if((F.col("type") == "camera") & has_t & cam_v.isNotNull()).alias("n_camera_numeric"))
    s = room_series(m, t.rooms, co2_type="co2", with_camera=True)
    per_room = s.groupBy("room_id").agg(F.count_if(F.col("role") == "co2").alias("c"),
                                        F.count_if(F.col("role") == "camera").alias("k"))
    in_room = per_room.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_in_room"),
                           F.coalesce(F.sum(F.when(F.col("k") > 0, F.col("c"))), F.lit(0))
                           .alias("n_labelled"))
    return counts.select(
        "n_co2", "n_camera",
        t.rooms.select(F.count(F.lit(1))).scalar().alias("n_rooms"),
        "n_co2_numeric", "n_camera_numeric",
        in_room.select(F.col("n_in_room").cast("long")).scalar().alias("n_in_room"),
        in_room.select(F.col("n_labelled").cast("long")).scalar().alias("n_labelled"),
        training_set(spark, tables).select(F.count(F.lit(1))).scalar().alias("n_training"))


NEAREST_CAMERA_COUNT_SQL = f"""
WITH {VALUED_MEASUREMENTS}, {ROOM_CO2}, {ROOM_CAMERA}, {NEAREST_CAMERA}
SELECT room_id, measurement_id, datetime, co2_value, camera_measurement_id, camera_datetime,
       camera_value FROM nearest"""

LABELLED_FEATURES_SQL = f"""
WITH {VALUED_MEASUREMENTS}, {ROOM_CO2}, {ROOM_CAMERA}, {NEAREST_CAMERA},
  lagged AS ({lag_features("nearest", "PARTITION BY room_id")})
SELECT l.room_id, l.measurement_id, l.datetime, l.co2_value, r.m3, r.m2,
       co2_change_30s, co2_change_60s, co2_change_300s, co2_change_900s,
       co2_change_30s_rel, co2_change_60s_rel, co2_change_300s_rel, co2_change_900s_rel,
       camera_value
FROM lagged l JOIN rooms r USING (room_id)
WHERE {COMPLETE} AND camera_value IS NOT NULL"""

SCORING_FEATURES_SQL = f"""
WITH {VALUED_MEASUREMENTS},
  s AS (SELECT r.room_id, m.measurement_id, m.datetime, m.v AS co2_value
        FROM m JOIN rooms_ok r ON m.device_id = r.co2_device_uuid
         AND m.datetime BETWEEN r.start_measurements AND r.end_measurements
        WHERE m.v IS NOT NULL),
  lagged AS ({lag_features("s", "PARTITION BY room_id")})
SELECT l.room_id, l.measurement_id, l.datetime, l.co2_value, r.m3, r.m2,
       co2_change_30s, co2_change_60s, co2_change_300s, co2_change_900s,
       co2_change_30s_rel, co2_change_60s_rel, co2_change_300s_rel, co2_change_900s_rel
FROM lagged l JOIN rooms r USING (room_id)
WHERE {COMPLETE}"""

CO2_CHANGE_SQL = f"""
WITH {VALUED_MEASUREMENTS}, {ROOM_CO2},
  lagged AS ({lag_features("co2", "PARTITION BY room_id")})
SELECT room_id, measurement_id, datetime, co2_value, co2_change_30s, co2_change_60s,
       co2_change_300s, co2_change_900s FROM lagged"""

LITERAL_TRAINING_ROWS_SQL = f"""
WITH {VALUED_MEASUREMENTS},
  co2 AS (SELECT measurement_id, datetime, v AS co2_value FROM m WHERE type = 'co2' AND v IS NOT NULL),
  cam AS (SELECT measurement_id, datetime, vm AS camera_value FROM m
          WHERE type = 'camera' AND vm IS NOT NULL),
  b AS (SELECT c.measurement_id, k.datetime AS kt, k.camera_value,
               row_number() OVER (PARTITION BY c.measurement_id ORDER BY k.datetime DESC,
                                  k.measurement_id DESC) AS rn
        FROM co2 c JOIN cam k ON k.datetime <= c.datetime),
  f AS (SELECT c.measurement_id, k.datetime AS kt, k.camera_value,
               row_number() OVER (PARTITION BY c.measurement_id ORDER BY k.datetime,
                                  k.measurement_id) AS rn
        FROM co2 c JOIN cam k ON k.datetime >= c.datetime),
  lab AS (SELECT c.measurement_id, c.datetime, c.co2_value,
                 CASE WHEN f.kt IS NULL OR (b.kt IS NOT NULL AND
                      epoch_us(c.datetime) - epoch_us(b.kt) <= epoch_us(f.kt) - epoch_us(c.datetime))
                      THEN b.camera_value ELSE f.camera_value END AS camera_value
          FROM co2 c LEFT JOIN b ON b.measurement_id = c.measurement_id AND b.rn = 1
          LEFT JOIN f ON f.measurement_id = c.measurement_id AND f.rn = 1
          WHERE b.kt IS NOT NULL OR f.kt IS NOT NULL),
  roomed AS (SELECT l.*, arg_min(r.room_id, r.room_id) AS room_id,
                    arg_min(r.m3, r.room_id) AS m3, arg_min(r.m2, r.room_id) AS m2
             FROM lab l JOIN rooms r ON l.datetime BETWEEN r.start_measurements AND r.end_measurements
             GROUP BY ALL),
  lagged AS ({lag_features("roomed", "")})
SELECT room_id, measurement_id, datetime, {FEATURES}, camera_value
FROM lagged WHERE co2_change_900s IS NOT NULL"""
