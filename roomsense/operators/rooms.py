"""The room table and its change log.

Parquet has no row-level update, so edits produce a new room snapshot.  The
change log is grouped by room id; each room's edits are applied in
(edited_at, edit_id) order by a fold written with SQL higher-order
functions, so the work stays in the JVM and is spread over rooms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.labels import id_from_label, room_label
from roomsense.operators.common import time_bucket
from roomsense.schemas import ROOM_COLUMNS

FIELDS = ROOM_COLUMNS[1:]


def _state_struct(present: Column, src, log: Column) -> Column:
    return F.struct(present.alias("present"),
                    *[(src(c)).alias(c) for c in FIELDS],
                    log.alias("log"))


def apply_edits(rooms: DataFrame, edits: DataFrame, actions=("insert", "update", "delete")) -> DataFrame:
    """Fold the edits of each room id over its current row.

    Returns one row per room id touched by the table or the edits, with the
    final ``present`` flag, the room columns and ``log``: an array of
    ``(edit_id, action, outcome)`` where outcome is ``applied`` or the reason
    the edit was rejected.
    """
    e = edits.where(F.col("action").isin(*actions))
    edit_struct = F.struct("edited_at", "edit_id", "action", *FIELDS)
    grouped = e.groupBy("room_id").agg(F.array_sort(F.collect_list(edit_struct)).alias("edits"))
    base = rooms.select("room_id", F.lit(True).alias("_present"), *FIELDS)
    j = base.join(grouped, "room_id", "full_outer")
    log_type = "array<struct<edit_id:bigint,action:string,outcome:string>>"
    init = _state_struct(F.coalesce(F.col("_present"), F.lit(False)), lambda c: F.col(c),
                         F.expr(f"cast(array() as {log_type})"))

    def step(s, x):
        ins_missing = (x["room_name"].isNull() | x["m3"].isNull() | x["m2"].isNull()
                       | x["start_measurements"].isNull() | x["end_measurements"].isNull())
        ins_negative = (x["m3"] < 0) | (x["m2"] < 0)
        new_m3, new_m2 = F.coalesce(x["m3"], s["m3"]), F.coalesce(x["m2"], s["m2"])
        act = x["action"]
        outcome = (F.when(act == "insert",
                          F.when(s["present"], F.lit("rejected: room id exists"))
                          .when(ins_missing, F.lit("rejected: missing field"))
                          .when(ins_negative, F.lit("rejected: negative size"))
                          .otherwise(F.lit("applied")))
                   .when(act == "update",
                         F.when(~s["present"], F.lit("ignored: unknown room"))
                         .when((new_m3 < 0) | (new_m2 < 0), F.lit("rejected: negative size"))
                         .otherwise(F.lit("applied")))
                   .otherwise(F.when(~s["present"], F.lit("ignored: unknown room"))
                              .otherwise(F.lit("applied"))))
        ok = outcome == "applied"
        present = F.when(ok & (act == "insert"), F.lit(True)) \
            .when(ok & (act == "delete"), F.lit(False)).otherwise(s["present"])

        def field(c):
            return (F.when(ok & (act == "insert"), x[c])
                    .when(ok & (act == "update"), F.coalesce(x[c], s[c]))
                    .otherwise(s[c]))
        entry = F.struct(x["edit_id"].alias("edit_id"), act.alias("action"), outcome.alias("outcome"))
        return _state_struct(present, field, F.concat(s["log"], F.array(entry)))

    folded = F.aggregate(F.coalesce(F.col("edits"), F.array().cast(grouped.schema["edits"].dataType)),
                         init, step)
    return j.select("room_id", folded.alias("_s")).select("room_id", "_s.*")


def snapshot(folded: DataFrame) -> DataFrame:
    """The rooms that are present after the fold, with the room columns."""
    return folded.where(F.col("present")).select(*ROOM_COLUMNS)


def edit_outcomes(folded: DataFrame) -> DataFrame:
    """One row per edit with its outcome; rejected edits carry their reason."""
    return (folded.select("room_id", F.explode("log").alias("l"))
            .select("l.edit_id", "room_id", "l.action", "l.outcome"))


def room_edits_apply(rooms: DataFrame, edits: DataFrame) -> DataFrame:
    return snapshot(apply_edits(rooms, edits))


def room_insert(rooms: DataFrame, edits: DataFrame) -> DataFrame:
    return snapshot(apply_edits(rooms, edits, actions=("insert",)))


def room_update(rooms: DataFrame, edits: DataFrame) -> DataFrame:
    return snapshot(apply_edits(rooms, edits, actions=("update",)))


def room_delete(rooms: DataFrame, edits: DataFrame) -> DataFrame:
    ids = edits.where(F.col("action") == "delete").select("room_id")
    return rooms.join(ids, "room_id", "left_anti").select(*ROOM_COLUMNS)


def chosen_rooms(rooms: DataFrame, room_ids: list[int] | None) -> DataFrame:
    """The rooms with these ids; by default the one with the smallest id."""
    if room_ids is None:
        return rooms.where(F.col("room_id") == rooms.agg(F.min("room_id")).scalar())
    return rooms.where(F.col("room_id").isin(list(room_ids)))


def room_labels(rooms: DataFrame) -> DataFrame:
    label = room_label()
    return rooms.select("room_id", label.alias("label"), id_from_label(label).alias("parsed_id"))


def room_overlaps(rooms: DataFrame, bin_seconds: int = 86_400) -> DataFrame:
    """Pairs of rooms whose closed intervals share an instant.

    Intervals are cut into day bins and paired on the bin, so only rooms
    active on the same day are compared; each pair is kept in the bin where
    its overlap starts, so it appears once.
    """
    r = rooms.where(F.col("start_measurements") <= F.col("end_measurements")).select(
        "room_id", "co2_device_uuid", "camera_device_uuid", "start_measurements", "end_measurements",
        F.explode(F.sequence(time_bucket("start_measurements", bin_seconds),
                             time_bucket("end_measurements", bin_seconds))).alias("_bin"))
    a, b = r.alias("a"), r.alias("b")
    j = a.join(b, (F.col("a._bin") == F.col("b._bin")) & (F.col("a.room_id") < F.col("b.room_id"))
               & (F.col("a.start_measurements") <= F.col("b.end_measurements"))
               & (F.col("b.start_measurements") <= F.col("a.end_measurements")), "inner")
    start = F.greatest("a.start_measurements", "b.start_measurements")
    j = j.where(time_bucket(start, bin_seconds) == F.col("a._bin"))
    shared = (F.coalesce(F.col("a.co2_device_uuid") == F.col("b.co2_device_uuid"), F.lit(False))
              | F.coalesce(F.col("a.camera_device_uuid") == F.col("b.camera_device_uuid"), F.lit(False)))
    return j.select(F.col("a.room_id").alias("room_a"), F.col("b.room_id").alias("room_b"),
                    start.alias("overlap_start"),
                    F.least("a.end_measurements", "b.end_measurements").alias("overlap_end"),
                    shared.alias("shared_device"))
