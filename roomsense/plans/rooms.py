"""Room table maintenance jobs: change log, snapshots, overlaps and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import rooms as ro
from roomsense.sources.store import run_folder, stored_table
from roomsense.sources.tables import Tables


def apply_change_log(rooms: DataFrame, edits: DataFrame, out: str) -> DataFrame:
    """Apply ``edits`` in order; write the new snapshot and every edit's outcome below ``out``.

    Measurements and models are not touched: a deleted room's readings and
    models stay where they are.
    """
    folded = ro.apply_edits(rooms, edits).checkpoint()
    ro.edit_outcomes(folded).write.parquet(f"{out}/room_edit_outcomes")
    return stored_table(ro.snapshot(folded), f"{out}/rooms")


def room_edits_apply(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The room table after applying the whole change log in order."""
    t = Tables(spark, tables)
    return apply_change_log(t.rooms, t.room_edits, out or run_folder(spark, "rooms"))


def _one_action(spark: SparkSession, tables: str, action: str, out: str | None) -> DataFrame:
    t = Tables(spark, tables)
    return apply_change_log(t.rooms, t.room_edits.where(F.col("action") == action), out or run_folder(spark, "rooms"))


def room_insert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rooms plus the valid inserts of the change log."""
    return _one_action(spark, tables, "insert", out)


def room_update(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rooms after the change log's field updates."""
    return _one_action(spark, tables, "update", out)


def room_delete(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rooms without those named by delete edits."""
    return _one_action(spark, tables, "delete", out)


def room_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of rooms with overlapping measurement intervals."""
    return ro.room_overlaps(Tables(spark, tables).rooms)


def room_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Display label of every room and the id parsed back from it."""
    return ro.room_labels(Tables(spark, tables).rooms)
