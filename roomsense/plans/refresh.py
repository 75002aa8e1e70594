"""Bringing stored results up to date in one chained job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import scoring as sc
from roomsense.operators.room_readings import readings_in_rooms
from roomsense.plans.ingest import ingest_log
from roomsense.plans.models import PREDICTION_COLUMNS, estimates
from roomsense.plans.rooms import apply_change_log
from roomsense.schemas import ROOM_COLUMNS
from roomsense.sources.store import append_measurements, read_store, run_folder, stored_table
from roomsense.sources.tables import Tables


def _versions(rooms: DataFrame, models: DataFrame) -> DataFrame:
    """Every room with a digest of what its estimates depend on besides readings: its fields and models."""
    own = sc.room_models(models).select("room_id", F.col("model_id").alias("own_model"))
    general = sc.general_model(models).select("model_id").scalar()
    return rooms.join(own, "room_id", "left").select(
        "room_id", F.sha2(F.to_json(F.struct(*ROOM_COLUMNS, "own_model", general.alias("general_model")),
                                    {"ignoreNullFields": "false"}), 256).alias("version"))


def occupancy_refresh(spark: SparkSession, tables: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Ingest the message log, apply the room edits and score all rooms' histories.

    Writes ``measurements`` (all that were ingested beside the stored ones),
    ``rejects``, ``rooms``, ``room_edit_outcomes``, ``versions`` and ``predictions``
    below ``out`` (default: a fresh folder) and returns the predictions.  With
    ``previous``, the folder of an earlier run over the same tables, its
    measurements are taken over, and only rooms with new readings, changed fields
    or other models are scored again.
    """
    out = out or run_folder(spark, "refresh")
    t = Tables(spark, tables)
    if previous:
        append_measurements(spark, read_store(spark, f"{previous}/measurements"), f"{out}/measurements")
    ids = t.measurements.select(F.col("measurement_id").alias("message_id"))
    ingested = ingest_log(t.messages.join(ids, "message_id", "left_anti").select(*t.messages.columns), out)
    store = t.measurements.unionByName(ingested)
    rooms = apply_change_log(t.rooms, t.room_edits, out)
    versions = stored_table(_versions(rooms, t.models), f"{out}/versions")
    if not previous:
        return stored_table(estimates(store, rooms, t.models), f"{out}/predictions")

    same = versions.join(spark.read.schema(versions.schema).parquet(f"{previous}/versions"), ["room_id", "version"], "left_semi")
    new = ingested.join(read_store(spark, f"{previous}/measurements").select("measurement_id"), "measurement_id", "left_anti")
    unchanged = same.select("room_id").join(
        readings_in_rooms(new, rooms, roles=("co2",)).select("room_id"), "room_id", "left_anti").checkpoint()
    scored = estimates(store, rooms.join(unchanged, "room_id", "left_anti").select(*rooms.columns), t.models)
    kept = spark.read.schema(scored.schema).parquet(f"{previous}/predictions").join(unchanged, "room_id", "left_semi")
    return stored_table(scored.union(kept.select(*PREDICTION_COLUMNS)), f"{out}/predictions")
