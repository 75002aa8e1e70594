"""Streaming jobs over the message log, the measurement store and frames.

Each function runs its stream over the stored table until the input is
consumed (``availableNow``), with state and progress in a fresh run folder
under the session's checkpoint directory, and returns the final result.
The same start functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roomsense.operators import ingest as ig
from roomsense.operators import scoring as sc
from roomsense.operators.common import seconds_between
from roomsense.schemas import FEATURE_NAMES, FRAMES, MESSAGES
from roomsense.sources.store import run_folder
from roomsense.sources.tables import Tables, table_glob
from roomsense.streaming import state as st


def _run(query) -> None:
    query.awaitTermination()


def _folder(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def kept_current(results: DataFrame, run: str, keys: list[str], merge_every: int = st.MERGE_EVERY) -> DataFrame:
    """Run the aggregating stream ``results`` to the end of its input; the newest result of every key."""
    _run(results.writeStream.outputMode("update").foreachBatch(st.changes_writer(f"{run}/out", keys, merge_every))
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    stored = StructType([*results.schema.fields, StructField("batch", LongType())])
    return st.newest_rows(results.sparkSession.read.schema(stored).parquet(f"{run}/out"), keys)


def stream_latest_value(spark: SparkSession, tables: str) -> DataFrame:
    """Last payload on every topic, kept current by a stateful stream."""
    src = spark.readStream.schema(MESSAGES).parquet(table_glob(tables, "messages"))
    return kept_current(st.latest_value_per_topic(src), _folder(spark, "latest-value"), ["topic"])


def stream_device_presence(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """When every device was last heard, and whether it is live at ``as_of``."""
    src = st.measurement_stream(spark, table_glob(tables, "measurements"))
    return st.with_liveness(kept_current(st.device_presence(src), _folder(spark, "presence"), ["type", "device_id"]), as_of)


def stream_latest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's newest CO2 reading, kept current as measurements stream in."""
    src = st.measurement_stream(spark, table_glob(tables, "measurements"))
    return kept_current(st.latest_room_reading(st.room_co2_stream_rows(src, Tables(spark, tables).rooms)),
                        _folder(spark, "latest-reading"), ["room_id"])


def start_people_count(spark: SparkSession, tables: str, frames: str, run: str):
    """Start (or resume) counting people in the frames that arrive below ``frames``.

    Messages are appended to ``<run>/log``; each batch counts only its own frames'
    detections, and replaces its own messages when it is repeated.
    """
    t = Tables(spark, tables)
    detections, classes = t.detections, t.classes

    def write(batch: DataFrame, batch_id: int) -> None:
        own = detections.join(batch.select("frame_id"), "frame_id", "left_semi")
        ig.camera_publish(batch, own, classes).write.mode("overwrite").parquet(f"{run}/log/batch={batch_id}")
    arriving = spark.readStream.schema(FRAMES).parquet(frames).select(
        "frame_id", "device_id", "captured_at", F.when(F.col("data").isNotNull(), True).alias("data"))
    return (arriving.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True).start())


def stream_people_count(spark: SparkSession, tables: str) -> DataFrame:
    """One people-count message per arriving frame, appended to a message log."""
    run = _folder(spark, "people-count")
    _run(start_people_count(spark, tables, table_glob(tables, "frames"), run))
    return spark.read.parquet(f"{run}/log").drop("batch")


def start_occupancy(spark: SparkSession, tables: str, run: str):
    """Start (or resume) the live occupancy stream of one run folder."""
    t = Tables(spark, tables)
    rooms, models = t.rooms, t.models
    readings = st.room_co2_stream_rows(st.measurement_stream(spark, table_glob(tables, "measurements")),
                                       rooms).withColumn("is_end", F.lit(False))
    control = spark.readStream.schema(st.OCC_INPUT).parquet(f"{run}/control")
    released = st.occupancy_state(readings.unionByName(control))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            feats = st.lag_rows_to_features(batch.where(F.col("kind") == "row"), rooms)
            scored = sc.predict(feats.select("room_id", "measurement_id", "datetime", *FEATURE_NAMES), models)
            scored.select("room_id", "measurement_id", "datetime", "co2_value",
                          "predicted_occupancy_room_specific", "predicted_occupancy_general") \
                .write.mode("overwrite").parquet(f"{run}/predictions/batch={batch_id}")
            batch.where(F.col("kind") == "late").select("room_id", "measurement_id", "datetime", "co2_value", "newest") \
                .write.mode("overwrite").parquet(f"{run}/late/batch={batch_id}")
        finally:
            batch.unpersist()
    return (released.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())


def _occupancy_run(spark: SparkSession, tables: str) -> str:
    """Stream all stored readings through the occupancy state; returns the run's folder.

    The stored readings are streamed once; then an end-of-input row per room
    is sent on the control stream and the query is restarted from its
    checkpoint, which releases the readings still waiting for the lateness
    bound.
    """
    run = _folder(spark, "occupancy")
    rooms = Tables(spark, tables).rooms
    spark.createDataFrame([], st.OCC_INPUT).write.mode("overwrite").parquet(f"{run}/control")
    _run(start_occupancy(spark, tables, run))
    st.end_rows(spark, rooms).write.mode("append").parquet(f"{run}/control")
    _run(start_occupancy(spark, tables, run))
    return run


def stream_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Occupancy estimates kept current as readings stream in, ten minutes' lateness allowed."""
    return spark.read.parquet(f"{_occupancy_run(spark, tables)}/predictions").drop("batch")


def stream_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The readings that :func:`stream_occupancy` drops as late, with the newest time seen before them."""
    late = spark.read.parquet(f"{_occupancy_run(spark, tables)}/late").drop("batch")
    return late.withColumn("lateness_seconds", seconds_between("newest", "datetime"))
