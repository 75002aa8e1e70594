"""Continuous ingest of the device message log.

The log is read as a file stream with a fixed schema; every micro-batch is
classified with the same code as batch ingest, accepted rows are appended
to the measurement store and rejects to their own table.
Progress is kept in the checkpoint folder, so a stopped job restarts where
it left off; because appends skip ids already stored, neither a batch
that is replayed after a failure nor a redelivered message creates duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators import ingest as ig
from roomsense.schemas import MESSAGES
from roomsense.sources.store import append_measurements, append_new


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source)


def start_ingest(spark: SparkSession, source: str, store_path: str, rejects_path: str,
                 checkpoint_path: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the log is consumed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = ig.classify_messages(batch).persist()
        try:
            append_measurements(spark, ig.accepted_measurements(classified), store_path)
            append_new(ig.rejected_messages(classified), rejects_path, "message_id")
        finally:
            classified.unpersist()

    w = (message_stream(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
