"""The measurement store: an append-only Parquet table keyed by measurement_id.

Rows are partitioned by the UTC date of their time so that duplicate checks
and time-bounded reads touch only the dates involved.  Appends are
idempotent: a measurement id already stored is never written again, so a
replayed batch (after a lost executor or a restart) cannot create copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roomsense.schemas import MEASUREMENTS
from roomsense.session import require_checkpoint_dir

STORE_COLUMNS = [f.name for f in MEASUREMENTS.fields]
PARTITIONED = StructType([*MEASUREMENTS.fields, StructField("date", DateType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hp) and len(fs.listStatus(hp)) > 0


def read_store(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], MEASUREMENTS)
    return spark.read.schema(PARTITIONED).parquet(path).select(*STORE_COLUMNS)


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` is not stored yet, each key once."""
    spark = rows.sparkSession
    rows = rows.dropDuplicates([key])
    if path_exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def append_measurements(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the measurements whose ``measurement_id`` is not stored yet, each once."""
    rows = rows.dropDuplicates(["measurement_id"]).withColumn("date", F.to_date("datetime"))
    if path_exists(spark, path):
        dates = [r[0] for r in rows.select("date").distinct().collect()]
        stored = spark.read.schema(PARTITIONED).parquet(path)
        if dates:
            stored = stored.where(F.col("date").isin(dates) | F.col("date").isNull())
        rows = rows.join(stored.select("measurement_id"), "measurement_id", "left_anti")
    rows.select(*STORE_COLUMNS, "date").write.mode("append").partitionBy("date").parquet(path)


def compact_measurements(measurements: DataFrame) -> DataFrame:
    """The store without redelivered readings, ordered by time for few large files.

    Readings that agree in device, type, time and payload are copies; the one
    with the smallest id stays.  Rows without a time all stay.  Adaptive execution
    sizes the files by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, and
    ordered files let readers skip those outside a time range.
    """
    reading = ["device_id", "type", "datetime", "value_json"]
    timed = measurements.where("datetime is not null").groupBy(*reading).agg(F.min("measurement_id").alias("measurement_id"))
    kept = timed.select(*STORE_COLUMNS).union(measurements.where("datetime is null").select(*STORE_COLUMNS))
    return kept.repartitionByRange("datetime", "measurement_id").sortWithinPartitions("datetime", "measurement_id")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, below the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so later jobs do not compute it again."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
