"""Importing camera image files as frames.

Cameras leave their captures as image files named ``image_YYYYMMDD_HHMMSS``, in one
folder per frame.  Spark's image source decodes them on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from roomsense.sources.store import stored_table

FRAME_FOLDER = r"/(\d+)/[^/]+$"
CAPTURE_SECOND = r"/image_(\d{8}_\d{6})\.[^./]+$"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _from_path(path: str) -> list[Column]:
    """The frame id and the capture time that a file's path gives; null where it gives none."""
    return [F.regexp_extract(path, FRAME_FOLDER, 1).try_cast("long").alias("frame_id"),
            F.try_to_timestamp(F.regexp_extract(path, CAPTURE_SECOND, 1), F.lit("yyyyMMdd_HHmmss")).alias("captured_at")]


@F.pandas_udf(BinaryType())
def _rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Grey, BGR or BGRA pixels as RGB."""
    def one(pixels: bytes, n: int) -> bytes:
        values = np.frombuffer(pixels, np.uint8).reshape(-1, n)
        return (np.repeat(values, 3, axis=1) if n == 1 else values[:, 2::-1]).tobytes()
    return pd.Series([one(*image) for image in zip(data, channels)], dtype=object)


def import_frames(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """All image files below ``folder``, one row each, with their RGB bytes.

    Readable images go to ``<out>/frames``.  Files that are empty or cannot be decoded
    never stop the job: they go to ``<out>/quarantine`` with a ``reason``, and are
    returned with ``readable`` false and without size and pixels.
    """
    def files(kind: str) -> DataFrame:
        # Spark lists each frame's folder in a task of its own, up to 10,000; a few tasks a core do it much faster.
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            return spark.read.format(kind).option("recursiveFileLookup", True).option("ignoreCorruptFiles", True).load(folder)
        finally:
            spark.conf.set(LISTING_TASKS, before)

    path = F.col("_metadata.file_path").alias("path")
    images = files("image").select(path, "image.*").where("height > 0 and width > 0")
    frames = stored_table(images.select(
        "path", *_from_path("path"), F.lit(True).alias("readable"), "height", "width",
        _rgb("data", "nChannels").alias("data")), f"{out}/frames")
    # Spark's sources pass over empty files, but its listing has them; contents are not read again.
    contents = files("binaryFile")
    listed = spark.createDataFrame([(name,) for name in contents.inputFiles()], "path string").select(
        F.regexp_replace("path", "^file:/+", "file:/").alias("path"))
    damaged = listed.join(frames, "path", "left_anti").join(contents.select(path, "length"), "path", "left")
    quarantine = stored_table(damaged.select(
        "path", *_from_path("path"), F.when(F.col("length").isNull(), "empty").otherwise("not an image").alias("reason")),
        f"{out}/quarantine")
    nothing = [F.lit(None).cast(frames.schema[c].dataType).alias(c) for c in ("height", "width", "data")]
    return frames.drop("path").union(quarantine.select("frame_id", "captured_at", F.lit(False), *nothing))
