"""Spark session helpers.

Library functions never create sessions themselves; command-line entry points
and tests use :func:`build_session`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "roomsense",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    UTC session time (all tables hold UTC instants), adaptive execution with
    skew-join splitting (one room can hold a large share of all readings),
    Arrow for pandas UDFs, and no web UI.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs cut their lineage "
            "by checkpointing into that shared folder")
    return d


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that lack it.

    Clusters normally install the package on every executor; when that is not
    the case (an interactive session started from a checkout) the package is
    zipped once into a fresh temporary folder and added with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    if getattr(spark, "_roomsense_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="roomsense-pkg-")
    path = os.path.join(folder, "roomsense.zip")
    with zipfile.ZipFile(path, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
    spark._roomsense_shipped = True
