"""Reading the stored tables with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base`` with its fixed schema.

    A fixed schema keeps plans stable and lets Parquet prune columns and push
    filters without a schema-inference pass over the files.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables stored under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def table_glob(base: str, name: str) -> str:
    """A glob naming the stored table, accepted by the file stream source both
    when the table is a single Parquet file and when it is a folder of parts."""
    return f"{base.rstrip('/')}/{name}.parque[t]"
