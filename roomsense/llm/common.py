"""Helpers shared by the corpus operators: stored tables, word splitting, components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.session import require_checkpoint_dir
from roomsense.sources.tables import table_path

# ASCII white space: blank, and the controls tab to carriage return.
SPACE = "\\x20\\x09-\\x0D"


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the cluster's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs one read instead of the
    whole computation, and lets several consumers share one result.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_outputs(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """``df`` with ``outputs`` appended, replacing columns of the same names."""
    taken = {name.lower() for name in outputs}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken],
                     *[value.alias(name) for name, value in outputs.items()])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``edges`` (long columns ``u`` and ``v``).

    Alternates two steps until nothing changes: every node's larger neighbours
    are attached to its smallest neighbour, then its smaller ones are.  Each
    step is a grouped minimum and a join on the node, so hubs are pre-aggregated
    and split like any skewed join; the number of rounds grows with the
    logarithm of the longest chain.  The root is the component's smallest node.
    """
    def linked(e: DataFrame, larger: bool) -> DataFrame:
        both = e.select("u", "v").union(e.select(F.col("v"), F.col("u")))
        near = both if larger else both.where("v < u")
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = near.join(least, "u")
        if larger:
            return hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))

    def state(e: DataFrame) -> tuple:
        return e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                     F.sum(F.xxhash64("v", "u").bitwiseAND(F.lit(0xFFFFFFFF)))).first()

    edges = stored(edges.where("u != v").distinct(), "links")
    before = None
    while True:
        edges = stored(linked(linked(edges, True).where("u != v").distinct(), False)
                       .where("u != v").distinct(), "links")
        now = tuple(state(edges))
        if now == before:
            break
        before = now
    star = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return star.union(star.select(F.col("root"), F.col("root")).distinct())


def shared_filesystem(path: str):
    """``(filesystem, path)`` with which Python code in a task opens a shared path."""
    from pyarrow import fs

    if ":" not in path.split("/")[0]:
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def split_words(text: Column, separators: str = SPACE) -> Column:
    """The words between runs of ``separators`` (the inside of a regex class); none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))).otherwise(
        F.array().cast("array<bigint>"))


def join_texts(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join tables that both name texts by ``doc_id`` and ``text_key``; null ids equal each other."""
    right = right.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return left.join(right, left.doc_id.eqNullSafe(right["_id"]) & (left.text_key == right["_key"]), how).drop(
        "_id", "_key")


def rows_of_texts(docs: DataFrame, texts: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id and text are (``left_anti``: are not) among ``texts``."""
    own = docs.withColumn("_own_key", F.xxhash64("text"))
    texts = texts.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return own.join(texts, own.doc_id.eqNullSafe(texts["_id"]) & (own["_own_key"] == texts["_key"]), how).select(
        *docs.columns)
