"""Preparing a document corpus for training, stage by stage.

Quality rules, near-duplicate removal, benchmark decontamination, mixing to
target shares and sharding.  Each stage takes the session, the documents its
predecessor kept and the folder of the other tables, and returns documents;
:func:`run` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from roomsense.llm.common import corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = corpus_table(spark, sf_dir, "labels")
    return quality_rules.keep_good_documents(docs, quality_rules.trusted_documents(labels))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that follows the target shares of sources, languages and topics."""
    return mixing.sample_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot`` in a reproducible shuffle."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents stored under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
