"""The corpus jobs over tables stored as Parquet under one folder.

Each function takes a session and that folder and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm import (decontamination, language_model, line_dedup, main_text, mixing, near_duplicates,
                           passage_dedup, quality_rules, secret_scan, sharding, web_archive)
from roomsense.llm.common import corpus_table


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    docs = corpus_table(spark, tables, "documents")
    return near_duplicates.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over 24 shards of equal row counts."""
    docs = corpus_table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_documents(slim, content=("doc_id", "size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts, dropped lines and a digest of the remaining text of every document."""
    docs = corpus_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from every document as parts of repeated passages, and a digest of the rest."""
    docs = corpus_table(spark, tables, "documents").select("doc_id", "text")
    return passage_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_web_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to web archives and read back, with digests and revisits."""
    pages = corpus_table(spark, tables, "pages")
    return web_archive.archived_pages(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items they come from."""
    found = decontamination.contaminated_documents(corpus_table(spark, tables, "documents"),
                                                   corpus_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics, likelihood-ratio score and verdict of every document."""
    judged = quality_rules.judge_documents(
        corpus_table(spark, tables, "documents"),
        quality_rules.trusted_documents(corpus_table(spark, tables, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A sample of the documents whose tokens follow tempered source, language and topic shares."""
    return mixing.mix_documents(corpus_table(spark, tables, "documents")).drop("text_key")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, and how many look live or are copied examples.

    A source stands for an owner and each of its documents for a repository.
    """
    found = secret_scan.scan_secrets(corpus_table(spark, tables, "documents"),
                                 repository=F.col("doc_id"), owner=F.col("source"))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def is_kind(kind: str) -> Callable[[Column], Column]:
        return lambda x: x["kind"] == kind

    base = F.filter("spans", lambda x: x["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *[count(is_kind(kind)).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.joined_spans(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.col("spans")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"), count(lambda x: ~x["live"]).alias("n_examples"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(corpus_table(spark, tables, "pages")).select(
        "page_id", "url", "text", "n_chars")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents; a tenth, by a checksum of the id, is held out of training."""
    docs = corpus_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return language_model.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
