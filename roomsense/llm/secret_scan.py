"""Finding credentials in texts and telling live ones from copied examples.

Candidates are matched by pattern.  Across the whole corpus, each candidate
value is then counted by the distinct repositories and owners that hold it: a
value seen in many repositories or with many owners is a widely copied example,
one that few hold looks like a live credential, even if it was copied once or
twice.  Both are reported, with their mark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.common import join_texts, stored

# Kind, pattern, group that holds the secret value, least length of that group.
PATTERNS = [
    ("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
    ("opaque", "(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24),
]
BASE_KINDS = ("assign", "access", "hex")
# A value in more repositories, or with more owners, is a widely copied example.
MAX_REPOSITORIES, MAX_OWNERS = 10, 5


def candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, repository, owner, rank, kind, start, end, value)`` of all matches.

    Positions count code points.  They follow from the lengths of the matches
    and of the text between them, summed over each document's matches.
    """
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        hit = docs.where(F.col("text").rlike(pattern))
        parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                             F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                             F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"))
        rows = hit.select("doc_id", "text_key", "repository", "owner", F.posexplode(parts).alias("at", "x")).where(
            "x.match is not null")
        found.append(rows.select("doc_id", "text_key", "repository", "owner", F.lit(rank).alias("rank"),
                                 F.lit(kind).alias("kind"), "at", F.length("x.gap").alias("gap"),
                                 F.length("x.match").alias("width"), F.col("x.value").alias("value"),
                                 (F.length("x.value") >= least).alias("fits")))
    so_far = Window.partitionBy("doc_id", "text_key", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("width")).over(so_far)
    return (reduce(DataFrame.union, found).withColumn("end", end).where("fits")
            .select("doc_id", "text_key", "repository", "owner", "rank", "kind",
                    (F.col("end") - F.col("width")).alias("start"), "end", F.xxhash64("value").alias("value")))


def ownership(found: DataFrame) -> DataFrame:
    """``(value, n_repositories, n_owners)``; each level is summed before it is shuffled."""
    return (found.select("value", "owner", "repository").distinct()
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners")))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, max_repositories: int = MAX_REPOSITORIES,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """``(doc_id, text_key, spans)`` of every document.

    ``spans`` is an array of (start, rank, kind, end, live), sorted; ``live``
    marks values held by at most ``max_repositories`` repositories and
    ``max_owners`` owners.  Null repositories and owners count as one each.  Rows equal in ``doc_id`` and text are scanned
    once; null and empty texts have no spans.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"),
                        repository.alias("repository"), owner.alias("owner"))
    once = keyed.select("doc_id", "text_key").distinct()
    found = stored(candidates(keyed), "candidates")
    judged = found.join(ownership(found), "value").withColumn(
        "live", (F.col("n_repositories") <= max_repositories) & (F.col("n_owners") <= max_owners))
    spans = (judged.groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end", "live"))).alias("spans")))
    return join_texts(once, spans).select(
        "doc_id", "text_key", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"),
                                                                 x["end"].cast("string"))), ",")
