"""Quality rules: text statistics and a likelihood ratio of trusted text to the corpus.

Words and pairs of neighbouring words are hashed into a fixed number of buckets.
A document's score is the mean log ratio of its buckets' frequencies in trusted
documents and in the whole corpus, so its length does not matter.  Documents are
judged by the scores that trusted documents reach themselves.  A text is never
scored with counts that it was part of: trusted texts are dealt into folds, copies
together, and a fold's texts are scored with the counts of the others.  Thus a
verdict doesn't depend on how large the corpus is or how often a text is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import rows_of_texts, shingle_hashes, split_words, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
BUCKETS = 1 << 17
FOLDS = 5
# A bucket counts only if its trusted documents are more than so many standard deviations from what is expected.
CHANCE = 2.0
# So many documents are added to both the trusted and the expected ones.
PRIOR = 2.0
# The share of the trusted frequencies in the mixture that is compared with the corpus; the rest bounds the ratio.
MIXED = 0.999
# Of trusted documents, so large a share scores below what is kept.
REJECTED = 0.01


def without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _shift(how: str, value: Column, bits: Column) -> Column:
    return F.call_function(how, value, bits)


def covered_by_repeats(hashes: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``size`` words that a text holds at least twice.

    Each window's hash gives way to its position in the low bits, so that one
    plain sort brings equal windows together and keeps where they start.
    """
    n = F.size(hashes)
    bits = F.length(F.bin(n))
    mask = _shift("shiftleft", F.lit(1).cast("long"), bits) - 1

    packed = F.sort_array(F.transform(hashes, lambda h, i: _shift("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
    # Equal neighbours in the sorted array; each pair names both of its starts.
    pairs = F.filter(F.zip_with(packed, F.slice(packed, 2, F.greatest(n, F.lit(1))),
                                lambda a, b: F.when(_shift("shiftright", a, bits) == _shift("shiftright", b, bits),
                                                    F.array(a.bitwiseAND(mask), b.bitwiseAND(mask)))),
                     lambda x: x.isNotNull())
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    total = F.aggregate(starts, none, lambda s, at: F.struct(
        (s["n"] + at + size - F.greatest(s["end"], at)).alias("n"), (at + size).alias("end")))
    return F.when(F.size(F.array_distinct(hashes)) == n, F.lit(0).cast("long")).otherwise(total["n"])


def buckets_of(words: Column, buckets: int) -> Column:
    """The buckets of all words and of all pairs of neighbours."""
    bucket = lambda *w: F.pmod(F.xxhash64(*w), F.lit(buckets)).cast("int")
    n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.concat(F.transform(words, lambda a: bucket(a)),
                    F.zip_with(F.slice(words, 1, n_pairs), F.slice(words, 2, n_pairs), lambda a, b: bucket(a, b)))


def fold_of(text_key: Column) -> Column:
    return F.pmod(text_key, F.lit(FOLDS)).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, weights)``: each bucket's log ratio of trusted to corpus frequency, for texts of every fold.

    ``trusted`` names the trusted documents by ``doc_id``; all words of all
    documents are counted, once a document, as one that repeats a word is no
    evidence about others.  There are at most ``buckets`` rows.
    """
    # Both sides grow with the corpus, so this is a merge join at every size.
    marked = docs.select("doc_id", "text").join(
        trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True)).hint("merge"), "doc_id", "left")
    folds = [f"t{k}" for k in range(FOLDS)]
    counts = (marked.select(F.when(F.col("is_trusted"), fold_of(F.xxhash64("text"))).alias("fold"),
                            split_words(F.col("text")).alias("words"))
              .select("fold", F.explode(F.array_distinct(buckets_of(F.col("words"), buckets))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.count_if(F.col("fold") == k).alias(t) for k, t in enumerate(folds)]))
    counts = stored(counts, "buckets")
    totals = counts.agg(F.sum("n").alias("all_n"), *[F.sum(t).alias(f"all_{t}") for t in folds])

    def weight(own: str) -> Column:
        others = [t for t in folds if t != own]
        found = sum((F.col(t) for t in others), F.lit(0.0))
        expected = F.col("n") * sum((F.col(f"all_{t}") for t in others), F.lit(0.0)) / F.col("all_n")
        ratio = F.log(MIXED * (found + PRIOR) / (expected + PRIOR) + 1 - MIXED)
        return F.when(F.abs(found - expected) > CHANCE * F.sqrt(expected + 1), ratio).otherwise(0.0)
    return counts.join(F.broadcast(totals)).select("bucket", F.array(*[weight(t) for t in folds]).alias("weights"))


def lowest_trusted_score(judged: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the score (``least``) below which trusted documents hardly fall.

    Null if there are too few trusted documents to tell.
    """
    own = judged.where("not base_failed").join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")
    # Rounded scores take few values, so the exact percentile needs little memory.
    return own.agg(F.when(F.count("score") * REJECTED >= 1, F.percentile(F.round("score", 4), REJECTED)).alias("least"))


def judge_documents(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Statistics, score and verdict (``kept``) of every document.

    Rows equal in ``doc_id`` and text are judged once; ``text_key`` tells texts
    of one id apart.  A text without words has no score and fails the base
    rules.  If only a few documents are trusted, the base rules alone decide.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    staged = docs.select("doc_id", text.alias("text"), F.xxhash64("text").alias("text_key"))
    staged = staged.select(
        "doc_id", "text_key", split_words(F.col("text")).alias("words"),
        (F.length("text") - without(F.col("text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        without(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"), lines.alias("lines"))
    staged = staged.select(
        "doc_id", "text_key", "words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        shingle_hashes(F.col("words"), REPEAT_WINDOW).alias("windows"))
    stats = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    staged = staged.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), *stats[:3],
                           covered_by_repeats(F.col("windows")).alias(stats[3]),
                           buckets_of(F.col("words"), buckets).alias("buckets"))
    weights = bucket_weights(docs, trusted, buckets)
    scored = (staged.select("doc_id", "text_key", "n_words", *stats, F.explode_outer("buckets").alias("bucket"))
              .join(F.broadcast(weights), "bucket", "left")
              .groupBy("doc_id", "text_key").agg(
                  F.avg(F.get("weights", fold_of(F.col("text_key")))).alias("score"),
                  *[F.max(c).alias(c) for c in ["n_words", *stats]]))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    judged = stored(scored.select("doc_id", "text_key", "n_words", *stats, failed.alias("base_failed"), "score"), "scores")
    good = F.round("score", 4) >= F.col("least")
    return judged.join(F.broadcast(lowest_trusted_score(judged, trusted))).select(
        *judged.columns, (~F.col("base_failed") & F.coalesce(good, F.lit(True))).alias("kept"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The labelled documents of good quality that are not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`judge_documents` rejects."""
    return rows_of_texts(docs, judge_documents(docs, trusted).where("kept"))
