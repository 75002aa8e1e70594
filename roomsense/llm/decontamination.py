"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is a set of windows of ``window`` words.  A window can only
occur in a document that holds all of its word shingles, so it is enough to
join its rarest one: with shingles ordered by their corpus frequency, that is
the whole necessary prefix.  Candidates that cannot fit by position or length
are left out, and the words around each shared shingle are then compared one
by one, so every reported window occurs exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import ascii_lower, join_texts, rows_of_texts, shingle_hashes, split_words, stored

WINDOW = 10
SHINGLE = 4
# Everything in ASCII but digits and small letters parts words.
SEPARATORS = "\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F"
# Document shingles are first held against this many presence bits, 64 in a row: at most 16,384 rows.
FILTER_BITS = 1 << 20


def normal_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _around(words: Column, at: Column, shingle: Column, window: int) -> list[Column]:
    """The words before a shingle at ``at``, nearest first, and those after it, as far as a window reaches."""
    reach = F.lit(window) - shingle
    before = F.reverse(F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, reach)))
    return [before.alias("before"), F.slice(words, at + shingle + 1, reach).alias("after")]


def _agreeing(a: Column, b: Column) -> Column:
    """How many words two arrays share from their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def item_shingles(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item, item_ids, words, width, shingle, at, hash)``: all shingles of all different items.

    Items of fewer than ``window`` words are one window of their own width.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              normal_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
             .select(F.sha2(F.concat_ws(" ", "words"), 256).alias("item"), "item_ids", "words",
                     F.least(F.size("words"), F.lit(window)).alias("width")))
    by_size = [items.where(F.least("width", F.lit(SHINGLE)) == size)
               .select("*", F.lit(size).alias("shingle"),
                       F.posexplode(shingle_hashes(F.col("words"), size)).alias("at", "hash"))
               for size in range(1, SHINGLE + 1)]
    return reduce(DataFrame.union, by_size)


def document_candidates(docs: DataFrame, shingles: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places in documents whose shingle may be an item's, with the words around them."""
    presence = F.broadcast(
        shingles.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit")).distinct()
        .groupBy(F.floor(F.col("bit") / 64).cast("long").alias("row"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")))
             .alias("bits")))
    # Items of fewer than four words are rare; only shingle sizes that occur cost a pass.
    sizes = sorted(r[0] for r in shingles.select("shingle").distinct().collect())
    passes = []
    for size in sizes or [SHINGLE]:
        places = (docs.select("doc_id", "text_key", "words",
                              F.posexplode(shingle_hashes(F.col("words"), size)).alias("at", "hash"))
                  .withColumn("bit", F.pmod("hash", F.lit(FILTER_BITS))))
        near = places.join(presence, F.floor(F.col("bit") / 64) == F.col("row")).where(
            F.call_function("shiftright", F.col("bits"), (F.col("bit") % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
        passes.append(near.select("doc_id", "text_key", "at", "hash", F.lit(size).alias("shingle"),
                                  *_around(F.col("words"), F.col("at"), F.lit(size), window)))
    return reduce(DataFrame.union, passes)


def necessary_shingles(shingles: DataFrame, places: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rarest shingle of every item window, each shingle of an item once."""
    frequency = places.groupBy("hash", "shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(frequency, ["hash", "shingle"], "left").fillna(0, ["n"])
    # A shingle lies in the windows that start up to (width - shingle) words before it.
    starts = F.sequence(F.greatest(F.col("at") + F.col("shingle") - F.col("width"), F.lit(0)),
                        F.least(F.col("at"), F.size("words") - F.col("width")))
    chosen = (ranked.select("item", F.explode(starts).alias("start"), "n", "hash", "at")
              .groupBy("item", "start").agg(F.min(F.struct("n", "hash", "at")).alias("rarest"))
              .where("rarest.n > 0").select("item", F.col("rarest.at").alias("at")).distinct())
    return shingles.join(chosen, ["item", "at"]).select(
        "item", "hash", "shingle", "width", *[c.alias(f"item_{n}") for n, c in zip(
            ("before", "after"), _around(F.col("words"), F.col("at"), F.col("shingle"), window))])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, item_ids)`` of every document.

    ``n_hit`` counts the document's words inside any occurrence of an item
    window, ``item_ids`` lists the items with such windows, sorted as text.
    Rows equal in ``doc_id`` and text are examined once; ``text_key`` tells
    texts of one id apart.  Null texts have no words; an item without an id
    counts for hits but cannot be listed.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), normal_words(F.col("text")).alias("words"))
    shingles = stored(item_shingles(benchmark, window), "item-shingles")
    places = stored(document_candidates(words, shingles, window), "places")
    needed = necessary_shingles(shingles, places, window)
    n_before = _agreeing(F.col("before"), F.col("item_before"))
    n_after = _agreeing(F.col("after"), F.col("item_after"))
    found = (places.join(needed, ["hash", "shingle"])
             .where(F.size("before") + F.col("shingle") + F.size("after") >= F.col("width"))
             .select("doc_id", "text_key", "item", "width", (F.col("at") - n_before).alias("first"),
                     (F.col("at") + F.col("shingle") + n_after).alias("end"))
             .where("end - first >= width"))
    found = stored(found, "matches")
    spans = found.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    hit = F.aggregate("spans", none, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["first"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end")))["n"]
    names = shingles.select("item", F.explode("item_ids").alias("item_id")).distinct()
    listed = (found.select("doc_id", "text_key", "item").distinct().join(names, "item")
              .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    per_doc = join_texts(spans.select("doc_id", "text_key", hit.alias("n_hit")), listed)
    every = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words")).distinct()
    return join_texts(every, per_doc).select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a window of any benchmark item."""
    bad = contaminated_documents(docs, benchmark, window).where("n_hit > 0")
    return rows_of_texts(docs, bad, "left_anti")
