"""Spelling variants: words one edit apart, each led to its most frequent form.

Permuterm search.  A word is closed with a mark and turned around every letter,
so that an edited letter comes last and what the two spellings share is one
prefix.  Sorting the turned words brings each such prefix together: words that
differ in the letter after it, and the word that has no letter there.  Such a
range holds at most one word for every letter of the alphabet, however often
the words occur, so reading the ranges never gathers a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.common import ascii_lower, split_words, stored

LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
END = "\u0000"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z in lower case; none for null."""
    return split_words(ascii_lower(text), f"^{LETTERS}")


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words (column ``word``, one row an occurrence) that are long and frequent enough."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _turned(words: DataFrame) -> DataFrame:
    """Every word under what is left of it around each letter and around each gap between letters.

    ``skips`` tells that a letter is left out.  Leaving out any letter of a run
    such as ``ll`` gives the same shorter word, so only the run's last letter
    ``shortens`` it.
    """
    size, word = F.length("word"), F.col("word")
    tail = lambda at: F.substring(word, at, size)
    head = lambda at: F.substring(word, F.lit(1), at)
    letters = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(tail(i + 1), F.lit(END), head(i - 1)).alias("prefix"), F.lit(True).alias("skips"),
        (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1))).alias("shortens")))
    gaps = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(
        F.concat(tail(i), F.lit(END), head(i - 1)).alias("prefix"), F.lit(False).alias("skips"),
        F.lit(False).alias("shortens")))
    return words.select("word", "n", F.inline(F.concat(letters, gaps)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` of the words that have others one edit away.

    ``words`` holds distinct words with their counts ``n``.  ``best`` is the most
    frequent near word as ``(rank, word)`` with ``rank = -n``; of equally
    frequent ones the first in code-point order.
    """
    of_prefix = Window.partitionBy("prefix")
    # Words that skip a letter come first, the most frequent of them leading.
    ranked = of_prefix.orderBy(F.col("skips").desc(), "own").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    marked = _turned(words).select("prefix", "skips", "shortens", F.struct((-F.col("n")).alias("rank"), "word").alias("own"))
    read = marked.select(
        "skips", "shortens", "own", F.count(F.lit(1)).over(ranked).alias("size"),
        F.first("own").over(ranked).alias("first"), F.nth_value("own", 2).over(ranked).alias("second"),
        F.count_if("skips").over(ranked).alias("n_skip"), F.count_if("shortens").over(ranked).alias("n_shorten"),
        F.min(F.when(~F.col("skips"), F.col("own"))).over(ranked).alias("shorter"),
        F.min(F.when(F.col("shortens"), F.col("own"))).over(ranked).alias("longer")).where("size > 1")
    replaced = F.when(F.col("n_skip") > 1, F.when(F.col("own") == F.col("first"), F.col("second")).otherwise(F.col("first")))
    shorter = F.when(F.col("shortens"), F.col("shorter"))
    found = read.select(
        F.col("own.word").alias("word"),
        F.when(F.col("skips"), F.col("n_skip") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
        .otherwise(F.col("n_shorten")).alias("near"),
        F.when(F.col("skips"), F.least(replaced, shorter)).otherwise(F.col("longer")).alias("best"))
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)``: the form at the end of every chain.

    Each round doubles the steps a word has followed.  Counts grow at every
    step, so chains are short and the rounds few.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        further = reached.join(onward, F.col("root") == F.col("_at"), "left")
        if further.where(F.col("_next").isNotNull()).isEmpty():
            return reached
        reached = stored(further.select("word", F.coalesce("_next", "root").alias("root")), "forms")


def group_spellings(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every row of ``words``.

    ``words`` holds distinct words (``word``) and their counts (``n``).  Two words
    are near if one inserted, deleted or replaced character tells them apart.  A
    word's form is its most frequent near word if that occurs at least
    ``form_ratio`` times as often (ties: the first in code-point order), and null
    otherwise; ``root`` is the last form reached from it, or the word itself.
    An empty table gives no rows; a null word is near to none.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    near = words.join(near_words(words.where("word is not null")), "word", "left")
    is_form = -F.col("best.rank") >= form_ratio * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(is_form, F.col("best.word")).alias("form"),
                                F.when(is_form, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
