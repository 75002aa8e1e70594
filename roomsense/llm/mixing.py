"""Mixing sources to target weights by iterative proportional fitting.

Token counts by source, language and topic are raked until their sums over
each of the three match the target shares.  The ratio of raked to actual
tokens gives every cell a sampling rate; rates are scaled together so that the
expected sample has the wished share of all tokens.  Documents are then drawn by
a hash of their id.  A rate above 1 repeats a cell's documents: 2.3 gives each
twice and three in ten of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import split_words, stored

MARGINS = ("source", "lang", "topic")
# Default targets are natural shares raised to this power: below 1, small groups gain.
TEMPER = 0.7
KEEP_SHARE = 0.7
TOLERANCE, MAX_SWEEPS = 1e-3, 25
SEED = 3
# Topics by the first pattern found in a text; all others are prose.
TOPICS = {
    "legal": "(?i)\\blicen[sc]ed?\\b|\\bcopyright\\b",
    "tables": " \\| [^\\n]+ \\| ",
    "data": "[0-9]{5,}|[0-9]+\\.[0-9]+\\.[0-9]+",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS, other: str = "prose") -> Column:
    topic = F.lit(other)
    for name, pattern in reversed(topics.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def tempered(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """``(margin, target)``: natural token shares raised to ``power``, summing to 1."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("t"))
    total = F.broadcast(raised.agg(F.sum("t").alias("all")))
    return raised.join(total).select(margin, (F.col("t") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, whose sums over every margin match the targets.

    Values that a target table lacks get weight 0.  Stops when no margin is off
    by more than ``TOLERANCE`` of its target, or after ``MAX_SWEEPS``.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for sweep in range(MAX_SWEEPS):
        off = []
        for margin, target in targets.items():
            sums = (cells.groupBy(margin).agg(F.sum("weight").alias("sum")).join(target, margin, "left")
                    .select(margin, F.when(F.col("sum") > 0, F.coalesce("target", F.lit(0.0)) / F.col("sum"))
                            .otherwise(0.0).alias("factor")))
            cells = cells.drop(f"{margin}_off").join(sums, margin).withColumns({
                "weight": F.col("weight") * F.col("factor"), f"{margin}_off": F.abs(F.col("factor") - 1)}).drop("factor")
            off.append(F.max(F.when(F.col("weight") > 0, F.col(f"{margin}_off"))))
        cells = stored(cells, "raked")
        if max((x or 0.0 for x in cells.agg(*[o.alias(f"o{k}") for k, o in enumerate(off)]).first()),
               default=0.0) <= TOLERANCE:
            break
    return cells.drop(*[f"{m}_off" for m in targets])


def sampling_rates(cells: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``cells`` with ``rate``: proportional to weight per token, and above 1 where a cell has to be repeated.

    The expected sample holds ``keep_share`` of all tokens.
    """
    tokens, weight = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = keep_share * tokens / weight if weight else 0.0
    return cells.withColumn("rate", F.col("weight") / F.col("tokens") * scale)


def margins_of(docs: DataFrame, topic: Column | None = None) -> dict[str, Column]:
    """Source, language and topic of each of ``docs``; null ones count as the empty name."""
    name = lambda c: F.coalesce(docs[c].cast("string"), F.lit(""))
    return {"source": name("source"), "lang": name("lang"),
            "topic": topic_of(F.coalesce(docs["text"], F.lit(""))) if topic is None else topic}


def cell_rates(rows: DataFrame, targets: dict[str, DataFrame] | None, keep_share: float) -> DataFrame:
    """The margins and ``rate`` of every cell of ``rows``, which have the margins and ``n_tokens``."""
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    wished = {m: (targets or {}).get(m) for m in MARGINS}
    wished = {m: stored(tempered(cells, m) if t is None else t, "targets") for m, t in wished.items()}
    return sampling_rates(rake(cells, wished), keep_share).select(*MARGINS, "rate")


def drawn(rows: DataFrame, text_key: Column, seed: int, rate: str = "rate") -> DataFrame:
    """Each of ``rows`` as often as its column ``rate`` says; the fraction is drawn by id and text."""
    draw = F.pmod(F.xxhash64("doc_id", text_key, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor(rate)
    copies = (whole + (draw < F.col(rate) - whole).cast("int")).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")


def weighed(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """``(doc_id, text_key, source, lang, topic, n_tokens)`` of all rows."""
    return stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), *[c.alias(m) for m, c in margins_of(docs, topic).items()],
        F.greatest(F.size(split_words(F.coalesce("text", F.lit("")))), F.lit(1)).cast("long").alias("n_tokens")),
        "weighed")


def mix_documents(docs: DataFrame, topic: Column | None = None, targets: dict[str, DataFrame] | None = None,
                  keep_share: float = KEEP_SHARE, seed: int = SEED) -> DataFrame:
    """The sampled documents: ``doc_id``, ``text_key``, the margins, ``n_tokens`` and ``rate``.

    ``targets`` maps source, lang or topic to a table of shares (columns named
    like the margin, and ``target``); margins left out are tempered.  Null
    margins count as the empty name.  Texts without words weigh one token.
    Rows equal in id and text share one draw.  A document with a rate above 1
    comes in several equal rows.
    """
    rows = weighed(docs, topic)
    rates = cell_rates(rows, targets, keep_share)
    return drawn(rows.join(rates, list(MARGINS)), F.col("text_key"), seed).select(
        "doc_id", "text_key", *MARGINS, "n_tokens", "rate")


def sample_documents(docs: DataFrame, keep_share: float = KEEP_SHARE, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`mix_documents` draws, as often as it draws them."""
    rates = cell_rates(weighed(docs), None, keep_share).withColumnsRenamed({m: f"_{m}" for m in MARGINS})
    own = docs.withColumns({f"_own_{m}": c for m, c in margins_of(docs).items()})
    same = [own[f"_own_{m}"] == rates[f"_{m}"] for m in MARGINS]
    rated = own.join(rates, same).select(*[own[c] for c in docs.columns], rates["rate"].alias("_rate"))
    return drawn(rated, F.xxhash64("text"), seed, "_rate").select(*docs.columns)
