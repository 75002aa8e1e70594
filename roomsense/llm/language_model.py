"""Scoring texts with a causal self-attention model over subword ids.

The model learns from the training documents in three passes.  Word counts over
all of them give the subword counts: the most frequent subwords become symbols
of their own, the others share one symbol and are told apart by frequency.  Then
all neighbouring symbols are counted, and the attention layer is trained on
windows of every document, in parallel tasks whose weights are averaged.

A word's probability is a weighted mean of what the attention model gives its
subwords and of its share of all training words.  Every text also gets a plain
unigram score from the same word counts.  The most frequent words'
counts travel with the tasks; the others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm import attention_model as net
from roomsense.llm.common import join_texts, stored

N_SYMBOLS = 512
# So many of the most frequent words travel with the tasks: some 15 MB in memory.
FREQUENT_WORDS = 100_000
ROUNDS, BATCH, RATE = 3, 64, 0.01
CACHED_WORDS = 200_000
# Texts are handled together up to so many characters, which bounds a task's memory.
CHUNK = 1 << 20
# What the attention model counts for in the probability of a word.
ATTENTION_SHARE = 0.5
# A piece is a word with the blank before it; what exceeds 64 characters is cut.
SPLIT_PATTERN = " ?[^ ]{1,64}"


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class Subwords:
    """Cuts words into subword ids, by the lines of a byte-pair rank file."""

    def __init__(self, ranks: bytes):
        import base64

        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.begins = np.zeros(len(table), bool)
        self.begins[[rank for piece, rank in table.items() if piece.startswith(b" ")]] = True

    def cut(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after the other, and the place of each word's first."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each different word is cut once.
        which, kinds = pd.factorize(np.array(words, object))
        ids = self.encoding.encode_to_numpy((b" " + b" ".join(kinds)).decode("utf-8", "replace"))
        begins = np.flatnonzero(self.begins[ids])
        sizes = np.diff(begins, append=len(ids))[which]
        places = np.cumsum(sizes) - sizes
        return ids[np.repeat(begins[which] - places, sizes) + np.arange(sizes.sum())], places


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


@lru_cache(maxsize=1)
def subwords_of(ranks: bytes) -> Subwords:
    """One for all tasks of a worker: loading the ranks takes a while."""
    return Subwords(ranks)


def chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time."""
    part, held = [], 0
    for text in texts:
        part.append(words_of(text))
        held += len(text or "")
        if held >= CHUNK:
            yield part
            part, held = [], 0
    if part:
        yield part


class Symbols:
    """Turns texts into the model's symbols."""

    def __init__(self, ranks: bytes, symbol: np.ndarray, spread: np.ndarray):
        """``symbol`` and ``spread`` by subword id: its symbol, and its log share of that symbol."""
        self.subwords, self.symbol, self.spread = subwords_of(ranks), symbol, spread

    def line(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts' symbols in one line, an end mark after each text.

        Also every symbol's log share, the places where tokens begin, and the
        places of the end marks.
        """
        ids, begins = self.subwords.cut([word for words in texts for word in words])
        n_words = np.cumsum([len(words) for words in texts], dtype=np.int64)
        ends = np.append(begins, len(ids))[n_words]
        marks = np.arange(len(texts))
        tokens = np.insert(begins, n_words, ends) + np.repeat(marks, np.diff(n_words, prepend=0) + 1)
        return (np.insert(self.symbol[ids], ends, N_SYMBOLS - 1), np.insert(self.spread[ids], ends, 0.0), tokens,
                ends + marks)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts of ``docs``; each task adds up its own words first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def rows() -> Iterator[pd.DataFrame]:
            items = list(counts.items())
            counts.clear()
            for at in range(0, len(items), 50_000):
                words, numbers = zip(*items[at:at + 50_000])
                yield pd.DataFrame({"word": words, "n": numbers})

        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) > CACHED_WORDS:
                    yield from rows()
        yield from rows()

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def subword_counts(words: DataFrame, ranks) -> np.ndarray:
    """How often each subword id occurs in words counted as ``(word, n)``."""
    size = len(ranks.value.splitlines())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, total = subwords_of(ranks.value), np.zeros(size, np.int64)
        for batch in batches:
            ids, begins = subwords.cut(list(batch["word"]))
            times = np.repeat(batch["n"].to_numpy(), np.diff(begins, append=len(ids)))
            total += np.bincount(ids, times, size).astype(np.int64)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"id": at, "n": total[at]})

    rows = words.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    out = np.zeros(size, np.int64)
    for k, n in rows:
        out[k] = n
    return out


def symbol_table(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and log share by subword id; one symbol is for the rare ids, the last for the end."""
    symbol = np.full(len(counts), N_SYMBOLS - 2, np.uint16)
    top = np.argsort(-counts, kind="stable")[:N_SYMBOLS - 2]
    symbol[top] = np.arange(len(top))
    rare = np.where(symbol == N_SYMBOLS - 2, counts + 0.1, 0)
    spread = np.zeros(len(counts))
    np.log(rare / max(rare.sum(), 0.1), out=spread, where=rare > 0)
    return symbol, spread


def train(docs: DataFrame, ranks, table) -> tuple[dict[str, np.ndarray], np.ndarray, tuple]:
    """The attention layer's weights, the log bigram table and its two levels, learned from ``docs``."""
    spark = docs.sparkSession
    length = net.WINDOW + 1

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, pairs = Symbols(ranks.value, *table.value), np.zeros(N_SYMBOLS ** 2, np.int64)
        for texts in (part for batch in batches for part in chunks(batch["text"])):
            line = symbols.line(texts)[0]
            # All texts in one line, short ones and the ends of long ones included.
            n_windows = -(-len(line) // net.WINDOW)
            padded = np.full(n_windows * net.WINDOW + 1, N_SYMBOLS - 1, np.uint16)
            padded[1:len(line) + 1] = line
            pairs += np.bincount(padded[:len(line)].astype(np.int64) * N_SYMBOLS + padded[1:len(line) + 1],
                                 minlength=N_SYMBOLS ** 2)
            windows = [padded[at:at + length].tobytes() for at in range(0, len(line), net.WINDOW)]
            yield pd.DataFrame({"pair": [-1 - k % ROUNDS for k in range(len(windows))], "n": 0, "window": windows})
        at = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": at, "n": pairs[at], "window": None})

    prepared = stored(docs.select("text").mapInPandas(prepare, "pair long, n long, window binary"), "windows")
    pairs = np.zeros(N_SYMBOLS ** 2)
    for k, n in prepared.where("pair >= 0").groupBy("pair").agg(F.sum("n")).collect():
        pairs[k] = n
    pairs = pairs.reshape(N_SYMBOLS, -1)
    single = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * N_SYMBOLS)
    bigram = np.log((pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)).astype(np.float32)

    weights, levels = net.initial(N_SYMBOLS), net.two_levels(bigram)
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast((net.flat(weights), bigram, levels))

        def fit(batches: Iterator[pd.DataFrame], start=start, rate=RATE / (1 + turn)) -> Iterator[pd.DataFrame]:
            first, pairs, parts = start.value
            trainer = net.Trainer(net.shaped(first, N_SYMBOLS), pairs, rate, parts)
            for batch in batches:
                rows = np.frombuffer(b"".join(batch["window"]), np.uint16).reshape(-1, length).astype(np.int64)
                rows = rows[np.random.default_rng(len(rows)).permutation(len(rows))]
                for at in range(0, len(rows), BATCH):
                    trainer.step(rows[at:at + BATCH])
            if trainer.steps:
                yield pd.DataFrame({"steps": [trainer.steps], "weights": [net.flat(trainer.w)]})

        # Every round has its own share of the windows.
        fitted = prepared.where(F.col("pair") == -1 - turn).select("window").mapInPandas(fit, "steps long, weights array<float>")
        mean = (fitted.select("steps", F.posexplode("weights").alias("at", "w")).groupBy("at")
                .agg((F.sum(F.col("w") * F.col("steps")) / F.sum("steps")).alias("w")).collect())
        if mean:
            weights = net.shaped(np.array([w for _, w in sorted(mean)], np.float32), N_SYMBOLS)
    return weights, bigram, levels


def frequent_counts(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: as many as fit in ``most`` without parting equal ones.

    The cut-off comes from the number of words for each count, so no more than
    ``most`` rows ever leave the executors.
    """
    down_to = Window.orderBy(F.desc("n"))
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    least = sizes.withColumn("above", F.sum("words").over(down_to)).where(F.col("above") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.lit(least is not None) & (F.col("n") >= F.lit(least or 0))).select("word", "n")


def score_documents(docs: DataFrame, is_training: Column, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, text_key, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    ``is_training`` marks the rows to learn from.  ``tokenizer`` is a byte-pair
    rank file; the default lies in the folder named by ``TOKENIZER_DIR``.
    A text's tokens are its words and one end.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of smoothed word frequencies.
    Null and empty texts are one end.  Rows equal in ``doc_id`` and text are
    scored once.  Without any training rows all counts are 0.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    training = docs.where(is_training).select("text")
    counts = stored(word_counts(training), "word-counts")
    n_words, n_kinds = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    n_ends = training.count()
    total = (n_words or 0) + n_ends
    divisor = total + 0.1 * (n_kinds + (n_ends > 0) + 1)
    frequent = context.broadcast({bytes(w): n for w, n in frequent_counts(counts, FREQUENT_WORDS).collect()})
    table = context.broadcast(symbol_table(subword_counts(counts, ranks)))
    model = context.broadcast(train(training, ranks, table))

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<binary>, attention array<double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        symbols, (weights, bigram, levels) = Symbols(ranks.value, *table.value), model.value
        logs = {w: math.log10((n + 0.1) / divisor) for w, n in frequent.value.items()}
        end = math.log10((n_ends + 0.1) / divisor)
        for batch in batches:
            parts = []
            for texts in chunks(batch):
                line, spread, tokens, ends = symbols.line(texts)
                found = net.log_probabilities(weights, bigram, np.split(line, ends[:-1] + 1), levels=levels) + spread
                attention = np.add.reduceat(found, tokens) / math.log(10)
                plain = np.array([x for words in texts for x in (*[logs.get(w, math.nan) for w in words], end)])
                # Rare words are left to the join, which knows their counts.
                rare = np.isnan(plain)
                both = np.where(rare, 0.0, np.log10(
                    ATTENTION_SHARE * 10 ** attention + (1 - ATTENTION_SHARE) * 10 ** plain))
                sizes = np.array([len(words) + 1 for words in texts])
                begins = np.cumsum(sizes) - sizes
                n_rare = np.add.reduceat(rare.astype(np.int64), begins)
                parts.append(pd.DataFrame({
                    "n_tokens": sizes, "n_known": sizes - n_rare - (n_ends == 0),
                    "base": np.add.reduceat(np.where(rare, 0.0, plain), begins), "score": np.add.reduceat(both, begins),
                    "rare": [[words[k] for k in np.flatnonzero(rare[b:b + len(words)])] for words, b in zip(texts, begins)],
                    "attention": np.split(attention[rare], np.cumsum(n_rare)[:-1])}))
            yield pd.concat(parts) if parts else pd.DataFrame(
                columns=["n_tokens", "n_known", "base", "score", "rare", "attention"])

    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), scored(F.col("text")).alias("s"))
                  .select("doc_id", "text_key", "s.*"), "scored").dropDuplicates(["doc_id", "text_key"])
    share = (F.coalesce("n", F.lit(0)) + 0.1) / divisor
    words = F.inline(F.arrays_zip(F.col("rare").alias("word"), "attention"))
    rest = (rows.select("doc_id", "text_key", words).join(counts, "word", "left")
            .groupBy("doc_id", "text_key").agg(
                F.count("n").alias("more_known"), F.sum(F.log10(share)).alias("more"),
                F.sum(F.log10(ATTENTION_SHARE * F.pow(F.lit(10.0), "attention") + (1 - ATTENTION_SHARE) * share))
                .alias("more_score")))
    return join_texts(rows, rest).select(
        "doc_id", "text_key", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
