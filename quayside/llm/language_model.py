"""How probable whole texts are, by word counts and by a log-bilinear neural model.

Tokens are the words of a text in lower case, then one end mark.  Word counts cover the whole
training collection and grow with it.  The neural model predicts the next token's class from
the tokens before it: each of the most frequent words is a class, and the other words share
classes by their last letters.  A word's share of its class follows from its count, so that
the probabilities of all words and of one unseen word add up to one.

The model learns from every training text once, in rounds: each task trains a copy on its
texts, and the copies' weighted mean starts the next round.

Words with at least a millionth of all tokens, so at most a million words, are sent to every
task.  The rarer ones are joined with their counts by Spark.

Null and empty texts hold the end mark alone.  Rows are scored one by one, so repeated rows
get equal scores.  Without training texts all words are equally unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import
from .log_bilinear import Parameters, Trainer, contexts, log_shares, new_parameters
from .tables import stored
from .textblocks import Block, mix, ranges, utf8

#: A word is sent to all tasks if its count is at least this part of all tokens.
FREQUENT = 1 << 20
#: Most frequent words with a class of their own, and classes of the other words.
OWN_CLASS, ENDINGS = 255, 256
#: The word number of the end mark.
END = 0
#: Sixteenths of the training texts that each round learns from, and its step size.
ROUNDS = ((0, 2, 0.1), (2, 4, 0.07), (4, 8, 0.05), (8, 16, 0.03))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Tokens:
    """The tokens of a block of texts; ``word`` numbers the distinct words, the end mark is last."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        block = Block(_LOWER[data], offsets)
        hashes = block.hashes(block.word_start, block.word_end)
        self.words, first, same, self.counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True)
        end = block.word_end[first]
        before = np.maximum(end - 2, block.word_start[first])
        letters = (block.data[before].astype(np.uint64) << np.uint64(8)) | block.data[end - 1]
        self.ending = (mix(letters) % np.uint64(ENDINGS)).astype(np.int64)
        text = np.repeat(np.arange(block.n), np.diff(block.words_at))
        self.word = np.full(len(same) + block.n, len(self.words))
        self.word[np.arange(len(same)) + text] = same
        #: Tokens of text i are ``at[i]:at[i + 1]``.
        self.at = block.words_at + np.arange(block.n + 1)
        self.first = np.arange(len(self.word)) - np.repeat(self.at[:-1], np.diff(self.at))


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, Tokens]]:
    data, offsets = utf8(column)
    for a, b in ranges(offsets, 1 << 21, 4000):
        yield a, b, Tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, ending, n``: how often every word, and the end mark, stands in all texts."""
    workers_can_import(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, tokens in _tokens(batch.column(0)):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(tokens.words.view(np.int64), END)), pa.array(np.append(tokens.ending, -1)),
                    pa.array(np.append(tokens.counts, b - a))], ["word", "ending", "n"])

    found = texts.select("text").mapInArrow(count, "word bigint, ending bigint, n bigint")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words in ascending order with counts and classes, and totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    #: Words with a class of their own, the end mark included.
    own: int
    tokens: int
    distinct: int
    #: What the counts of each class of endings add up to, the unseen word included.
    mass: np.ndarray
    shares: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each distinct word and the end mark; the count is -1 if not at hand."""
        words = np.append(tokens.words.view(np.int64), END)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        here = self.words[place] == words
        own = here & (self.classes[place] < self.own)
        return (np.where(here, self.counts[place], -1),
                np.where(own, self.classes[place], self.own + np.append(tokens.ending, 0)))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of stored word counts."""
    by_ending = {r["ending"]: (r["n"], r["words"]) for r in counts.groupBy("ending").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    tokens, distinct = (sum(x[k] for x in by_ending.values()) for k in (0, 1))
    table = counts.where((F.col("n") * FREQUENT >= tokens) | (F.col("word") == END)).select("word", "ending", "n").toArrow()
    word, ending, n = (table.column(k).to_numpy() for k in range(3))
    if not len(word):
        word, ending, n = np.array([END]), np.array([-1]), np.array([0])
    order = np.lexsort((word, -n, word != END))
    word, ending, n = word[order], ending[order], n[order].astype(np.int64)
    own = min(len(word), OWN_CLASS + 1)
    mass = np.array([sum(by_ending.get(k, (0, 0)) * np.array([1, 0.5])) + 0.5 for k in range(ENDINGS)])
    np.subtract.at(mass, ending[1:own], n[1:own] + 0.5)
    shares = np.concatenate((n[:own] + 0.5, mass))
    sort = np.argsort(word)
    return Vocabulary(word[sort], n[sort], np.arange(len(word))[sort], own, tokens, distinct, mass, shares / shares.sum())


def trained(texts: DataFrame, known: Vocabulary) -> Parameters:
    """A model that has learned from all ``texts``, which have the columns ``part`` (0 to 15) and ``text``."""
    workers_can_import(texts.sparkSession)
    model = new_parameters(known.shares)
    for start, end, rate in ROUNDS:
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, seen = Trainer(model, known.shares, rate), 0
            for batch in batches:
                for _, _, tokens in _tokens(batch.column(0)):
                    classes = known.look_up(tokens)[1][tokens.word]
                    trainer.learn(classes, contexts(classes, tokens.first))
                    seen += len(classes)
            if seen:
                flat = np.concatenate([v.ravel() for v in trainer.p.values()]).astype(float)
                # Whole numbers add up to the same sum in any order.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(flat) + 1)),
                    pa.array(np.append(np.rint(flat * 65536) * seen, seen).astype(np.int64))], ["place", "total"])

        rows = texts.where(F.col("part").between(start, end - 1)).select("text").mapInArrow(
            learn, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        if rows.num_rows:
            total = rows.column("total").to_numpy()[np.argsort(rows.column("place").to_numpy())]
            flat, at = (total[:-1] / (65536 * total[-1])).astype(np.float32), 0
            for name, value in model.items():
                model[name], at = flat[at:at + value.size].reshape(value.shape), at + value.size
    return model


def text_scores(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The scores are decimal logarithms of a text's probability, by the word counts of ``learned``
    and by the model trained on it; ``n_known`` counts tokens that occur there.
    """
    workers_can_import(docs.sparkSession)
    counts = stored(word_counts(learned), "word-counts")
    known = vocabulary(counts)
    model = trained(learned.select(F.pmod(F.xxhash64("doc_id"), F.lit(16)).alias("part"), "text"), known)
    whole = np.log10(known.tokens + 0.5 * (known.distinct + 1))
    mass = np.log10(np.concatenate((np.ones(known.own), known.mass)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, tokens in _tokens(batch.column(1)):
                n, classes = (x[tokens.word] for x in known.look_up(tokens))
                size, own = np.log10(np.maximum(n, 0) + 0.5), classes < known.own
                by_class = log_shares(model, classes, contexts(classes, tokens.first)) / np.log(10)
                sums = [np.add.reduceat(x, tokens.at[:-1]) for x in (
                    size - whole, by_class + np.where(own, 0, size - mass[classes]), (n > 0).astype(np.int64))]
                rare = n < 0
                before = np.concatenate(([0], np.cumsum(rare)))[tokens.at]
                words = np.append(tokens.words.view(np.int64), END)[tokens.word[rare]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(tokens.at)), *map(pa.array, sums),
                    pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(words))],
                    ["doc_id", "n_tokens", "base", "model", "known", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, base double, model double, known bigint, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "token-scores")
    rarer = counts.where(F.col("n") * FREQUENT < known.tokens).select("word", "n")
    found = rows.select("row", F.explode("rare").alias("word")).join(rarer, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"), (F.col("base") + gain).alias("base_score"),
        (F.col("model") + gain).alias("score"))
