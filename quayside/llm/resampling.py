"""Draws the documents whose words are most like those of a target collection.

A feature is a run of words; it counts in the bucket of its CRC-32.  Comparing the bucket
counts of the whole corpus with those of the target gives each bucket a gain.  A document's
weight is the mean gain of its features, and noise fixed by its id turns the highest scores
into a random draw in proportion to the weights.

Words are runs of digits, letters in lower case and characters beyond ASCII.  Null and empty
texts have no features: weight 0, never drawn.  Repeated rows are scored alike and ranked one
after the other.  An empty table gives an empty result; an empty target favours no document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import workers_can_import
from .tables import stored
from .textblocks import Block, ranges, utf8

#: Slices longer than this are too rare to fill a matrix; they go through zlib one by one.
LONGEST_COLUMN = 128

_LOWER = np.full(256, 0x20, np.uint8)
for _c in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]:
    _LOWER[_c] = _c
_LOWER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

# One step of the reflected CRC-32 for each value of its lowest byte.
_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = (_STEP >> np.uint32(1)) ^ np.where(_STEP & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))


def crc32_of_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every slice: slices of one length form a matrix, whose columns update all
    their checksums at once."""
    out, length = np.zeros(len(start), np.uint32), end - start
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, members in zip(sizes.tolist(), np.split(order, first[1:])):
        if size > LONGEST_COLUMN:
            out[members] = [zlib.crc32(data[a:a + size]) for a in start[members].tolist()]
            continue
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in data[start[members] + np.arange(size)[:, None]]:
            crc = _STEP[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[members] = ~crc
    return out


def _one_space_between(block: Block) -> Block:
    """The same words with one space after each, so that a run of words is one slice."""
    size = block.word_end - block.word_start + 1
    at = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(at[-1]) + np.repeat(block.word_start - at[:-1], size)
    data = block.data[np.minimum(source, len(block.data) - 1)] if len(source) else block.data[:0]
    data[at[1:] - 1] = 0x20
    return Block(data, at[block.words_at])


def features(block: Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the text of every run of 1 to ``longest`` words."""
    if longest > 1:
        block = _one_space_between(block)
    word_text = np.repeat(np.arange(block.n), np.diff(block.words_at))
    runs = [np.flatnonzero(word_text[:max(len(word_text) - k, 0)] == word_text[k:]) for k in range(longest)]
    start = np.concatenate([block.word_start[run] for run in runs])
    end = np.concatenate([block.word_end[run + k] for k, run in enumerate(runs)])
    _, first, same = np.unique(block.hashes(start, end), return_index=True, return_inverse=True)
    bucket = crc32_of_slices(block.data, start[first], end[first]).astype(np.int64) % buckets
    return bucket[same], np.concatenate([word_text[run] for run in runs])


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, Block]]:
    data, offsets = utf8(column)
    for a, b in ranges(offsets, 1 << 21, 4000):
        yield a, b, Block(_LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a])


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall in each bucket; one row a bucket reaches the driver."""
    workers_can_import(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, block in _blocks(batch.column(0)):
                total += np.bincount(features(block, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural logarithm each bucket is more frequent in the target."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def gain_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row."""
    workers_can_import(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, block in _blocks(batch.column(1)):
                bucket, text = features(block, longest, len(gains))
                n = np.bincount(text, minlength=block.n)
                # Sums of whole numbers below 2^53 are exact in doubles.
                total = np.bincount(text, gains[bucket], minlength=block.n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(block.words_at)), pa.array(n),
                     pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def fixed_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the id alone; a null id counts as the text ``null``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
              least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank, n_words`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` percent are drawn; only
    they have a ``rank``, from 1, by falling score and rising id.  A score's rank follows from
    how many documents have each higher score.  Scores are whole numbers within some tens of
    thousands, so that histogram is small at any size.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scores = stored(gain_weights(docs, gains, longest).withColumn(
        "score", F.col("weight") + fixed_noise(F.col("doc_id"), seed)).withColumn(
        "fits", F.col("n_words") >= least_words), "resampling-scores")
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scores.where("fits").groupBy("score").agg(F.count("*").alias("n"))
    before = counts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    drawn = scores.where("fits").count() * percent // 100
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "fits").orderBy("doc_id"))
    return scores.join(F.broadcast(before), "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("fits") & (place <= drawn), place).alias("rank"), "n_words")
