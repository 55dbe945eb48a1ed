"""Quality rules: hard limits on a text's length and repetition, then boosted trees.

Statistics are counted over whole texts in numpy, block by block.  The trees learn from
labelled documents which statistics mark poor text; the shares of symbols, of repeated
lines and of repeated words may only count against a document.

Null and empty texts have no words and fail the hard limits.  Rows are judged one by one,
so repeated rows and repeated ids get equal verdicts.  An empty table gives an empty
result; without labels only the hard limits decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import workers_can_import
from .boosting import Trees, fit_trees
from .tables import lean
from .textblocks import Block, blocks, by_text

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that the trees see, and the only direction in which each may move the score.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "upper_case": 0, "digits": 0, "punctuation": 0, "distinct_words": 0, "line_length": 0, "not_ascii": 0}


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _UPPER, _DIGITS = _class("#*$%&|<>"), _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789")
_PUNCTUATION = _class("!\"'()+,-./:;=?@[\\]^_`{}~")


def statistics(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` (integers) and ``FEATURES`` (doubles) of each text, one row per text."""
    data, offsets = block.data, block.offsets
    words = np.diff(block.words_at)
    chars = block.per_text(~block.space & ((data & 0xC0) != 0x80))
    symbols = block.per_text(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    end = np.append(start[1:], len(data))
    end = end - ((end > start) & (data[end - 1] == 10) if len(data) else 0)
    filled = np.concatenate(([0], np.cumsum(~block.space)))
    real = filled[end] > filled[start]
    start, end = start[real], end[real]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    key = np.sort(by_text(line_text, block.hashes(start, end)))
    again = key[1:][key[1:] == key[:-1]]
    lines = np.bincount(line_text, minlength=block.n)
    dup_lines = np.bincount((again >> np.uint64(54)).astype(np.int64), minlength=block.n)

    value, text, first = block.shingles(WINDOW)
    key = by_text(text, value)
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(block.word_start) + 1, np.int64)
    if len(twice):
        hit = first[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
        covered[hit] += 1
        covered[hit + WINDOW] -= 1
    total = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    repeated = total[block.words_at[1:]] - total[block.words_at[:-1]]

    word_text = np.repeat(np.arange(block.n), words)
    key = np.sort(by_text(word_text, block.hashes(block.word_start, block.word_end)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[new] >> np.uint64(54)).astype(np.int64), minlength=block.n)

    some, long = np.maximum(words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(words), chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeated / some,
        block.per_text(_UPPER[data]) / long, block.per_text(_DIGITS[data]) / long,
        block.per_text(_PUNCTUATION[data]) / long, distinct / some, words / np.maximum(lines, 1),
        block.per_text(data >= 0xC0) / long], 1)
    return np.stack([words, chars, symbols, dup_lines, repeated], 1), features


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Trees:
    """Trees that predict ``labels.quality`` from the statistics of ``docs``.

    ``most_labels`` bounds the labelled rows that are read, chosen by a hash of the id;
    what reaches the driver is one short row of numbers for each.
    """
    workers_can_import(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_labels))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(0)):
                columns = [pa.array(c) for c in statistics(block)[1].T]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(at, end - at)], names)

    names = [*FEATURES, "quality"]
    schema = T.StructType([*(T.StructField(n, T.DoubleType()) for n in FEATURES),
                           T.StructField("quality", labels.schema["quality"].dataType)])
    found = rows.mapInArrow(lean(measure), schema).toPandas().sort_values(names).to_numpy(float)
    return fit_trees(found[:, :-1], found[:, -1], np.array(list(FEATURES.values())))


def judge(counts: np.ndarray, features: np.ndarray, model: Trees, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Who fails the hard limits, and who is kept."""
    failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
    return failed, ~failed & (model.predict(features) >= least)


def quality_verdicts(docs: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """For each row: ``doc_id``, the counts, ``base_failed``, ``kept`` and the trees' ``quality``."""
    workers_can_import(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(1)):
                counts, features = statistics(block)
                failed, kept = judge(counts, features, model, least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), *(pa.array(c.astype(np.int64)) for c in counts.T),
                     pa.array(failed), pa.array(kept), pa.array(model.predict(features))], names)

    names = ["doc_id", *COUNTS, "base_failed", "kept", "quality"]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(n, T.LongType()) for n in COUNTS),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
                           T.StructField("quality", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(lean(score), schema)


def accepted(docs: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass without a shuffle."""
    workers_can_import(docs.sparkSession)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(*statistics(block), model, least)[1] for _, _, block in blocks(batch.column(text))]
            yield batch.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.mapInArrow(lean(keep), docs.schema)
