"""Packing of tokenised texts into sequences of one capacity, with as few as can be.

A text longer than a sequence is cut into full pieces behind a shorter first one.  The rest
is bin packing over at most ``capacity`` different lengths.  A configuration says how many
pieces of each length share a sequence.  The linear program over configurations is solved
by multiplicative weights: lengths that lag behind gain weight, and a knapsack dynamic
program finds the configuration worth most.  Its solution is rounded down, and the
pieces left go where they fit best, longest first.

Only the histogram of lengths reaches the driver.  The pieces themselves are numbered
within their length and find their place from a small table of configurations.

Null and empty texts are one piece with the end id alone.  Repeated rows are packed each.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import workers_can_import
from .tables import lean, stored
from .tokens import encoder

Configuration = dict[int, int]
_SHARE = 20_000  # pieces that one task sorts together with their ids, about 80 MB at most


def fullest(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Configuration:
    """The most valuable multiset of ``lengths`` (ascending) that fits, by dynamic programming."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fits[room]:
            worth = best[room - lengths[:k]] + values[:k]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], choice[room] = worth[top], top
    found: Configuration = {}
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            length = int(lengths[choice[room]])
            found[length] = found.get(length, 0) + 1
            room -= length
    return found


def solve_configurations(counts: dict[int, int], capacity: int, pull: float = 1.0,
                         rounds: int = 700) -> list[tuple[Configuration, float]]:
    """A fractional solution: configurations and how often to use each."""
    lengths = np.array(sorted(counts))
    # A round covers at most this share of a length; few lengths leave rounds for small steps.
    step = min(max(len(lengths) / (2 * rounds), 0.02), 0.25)
    wanted = np.array([counts[k] for k in lengths.tolist()], float)
    left, solution = wanted.copy(), []
    for _ in range(rounds):
        open_ = left > 1e-6 * wanted
        if not open_.any():
            break
        # A sequence is worth its tokens; lengths of which more is left weigh more.
        weight = lengths[open_] * np.exp(pull * left[open_] / wanted[open_])
        found = fullest(lengths[open_], weight, capacity)
        at, times = np.searchsorted(lengths, list(found)), np.array(list(found.values()))
        much = float(np.minimum(np.maximum(step * wanted[at], 1), left[at] + 1e-9).__truediv__(times).min())
        left[at] = np.maximum(left[at] - much * times, 0)
        solution.append((found, much))
    return solution


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Best-fit decreasing, for all pieces of a length and all sequences with equal content at once."""
    open_: dict[int, list[tuple[Configuration, int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            found, times = open_[room].pop() if room in open_ else ({}, left)
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // length, left)
            used = min(times, left // each)
            open_.setdefault(room - each * length, []).append(({**found, length: each}, used))
            if times > used and found:
                open_.setdefault(room, []).append((found, times - used))
            left -= each * used
    return [x for group in open_.values() for x in group]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations that hold exactly ``counts`` pieces of each length, with their numbers."""
    left, plan = dict(counts), []
    for found, much in solve_configurations(counts, capacity):
        if times := min(int(much), *(left[k] // n for k, n in found.items())):
            plan.append((found, times))
            for k, n in found.items():
                left[k] -= n * times
    return plan + best_fit({k: n for k, n in left.items() if n}, capacity)


def _places(plan: list[tuple[Configuration, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """``length, first, last, sequence, each, offset``: where the numbered pieces of a length go."""
    rows, used, sequence = [], {}, 0
    for found, times in plan:
        offset = 0
        for length, each in sorted(found.items(), reverse=True):
            first = used.get(length, 0)
            used[length] = first + each * times
            rows.append((length, first, used[length] - 1, sequence, each, offset))
            offset += length * each
        sequence += times
    return rows


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids`` for each piece of each text."""
    workers_can_import(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, cuts, pieces = [], [], []
            size = 0
            for row, ids in enumerate(encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if edges[-1] != len(ids):
                    edges.append(len(ids))
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    cuts.append((k, a, b - a))
                    pieces.append(ids[a:b].astype("<u4").tobytes())
                size += 4 * len(ids)
                if size > 1 << 22:
                    yield table(batch, rows, cuts, pieces)
                    rows, cuts, pieces, size = [], [], [], 0
            if rows:
                yield table(batch, rows, cuts, pieces)

    def table(batch: pa.RecordBatch, rows: list[int], cuts: list[tuple], pieces: list[bytes]) -> pa.RecordBatch:
        number, start, length = (pa.array(x) for x in np.array(cuts, np.int64).T)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), number.cast(pa.int32()), start, length,
             pa.array(list(map(crc32, pieces)), pa.int64()), pa.array(pieces, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lean(cut), f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length``) and their place: ``sequence_id`` and ``offset`` in it.

    ``pieces`` should be a stored table, as it is read twice.
    """
    spark = pieces.sparkSession
    # Numbers within a length: counted in shares of the rows, each behind the shares before it.
    names = pieces.columns
    total = pieces.count()
    shares = max(1, total // _SHARE)
    rows = pieces.withColumn("__share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = stored(rows.groupBy("length", "__share").count(), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(pack_lengths(histogram, capacity)) or [],
        "length bigint, __first bigint, __last bigint, __sequence bigint, __each int, __offset bigint")
    earlier = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "__share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    order = Window.partitionBy("__share", "length").orderBy("doc_id", "piece", "ids_crc32")
    number = F.col("__number") - F.col("__first")
    return (rows.withColumn("__rank", F.row_number().over(order) - 1)
            .join(before, ["length", "__share"]).withColumn("__number", F.col("__rank") + F.col("__before"))
            # At most a few places for each of ``capacity`` lengths.
            .join(F.broadcast(places), "length").where("__number BETWEEN __first AND __last")
            .withColumn("sequence_id", (F.col("__sequence") + F.floor(number / F.col("__each"))).cast("long"))
            .withColumn("offset", F.col("__offset") + F.pmod(number, F.col("__each")) * F.col("length"))
            .select(*names, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each text lies: a row for each piece, without its ids."""
    pieces = stored(tokenised_pieces(docs, tokenizer, capacity, end_id).drop("ids"), "pieces")
    return packed(pieces, capacity)
