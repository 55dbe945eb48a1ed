"""Near-duplicate texts by ProbMinHash sketches, banding and exact verification.

A text is a set of five-word shingles; a repeated shingle counts once, as in the links.
Each shingle arrives at random times of a Poisson process, at the same rate for all, and
falls into a random register; a register keeps its first arrival.  Arrivals later than a
text's slowest register can't change it, so its process ends early.  Two texts agree in a
register with a probability that equals the Jaccard similarity of their sets.

Registers are grouped into bands.  Texts that share a band are candidates: each is checked
against one hub of the bucket, the text that shares most bands with others.  Where that leaves
a bucket in several classes, the rest is found exactly: shingles have one order, rare ones
first, and two alike texts must share one near the beginning of both.
A link needs an exact Jaccard similarity of the shingle sets of at least ``similarity``.
Exact copies count as one text throughout.

Null and empty texts, and texts without words, are copies of nothing.  A text of fewer
than five words is one shingle.  Repeated rows fall into one class.  An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import
from .components import connected_components
from .tables import discard, lean, sent_if_small, stored, text_key
from .textblocks import Block, blocks, by_text, mix, ranges, utf8

SHINGLE, BANDS, ROWS = 5, 20, 4
REGISTERS = BANDS * ROWS
_ELEMENT = np.uint64((1 << 54) - 1)
_STEP = np.uint64(0xD1342543DE82EF95)
_COMMON = 100_000  # frequent shingles whose counts every task knows; others come first in the order
_SIZES = 0.05  # sizes of a cell differ by at most this share


def _elements(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, shingle."""
    value, text, _ = block.shingles(SHINGLE, short_texts=True)
    key = np.sort(by_text(text, value))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    key = key[new]
    return (key >> np.uint64(54)).astype(np.int64), key & _ELEMENT


def sketches(block: Block) -> np.ndarray:
    """For each text, the shingle that arrived first in each register (0 without words)."""
    text, shingle = _elements(block)
    time = np.zeros(len(text))
    first = np.full(block.n * REGISTERS, np.inf)
    winner = np.zeros(block.n * REGISTERS, np.uint64)
    arrivals = 0
    while len(text):
        # A few left-over shingles get several arrivals at once.
        many = 1 if len(text) > 4000 else 16
        number = np.arange(arrivals + 1, arrivals + many + 1, dtype=np.uint64) * _STEP
        arrivals += many
        draw = mix(shingle[:, None] + number)
        wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        times = time[:, None] + np.cumsum(wait, 1)
        register = text[:, None] * REGISTERS + ((draw & np.uint64(2047)).astype(np.int64) * REGISTERS >> 11)
        np.minimum.at(first, register.ravel(), times.ravel())
        won = times == first[register]
        winner[register[won]] = np.broadcast_to(shingle[:, None], won.shape)[won]
        time = times[:, -1]
        early = time < first.reshape(-1, REGISTERS).max(1)[text]
        text, shingle, time = text[early], shingle[early], time[early]
    return winner.reshape(-1, REGISTERS)


def _sketch_table(docs: DataFrame) -> DataFrame:
    """``doc_id, key, bands`` for every row; without words the bands are null."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(2)):
                found = sketches(block)
                bands = np.zeros((block.n, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + found[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                empty = pa.array(np.diff(block.words_at) == 0)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at),
                     pa.compute.if_else(empty, None, lists.cast(pa.list_(pa.int64())))], ["doc_id", "key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("key"), "text").mapInArrow(
        lean(sketch), f"doc_id {kind}, key binary, bands array<bigint>")


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The Jaccard similarity of the shingle sets of two columns of texts, row by row."""
    (a, a_at), (b, b_at) = utf8(left), utf8(right)
    out = [np.zeros(0)]
    for at, end in ranges(a_at + b_at):
        sets = [_elements(Block(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]))
                for data, offsets in ((a, a_at), (b, b_at))]
        keys = np.sort(np.concatenate([by_text(text, shingle << np.uint64(10)) for text, shingle in sets]))
        shared = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(54)).astype(np.int64), minlength=end - at)
        total = np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=end - at)
        out.append(shared / np.maximum(total - shared, 1))
    return np.concatenate(out)


def _links(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """A stored table of the candidate ``pairs (a, b)`` of text keys that are alike, checked on the texts."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = jaccard(batch.column(2), batch.column(3)) >= similarity
            yield batch.select([0, 1]).filter(pa.array(alike))

    pairs = stored(pairs, "pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "candidates")
    texts = (docs.select(text_key().alias("key"), "text").join(sent_if_small(needed), "key", "left_semi")
             .groupBy("key").agg(F.first("text").alias("text")))
    texts = stored(texts, "candidate-texts")
    alike = stored(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                   .select("a", "b", "text_a", "text_b").mapInArrow(lean(check), "a binary, b binary"), "alike")
    discard(pairs, needed, texts)
    return alike


def _shingle_sets(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """``key, root, shingles``, stored, for the texts of ``placed (key, root)``."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(2)):
                text, shingle = _elements(block)
                offsets = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=block.n)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingle.astype(np.int64)))],
                    ["key", "root", "shingles"])

    texts = (docs.select(text_key().alias("key"), "text").join(sent_if_small(placed), "key")
             .groupBy("key", "root").agg(F.first("text").alias("text")))
    return stored(texts.mapInArrow(lean(listed), "key binary, root binary, shingles array<bigint>"), "shingles")


def _beginnings(sets: DataFrame, counts: DataFrame, similarity: float) -> DataFrame:
    """``key, root, size, place, shingle`` for the first shingles of each set, rare ones first.

    Two alike sets share one of them.  That holds for any order that all sets have in common, so
    counts of the most frequent shingles are enough.
    """
    common = (counts.where("count > 8").orderBy(F.desc("count"), "shingle").limit(_COMMON)
              .toPandas().sort_values("shingle").to_numpy(np.int64).reshape(-1, 2))
    known, times = np.append(common[:, 0], np.iinfo(np.int64).max), np.append(common[:, 1], 0)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            shingle, text = batch.column(2).flatten().to_numpy(), np.repeat(np.arange(len(size)), size)
            at = np.searchsorted(known, shingle)
            order = np.lexsort((shingle, np.where(known[at] == shingle, times[at], 0), text))
            place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            early = place <= (1 - similarity) * size[text] + 1e-6
            text, place, shingle = text[early], place[early], shingle[order][early]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, (size[text], place, shingle))],
                ["key", "root", "size", "place", "shingle"])

    return sets.mapInArrow(lean(begin), "key binary, root binary, size bigint, place bigint, shingle bigint")


def _possible_links(docs: DataFrame, placed: DataFrame, similarity: float) -> DataFrame:
    """Every pair ``a, b`` of ``placed (key, root)`` with different roots that may be alike, stored.

    Sets of n and m shingles that are alike share at least ``similarity / (1 + similarity) * (n + m)``.
    The first shingle that they share has so many behind it in both, which bounds the size of the other
    set for each place.  Texts meet by shingle and cells of both sizes.
    """
    sets = _shingle_sets(docs, placed)
    counts = stored(sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
                    .where("count > 1"), "shingle-counts")
    share, slack = similarity / (1 + similarity), 1e-6
    least, most = F.col("size") * similarity - slack, (F.col("size") - F.col("place")) / share - F.col("size") + slack
    cell = lambda size: F.floor(F.log(size) / _SIZES)
    entries = (_beginnings(sets, counts, similarity).join(sent_if_small(counts), "shingle", "left_semi")
               .where(most >= least)
               .withColumns({"own": cell(F.col("size")), "other": F.explode(F.sequence(cell(least), cell(most)))})
               .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    entries, meeting = stored(entries, "beginnings"), ["shingle", "low", "high"]
    main = (entries.groupBy(*meeting, "root").agg(F.count("*").alias("n")).groupBy(*meeting)
            .agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("classes")).where("classes > 1"))
    mixed = stored(entries.join(main.drop("classes"), meeting), "meetings")
    one, two = (mixed.select("shingle", "main", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "root", "size", "place")],
                             F.col(own).alias("of_a"), F.col(other).alias("of_b"))
                for side, own, other in (("a", "own", "other"), ("b", "other", "own")))
    behind = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    pairs = (one.where("root_a != main").join(two.drop("main"), ["shingle", "of_a", "of_b"])
             .where((F.col("root_a") != F.col("root_b")) & (behind >= (F.col("size_a") + F.col("size_b")) * share - slack))
             .select(F.greatest("key_a", "key_b").alias("a"), F.least("key_a", "key_b").alias("b")).distinct())
    pairs = stored(pairs, "possible-links")
    discard(sets, counts, entries, mixed)
    return pairs


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, key, root``, stored, for every row with words; rows of one class share the root."""
    workers_can_import(docs.sparkSession)
    sketched = stored(_sketch_table(docs), "sketches")
    rows = sketched.where("bands IS NOT NULL")
    texts = rows.groupBy("key").agg(F.first("bands").alias("bands"))
    entries = texts.select("key", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "bucket"), "buckets")
    # The text that many others resemble is alike to more of them than a chance one.
    weights = members.groupBy("key").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "key").groupBy("bucket").agg(F.max(F.struct("weight", "key"))["key"].alias("hub"))
    pairs = (members.join(hubs, "bucket").where("key != hub")
             .select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct())
    alike = _links(docs, pairs, similarity)
    roots = connected_components(alike)
    discard(alike)

    def rooted(df: DataFrame) -> DataFrame:
        return (df.join(roots.select(F.col("node").alias("key"), F.col("root").alias("found")), "key", "left")
                .withColumn("root", F.coalesce("found", "key")).drop("found"))

    # Two texts of a bucket have met already, as one is the hub.
    placed = rooted(members.where("size > 2"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = stored(placed.join(mixed, "bucket", "left_semi").select("key", "root").distinct(), "mixed")
    discard(members)
    if not left.isEmpty():
        possible = _possible_links(docs, left, similarity)
        more = _links(docs, possible, similarity)
        if not more.isEmpty():
            roots = connected_components(roots.toDF("a", "b").union(more))
        discard(possible, more)
    classes = stored(rooted(rows.select("doc_id", "key")), "classes")
    discard(sketched, left)
    return classes


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every row: the smallest id among the texts that links connect.

    A row without words has its own id as class.
    """
    rows = _classes(docs, similarity)
    first = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return (rows.join(first, "root").select("doc_id", "class_id")
            .union(wordless.select("doc_id", F.col("doc_id").alias("class_id"))))


def without_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class, that of the smallest id (null ids come last)."""
    rows = _classes(docs, similarity)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    first = rows.groupBy("root").agg(F.min(order).alias("first"))
    counted = rows.groupBy("root", "doc_id", "key").agg(F.count("*").alias("times"))
    marked = counted.join(first, "root").select(
        "key", "doc_id", "times", (order == F.col("first")).alias("stays"))
    marked = stored(marked.where("NOT stays OR times > 1"), "copies")
    discard(rows)

    names, row = docs.columns, docs.withColumn("__key", text_key())
    marked = sent_if_small(marked.withColumnsRenamed({"key": "__other", "doc_id": "__id"}))
    same = (F.col("__key") == F.col("__other")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    kept = row.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        kept = kept.union(row.join(repeated, same, "left_semi").dropDuplicates(["__key", "doc_id"]))
    return kept.select(*names)
