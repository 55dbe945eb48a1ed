"""Removal of passages that stand in an earlier document, by a multi-text suffix order.

Two texts that share ``LENGTH`` bytes also share the smallest-hashed 16 bytes in them, their
anchor.  Anchors that only one text holds can't lie in a repeat.  Of each text only the
stretches around the others are kept, and around each of these anchors a piece is cut out.
Equal cut-outs are one from there on, with the least id that holds them, so a passage in a
third of all documents is a few rows when it is compared.

The cut-outs of an anchor meet in one task, where their suffix order is built column by column:
each round puts one more symbol in front of every suffix, from the last column to the first, and
updates order and common prefix lengths from those of the column behind it (the construction of
a collection's Burrows-Wheeler transform).  Only the last column's arrays are needed, so they
stay in memory instead of files.  Neighbours whose common prefix has ``LENGTH`` bytes hold the
same string.

A frequent phrase in ever new surroundings has too many cut-outs for one task.  Theirs are taken
apart into all runs of ``LENGTH`` bytes, which are grouped over all tasks.

Texts count as UTF-8 bytes, null as empty.  A row without id is left alone and removes
nothing; rows with equal ids don't remove from each other.  An exact copy of an earlier
document goes completely if it has at least ``LENGTH`` bytes.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import workers_can_import
from .tables import discard, lean, sent_if_small, stored, text_key
from .textblocks import mix, ranges, utf8

LENGTH, ANCHOR = 50, 16
#: Cut-outs that are put in order together.  Anchors that have more are compared run by run.
_TOGETHER = 50_000
_BEFORE = LENGTH - ANCHOR  # bytes before an anchor that a repeat around it can reach
_WIDTH = _BEFORE + LENGTH


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each run of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[:len(x) - (width - done)], x[width - done:]) if done < width else x


def _rank(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``ANCHOR`` bytes from each position on, never 0."""
    x = data.astype(np.uint32)
    for width in (1, 2, 4, 8):
        x = x[:-width] * np.uint32(0x9E3779B1) + x[width:]
        x ^= x >> np.uint32(15)
    return x * np.uint32(0x85EBCA77) | np.uint32(1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of all runs of ``LENGTH`` bytes begin, and their 64-bit hashes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rank, width = _rank(data), LENGTH - ANCHOR + 1
    least = _slide(rank, width, np.minimum)
    for end in offsets[1:].tolist():  # runs that would reach over a text's end
        least[max(0, end - LENGTH + 1):end] = 0
    none = np.zeros(width - 1, np.uint32)
    chosen = np.flatnonzero(_slide(np.concatenate((none, least, none)), width, np.maximum) == rank)
    halves = np.lib.stride_tricks.sliding_window_view(data, ANCHOR)[chosen].view(np.uint64)
    return chosen, mix(mix(halves[:, 0]) + halves[:, 1])


def _least_between(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of each ``x[start:end]``, from the least of all runs of 1, 2, 4, ... neighbours."""
    level = np.frexp(end - start)[1] - 1
    runs = [x]
    for k in range(int(level.max(initial=0))):
        longer = runs[-1].copy()
        np.minimum(longer[:-(1 << k)], runs[-1][1 << k:], out=longer[:-(1 << k)])
        runs.append(longer)
    table = np.stack(runs)
    return np.minimum(table[level, start], table[level, end - (1 << level)])


def earliest_owner(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each string and each start of ``LENGTH`` symbols, the least owner of that run at that start.

    ``symbols`` has a row for each string, which is real from column ``low`` to ``high``.
    """
    count, width = symbols.shape
    none = np.iinfo(np.int64).max
    out = np.full((width - LENGTH + 1, count), none)
    columns = np.ascontiguousarray(symbols.T)
    order, common = np.arange(count), np.full(count, width, np.uint8)  # empty suffixes: all alike
    common[:1] = 0
    for column in range(width - 1, -1, -1):
        symbol = columns[column][order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        # Two neighbours under one symbol share it and what all between them shared.
        same = np.flatnonzero(symbol[1:] == symbol[:-1])
        longer = np.zeros(count, np.uint8)
        longer[same + 1] = np.minimum(_least_between(common, moved[same] + 1, moved[same + 1] + 1), width - 1) + 1
        order, common = order[moved], longer
        if column <= width - LENGTH and count:
            real = (low[order] <= column) & (column + LENGTH <= high[order])
            group = np.flatnonzero(common < LENGTH)
            least = np.minimum.reduceat(np.where(real, owner[order], none), group)
            out[column, order] = np.where(real, np.repeat(least, np.diff(np.append(group, count))), none)
    return out.T


def _shared_anchors(once: DataFrame) -> DataFrame:
    """``first, twin, places``: a stored table of the anchors that texts of different ids hold.

    There are far more anchors than shared ones, and finding them costs less than keeping them.
    So the first pass over the texts only counts who holds each, and the second finds them again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in find(batches):
            # The rows of a batch are few texts, each of which needs to name an anchor once.
            first, anchor = found.column(0).to_numpy(), found.column(2).to_numpy()
            order = np.lexsort((first, anchor))
            first, anchor = first[order], anchor[order]
            new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
            last = np.append(new[1:], True)[:len(anchor)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[new], first[new], first[last])],
                                             ["anchor", "low", "high"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for at, end in ranges(offsets, 1 << 18):
                own = offsets[at:end + 1] - offsets[at]
                place, value = anchors(data[offsets[at]:offsets[end]], own)
                text = np.searchsorted(own, place, side="right") - 1
                take = pa.array(at + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(value.view(np.int64)),
                     pa.array((place - own[text]).astype(np.int32))], ["first", "twin", "anchor", "place"])

    holders = once.mapInArrow(lean(count), "anchor bigint, low bigint, high bigint").groupBy("anchor").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    shared = stored(holders.where("low < high").select("anchor"), "shared")
    found = once.mapInArrow(lean(find), "first bigint, twin int, anchor bigint, place int")
    # Hashing the few shared anchors saves sorting all others.
    places = stored(found.join(sent_if_small(shared.hint("shuffle_hash")), "anchor", "left_semi").groupBy("first", "twin").agg(
        F.collect_set(F.struct("place", "anchor")).alias("places")), "places")
    discard(shared)
    return places


def _stretches(once: DataFrame, places: DataFrame) -> DataFrame:
    """``first, twin, begin, stretch, places, anchors``: the parts of the texts that repeats can reach.

    Neighbouring anchors share a stretch, so each byte is kept once.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            spots, many = batch.column(3).flatten(), batch.column(3).value_lengths().to_numpy()
            text = np.repeat(np.arange(len(batch)), many)
            at = offsets[text] + spots.field("place").to_numpy()
            order = np.argsort(at, kind="stable")  # texts stay in their order, as they lie one behind the other
            at, spots = at[order], spots.take(pa.array(order))
            start, end = np.maximum(at - _BEFORE, offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (start[1:] > end[:-1]))[:len(text)])
            last = np.append(new[1:], len(text))[:len(new)]
            row, lists = pa.array(text[new]), pa.array(np.append(new, len(text)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array((start[new] - offsets[text[new]]).astype(np.int32)),
                 pa.array([data[a:b].tobytes() for a, b in zip(start[new].tolist(), end[last - 1].tolist())], pa.binary()),
                 pa.ListArray.from_arrays(lists, spots.field("place")), pa.ListArray.from_arrays(lists, spots.field("anchor"))],
                ["first", "twin", "begin", "stretch", "places", "anchors"])

    return once.join(places, ["first", "twin"]).select("first", "twin", "text", "places").mapInArrow(
        lean(keep), "first bigint, twin int, begin int, stretch binary, places array<int>, anchors array<bigint>")


def _cut_outs(stretches: DataFrame) -> DataFrame:
    """``first, twin, anchor, place, around``: the text around each shared anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at, end in ranges(utf8(whole.column(3))[1], 1 << 18):
                batch = whole.slice(at, end - at)
                data, offsets = utf8(batch.column(3))
                row = np.repeat(np.arange(len(batch)), batch.column(4).value_lengths().to_numpy())
                place = batch.column(4).flatten()
                spot = offsets[row] + place.to_numpy() - batch.column(2).to_numpy()[row]
                start, stop = np.maximum(spot - _BEFORE, offsets[row]), np.minimum(spot + LENGTH, offsets[row + 1])
                edges = np.append(0, np.cumsum(stop - start))
                around = data[np.arange(edges[-1]) + np.repeat(start - edges[:-1], stop - start)]
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), batch.column(5).flatten(), place,
                     pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(around)])],
                    ["first", "twin", "anchor", "place", "around"])

    return stretches.mapInArrow(lean(cut), "first bigint, twin int, anchor bigint, place int, around binary")


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come in order of their first column, in tables that keep equal ones together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, waiting)) >= _TOGETHER and len(batch):
            # What follows the last anchor seen so far begins a new table.
            new = int(np.searchsorted(batch.column(0).to_numpy(), waiting[-1].column(0)[-1].as_py(), side="right"))
            if new < len(batch):
                yield pa.Table.from_batches([*waiting, batch.slice(0, new)])
                waiting, batch = [], batch.slice(new)
        if len(batch):
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _repeated_runs(different: DataFrame) -> DataFrame:
    """``anchor, mark, owner, from, to`` of the runs of ``LENGTH`` bytes that an earlier text holds.

    Neighbouring runs with one owner are one span.
    """
    starts = F.sequence(F.lit(0), F.length("around") - LENGTH)
    runs = (different.where(F.length("around") >= LENGTH).withColumn("at", F.explode(starts))
            .withColumn("run", F.substring("around", F.col("at") + 1, F.lit(LENGTH))))
    earliest = runs.groupBy("run").agg(F.min("least").alias("owner"), F.max("most").alias("last")).where("owner < last")
    start = (F.col("low") + F.col("at") - _BEFORE).cast("long")
    place = F.row_number().over(Window.partitionBy("anchor", "mark", "owner").orderBy("from"))
    return (runs.join(earliest, "run").where("owner < most").select("anchor", "mark", "owner", start.alias("from"))
            .withColumn("span", F.col("from") - place).groupBy("anchor", "mark", "owner", "span")
            .agg(F.min("from").alias("from"), (F.max("from") + LENGTH).alias("to")).drop("span"))


def _few_and_many(different: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The different cut-outs of anchors with at most ``_TOGETHER``, and of the others if there are any."""
    many = stored(different.groupBy("anchor").count().where(F.col("count") > _TOGETHER).select("anchor"), "frequent")
    if many.isEmpty():
        return different, None
    many = sent_if_small(many)
    return different.join(many, "anchor", "left_anti"), different.join(many, "anchor", "left_semi")


def _spans(once: DataFrame) -> DataFrame:
    """``first, twin, spans``: a stored table of the repeats in each text of the stored ``once``; they may overlap.

    Only different cut-outs are stored.  Which texts hold them is found by cutting once more.
    Every table goes as soon as the next one is there, ``once`` too, as each may be as large as the texts.
    """
    places = _shared_anchors(once)
    stretches = stored(_stretches(once, places), "stretches")
    discard(once, places)
    cuts = _cut_outs(stretches).withColumn("low", F.greatest(F.lit(_BEFORE) - F.col("place"), F.lit(0)))
    different = stored(cuts.groupBy("anchor", "low", "around").agg(
        F.min("first").alias("least"), F.max("first").alias("most")), "cut-outs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_anchor(batches):
            low, least, most = (table[name].to_numpy().astype(np.int64) for name in ("low", "least", "most"))
            raw = table["around"].to_pylist()
            symbols = np.frombuffer(b"".join((b"\0" * a + r).ljust(_WIDTH, b"\0") for a, r in zip(low.tolist(), raw)),
                                    np.uint8).reshape(-1, _WIDTH)
            found = earliest_owner(symbols, low, low + np.array(list(map(len, raw))), least)
            # Neighbouring starts with one owner are one span; it is of use to later ids only.
            edge = np.ones((len(found), found.shape[1] + 1), bool)
            edge[:, 1:-1] = found[:, 1:] != found[:, :-1]
            row, begin = np.nonzero(edge[:, :-1])
            end = np.nonzero(edge[:, 1:])[1]
            owner = found[row, begin]
            useful = owner < most[row]
            row = pa.array(row[useful])
            yield pa.RecordBatch.from_arrays(
                [table["anchor"].take(row).combine_chunks(), table["mark"].take(row).combine_chunks(),
                 pa.array(owner[useful]), pa.array(begin[useful] - _BEFORE), pa.array(end[useful] - _BEFORE + LENGTH)],
                ["anchor", "mark", "owner", "from", "to"])

    mark = F.xxhash64("around", "low").alias("mark")
    few, many = _few_and_many(different.select("anchor", mark, "low", "around", "least", "most"))
    repeats = (few.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(lean(compare), "anchor bigint, mark bigint, owner bigint, from bigint, to bigint"))
    if many is not None:
        repeats = repeats.union(_repeated_runs(many))
    repeats = stored(repeats, "repeats")
    discard(different)
    spans = stored(cuts.select("first", "twin", "place", "anchor", mark).join(repeats, ["anchor", "mark"])
                   .where("owner < first").groupBy("first", "twin")
                   .agg(F.collect_set(F.struct((F.col("place") + F.col("from")).alias("start"),
                                               (F.col("place") + F.col("to")).alias("end"))).alias("spans")), "spans")
    discard(stretches, repeats)
    return spans


def _repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row with its text's key; for each key ``__first`` (its least id) and ``__spans`` to remove."""
    workers_can_import(docs.sparkSession)
    rows = docs.withColumn("__key", text_key())
    texts = (rows.where("doc_id IS NOT NULL").groupBy("__key").agg(F.min("doc_id").alias("first"))
             # Different texts under one id are told apart by a number.
             .withColumn("twin", F.row_number().over(Window.partitionBy("first").orderBy("__key"))))
    texts = stored(texts, "texts")
    once = (rows.select("__key", "doc_id", F.coalesce("text", F.lit("")).alias("text")).join(texts, "__key")
            .where("doc_id = first").select("first", "twin", "text"))

    spans = _spans(stored(once, "different-texts"))
    return rows, texts.join(spans, ["first", "twin"], "left").select(
        "__key", F.col("first").alias("__first"), F.col("spans").alias("__spans"))


def _removed(size: int, copied: bool, spans: pa.ListScalar) -> list[int]:
    """Where the maximal runs of bytes to remove start and end, in turn."""
    if copied:
        return [0, size] if size >= LENGTH else []
    if not spans.is_valid or not len(spans.values):
        return []
    start, end = (spans.values.field(name).to_numpy() for name in ("start", "end"))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    gap = np.flatnonzero(start[1:] > end[:-1])
    return np.stack((start[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]), 1).ravel().tolist()


def _kept(text: str | None, copied: bool | None, spans: pa.ListScalar) -> tuple[bytes, bytes, int]:
    """All bytes, the remaining bytes and the number of removed runs."""
    raw = (text or "").encode()
    removed = _removed(len(raw), bool(copied), spans)
    edges = [0, *removed, len(raw)]
    return raw, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), len(removed) // 2


def repeated_passage_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row."""
    rows, repeats = _repeats(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, copied, spans in zip(*batch.columns[1:]):
                raw, kept, runs = _kept(text.as_py(), copied.as_py(), spans)
                found.append((len(raw), len(raw) - len(kept), runs, sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*found)] or [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.select("__key", "doc_id", "text").join(repeats, "__key", "left")
            .select("doc_id", "text", (F.col("doc_id") > F.col("__first")).alias("copied"),
                    F.when(F.col("doc_id").isNotNull(), F.col("__spans")).alias("spans"))
            .mapInArrow(lean(digest), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; a text that loses all its words goes.

    A character that a removal cuts through goes with it.  ``n_chars``, if there, is counted anew.
    """
    rows, repeats = _repeats(docs)
    names = docs.columns
    text = names.index("text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stays = [], []
            for own, copied, spans in zip(batch.column(text), *batch.columns[len(names):]):
                raw, kept, runs = _kept(own.as_py(), copied.as_py(), spans)
                texts.append(kept.decode(errors="ignore") if runs else own.as_py())
                stays.append(not runs or bool(kept.split()))
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array(texts, batch.column(text).type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.compute.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names).filter(pa.array(stays, pa.bool_()))

    return (rows.join(repeats, "__key", "left")
            .select(*names, (F.col("doc_id") > F.col("__first")).alias("__copied"),
                    F.when(F.col("doc_id").isNotNull(), F.col("__spans")).alias("__spans"))
            .mapInArrow(lean(shorten), docs.schema))
