"""Byte-level BPE over whole texts: array pre-tokenisation, cached pair merging, decoding.

Pre-tokenisation finds the pieces that the split pattern ``PATTERN`` matches one after the
other, without running it: each code point gets a class, most borders follow from the
classes of neighbours, and contractions are found by a small automaton.  Its steps are
functions from state to state; as composing them is associative, they are scanned in
blocks, all blocks at once.

Null and empty texts have no tokens.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ..session import workers_can_import
from .chunk_ids import ChunkIds
from .textblocks import Block, blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, sys.maxunicode + 1)):
        text = "".join(map(chr, range(low, high)))
        for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
            for m in regex.finditer(run, text):
                table[low + m.start():low + m.end()] = kind
    return table


# States of the contraction automaton after a character: nothing special, an apostrophe
# that begins a piece, ' with r or v, ' with l, and the last letter of a contraction.
_PLAIN, _OPEN, _NEEDS_E, _NEEDS_L, _DONE = range(5)


def _step(**moves: int) -> tuple[int, ...]:
    return tuple(moves.get(name, _PLAIN) for name in ("plain", "open", "needs_e", "needs_l", "done"))


_STEPS = {"": _step(), "'": (_OPEN,) * 5, "stmd": _step(open=_DONE), "rv": _step(open=_NEEDS_E),
          "e": _step(needs_e=_DONE), "l": _step(open=_NEEDS_L, needs_l=_DONE)}


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that the steps compose to; who follows whom; the step of each ASCII character."""
    functions = list(dict.fromkeys([*_STEPS.values(), tuple(range(5))]))
    for f in functions:  # grows while it is read
        for g in list(functions):
            for h in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if h not in functions:
                    functions.append(h)
    after = np.array([[functions.index(tuple(g[s] for s in f)) for g in functions] for f in functions], np.uint8)
    step = np.zeros(128, np.uint8)
    for letters, f in _STEPS.items():
        step[[ord(c) for c in letters]] = functions.index(f)
    return np.array(functions, np.uint8), after, step


def scan_states(steps: np.ndarray, after: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The state after each step, from state 0, by a two-level scan of composed functions."""
    width = max(1, int(len(steps) ** 0.5))
    rows = -(-len(steps) // width)
    same = int(np.flatnonzero((functions == np.arange(functions.shape[1])).all(1))[0])
    grid = np.full(rows * width, same, np.uint8)
    grid[:len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for k in range(1, width):
        grid[k] = after[grid[k - 1], grid[k]]
    state, states = 0, np.zeros(rows, np.uint8)
    for row, whole in enumerate(grid[-1].tolist()):
        states[row] = state
        state = functions[whole, state]
    return functions[grid, states[None, :]].T.ravel()[:len(steps)]


def piece_starts(block: Block) -> np.ndarray:
    """Where the pieces of the split pattern begin, as byte offsets of the block."""
    if not len(block.data):
        return np.zeros(0, np.int64)
    point = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte = np.cumsum(1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000).astype(np.int64))
    byte = np.concatenate(([0], byte))
    kind = _classes()[point]
    first = np.zeros(len(point) + 1, bool)
    first[np.searchsorted(byte, block.offsets)] = True  # where a text begins
    last = first[1:]

    white, space = kind == _WHITE, point == 0x20
    border = first[:-1].copy()
    border[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone or, if it is a space, joins the word.
    ends = np.flatnonzero(white[:-1] & ~white[1:] & ~last[:-1])
    border[ends] = True
    border[ends[space[ends]] + 1] = False

    functions, after, step = _automaton()
    steps = step[np.where(point < 128, point, 0)]
    quote = np.flatnonzero(point == 0x27)
    before = np.maximum(quote - 1, 0)
    opens = first[quote] | ((kind[before] != _OTHER) & ~space[before])
    steps[quote[~opens]] = step[0]
    if opens.any():
        # A contraction doesn't run into the next text.
        starts = np.flatnonzero(first[:-1])
        steps[starts[point[starts] != 0x27]] = step[0]
        done = np.flatnonzero(scan_states(steps, after, functions) == _DONE)
        border[done[done + 1 < len(point)] + 1] = True
        opened = done - 1 - (point[done - 1] != 0x27)
        border[opened + 1] = False
    return byte[:-1][border]


class PairMerger:
    """Merges the bytes of a piece by the ranks of a vocabulary, lowest rank first."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.size = max(self.ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array(list(map(len, tokens)), np.int64)
        self.at = np.cumsum(self.length) - self.length
        self.decimal = [str(i) for i in range(self.size)]
        pairs = {self.ranks[t[:k]] * self.size + self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()] + [self.size], np.int32)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known = ChunkIds(self.merge)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What two tokens merge to, or ``size``; -1 stands for no token."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, key)
        at[at == len(self.pairs)] = 0
        return np.where((self.pairs[at] == key) & (right >= 0), self.merged[at], self.size)

    def _merge_short(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """All pieces of up to ``width`` bytes at once: a round merges one pair of each."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.array(list(map(len, pieces)))
        columns = np.arange(width)
        token = np.full((n, width + 1), -1, np.int32)
        token[:, :width] = np.where(columns < length[:, None], self.single[raw], -1)
        rank = np.full((n, width + 1), self.size, np.int32)
        rank[:, :width] = self._rank(token[:, :-1], token[:, 1:])
        out, rows = token.copy(), np.arange(n)
        while len(rows):
            each = np.arange(len(rows))
            place = rank.argmin(1)
            best = rank[each, place]
            busy = best < self.size
            if not busy.all():
                out[rows[~busy]] = token[~busy]
                rows, token, rank, place, best = rows[busy], token[busy], rank[busy], place[busy], best[busy]
                each = np.arange(len(rows))
            if not len(rows):
                break
            moved = columns > place[:, None]
            token[:, :-1] = np.where(moved, token[:, 1:], token[:, :-1])
            rank[:, :-1] = np.where(moved, rank[:, 1:], rank[:, :-1])
            token[each, place] = best
            rank[each, place] = self._rank(best, token[each, place + 1])
            has = np.flatnonzero(place)
            rank[has, place[has] - 1] = self._rank(token[has, place[has] - 1], best[has])
        return [row[:k] for row, k in zip(out.tolist(), (out >= 0).sum(1).tolist())]

    def _merge_long(self, piece: bytes) -> list[int]:
        """One piece of any length, by a queue of its pairs."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        queue: list[tuple[int, int, bytes]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] >= 0 and (both := parts[k] + parts[after[k]]) in self.ranks:
                heapq.heappush(queue, (self.ranks[both], k, both))

        for k in range(len(parts)):
            offer(k)
        while queue:
            _, k, both = heapq.heappop(queue)
            if not parts[k] or after[k] < 0 or parts[k] + parts[after[k]] != both:
                continue  # one of the two has merged since
            gone = after[k]
            parts[k], parts[gone], after[k] = both, b"", after[gone]
            if after[k] >= 0:
                before[after[k]] = k
            offer(k)
            offer(before[k])
        return [self.ranks[p] for p in parts if p]

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(pieces)
        groups: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            groups.setdefault(min(-(-len(piece) // 8), 5), []).append(k)
        for group, members in groups.items():
            some = [pieces[k] for k in members]
            for k, ids in zip(members, self._merge_short(some, 8 * group) if group < 5 else map(self._merge_long, some)):
                out[k] = ids
        return out

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: all ids in a row, and where each text's ids begin and end."""
        for _, _, block in blocks(column):
            start = piece_starts(block)
            end = np.append(start[1:], len(block.data))
            ids, count = self.known.of(block.data, start, end, block.hashes(start, end))
            yield ids, np.concatenate(([0], np.cumsum(count)))[np.searchsorted(start, block.offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and the byte offset at which each token begins."""
        length = self.length[ids]
        begin = np.cumsum(length) - length
        return self.bytes[np.arange(int(length.sum())) + np.repeat(self.at[ids] - begin, length)], begin


_mergers: dict[str, PairMerger] = {}


def merger(path: str) -> PairMerger:
    """This process's merger for a rank file."""
    if path not in _mergers:
        _mergers[path] = PairMerger(path)
    return _mergers[path]


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets``, the byte at which each token begins in the text."""
    workers_can_import(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merger(ranks)
        for batch in batches:
            row = 0
            for ids, at in merge.encode(batch.column(1)):
                offsets = merge.decode(ids)[1]
                many = np.diff(at)
                texts = len(many)
                first = np.repeat(offsets[np.minimum(at[:-1], max(len(ids) - 1, 0))] if len(ids) else many, many)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(offsets - first))],
                    ["doc_id", "ids", "offsets"])
                row += texts

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, offsets array<bigint>")


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """For each row: the number of ids, a digest of them, and one of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by spaces, ``decoded_sha256`` the bytes.
    """
    from hashlib import sha256

    workers_can_import(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merger(ranks)
        for batch in batches:
            row = 0
            for ids, at in merge.encode(batch.column(1)):
                raw, begin = merge.decode(ids)
                begin = np.append(begin, len(raw))[at].tolist()
                names, bounds = [*map(merge.decimal.__getitem__, ids.tolist())], at.tolist()
                texts = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts), pa.array(np.diff(at)),
                     pa.array([sha256(" ".join(names[a:b]).encode()).hexdigest() for a, b in zip(bounds, bounds[1:])]),
                     pa.array([sha256(raw[a:b]).hexdigest() for a, b in zip(begin, begin[1:])])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                row += texts

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
