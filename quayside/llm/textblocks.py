"""Word and line arrays over blocks of UTF-8 text, for vectorised text operators.

An Arrow string column already holds its texts back to back as UTF-8 bytes.  A block is
a run of such texts; words, lines and their hashes are found for the whole block with a
few numpy passes instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: space and the bytes 0x09 to 0x0D.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text in a block; its arrays take about 70 times as much memory.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOL_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 22:
            _powers[base] = table
    return table[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def ranges(offsets: np.ndarray, most_bytes: int = BLOCK_BYTES, most_rows: int = 1000) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs of about ``most_bytes``; a longer text is a run by itself."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + most_rows, n)
        yield at, end
        at = end


class Block:
    """Texts ``offsets[i]:offsets[i + 1]`` of ``data`` with their words and lines."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self.space = SPACES[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        word = ~self.space
        begins, ends = word.copy(), word.copy()
        begins[1:] &= self.space[:-1] | first[1:-1]
        ends[:-1] &= self.space[1:] | first[1:-1]
        self.word_start, self.word_end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        #: Words of text i are ``words_at[i]:words_at[i + 1]``.
        self.words_at = np.searchsorted(self.word_start, offsets)
        self._prefix: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end, wherever they stand."""
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_SYMBOL_CODES[self.data] * _power_table(_BASE, len(self.data)), out=self._prefix[1:])
        value = (self._prefix[end] - self._prefix[start]) * _power_table(_BASE_INVERSE, len(self.data) + 1)[start]
        return mix(value + (end - start).astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text holds."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def shingles(self, size: int, short_texts: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, their texts and first words.

        With ``short_texts``, a text of fewer words gives one shingle of all its words.
        """
        words = self.hashes(self.word_start, self.word_end)
        counts = np.diff(self.words_at)
        text = np.repeat(np.arange(self.n), np.maximum(counts - size + 1, 0))
        skipped = np.minimum(counts, size - 1)
        before = np.concatenate(([0], np.cumsum(skipped)[:-1])) if self.n else skipped
        first = np.arange(len(text)) + before[text]
        value = np.zeros(len(first), np.uint64)
        for k in range(size):
            value = value * np.uint64(_BASE) + words[first + k]
        value = mix(value)
        if short_texts and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
            whole = np.zeros(len(few), np.uint64)
            for k in range(size - 1):
                more = counts[few] > k
                whole[more] = whole[more] * np.uint64(_BASE) + words[self.words_at[few[more]] + k]
            value = np.concatenate((value, mix(whole + counts[few].astype(np.uint64))))
            text, first = np.concatenate((text, few)), np.concatenate((first, self.words_at[few]))
        return value, text, first


def blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """The column in blocks: first row, end row and the block of their texts."""
    data, offsets = utf8(column)
    for at, end in ranges(offsets, most_bytes):
        yield at, end, Block(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])


def by_text(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One sortable number for a text of a block (fewer than 1024) and a hash in it."""
    return (text.astype(np.uint64) << np.uint64(54)) | (value >> np.uint64(10))
