"""Token ids of whole texts by the tokenizers library, each distinct word encoded once.

A byte-level tokenizer lets a word take the one space before it, and a word tokenizer drops
white space; in both, no token reaches over a space that a word follows, nor from a letter
to a stop behind it.  Texts are cut there, and only pieces that this process hasn't met yet are encoded.

Words of Latin letters go straight to a byte-pair merger that has the ranks of the tokenizer's own
file; it gives the same ids without an object for each token.  All other text goes through the library.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from .chunk_ids import ChunkIds
from .textblocks import SPACES, blocks

#: The split that byte-level tokenizers apply when their file asks for it without stating one.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes after a space at which a text isn't cut: white space, or the first byte of it.
_UNCUT = SPACES.copy()
_UNCUT[[*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTERS, _STOPS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_STOPS[[*b",.;:!?)"]] = True
_LATIN = regex.compile("[ -~À-ɏ]+")


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _merger(model: dict) -> tuple[bytes, Callable[[bytes], list[int]]]:
    """What marks a word's end, and a function that merges the bytes of a word into ids.

    A vocabulary may tell letters that end a word from others.  The mark is a byte that no UTF-8
    text holds, and its merge with the last letter comes before all others.
    """
    suffix, single = model["end_of_word_suffix"] or "", {letter: b for b, letter in enumerate(_byte_letters())}
    end, ranks = b"\xff" if suffix else b"", {}
    for token, number in model["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        letters = token.removesuffix(suffix) if ends else token
        spelled = bytes(single[c] for c in letters) if all(c in single for c in letters) else b""
        if spelled and not (end and end in spelled):
            ranks[spelled + end * ends] = number
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    numbers = [model["vocab"]["".join(m)] for m in merges]
    if numbers != sorted(numbers):
        raise ValueError("the vocabulary isn't in the order of its merges")
    encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return end, encoding._core_bpe.encode_single_piece


@lru_cache(1)
def _tokenizer(path: str) -> tuple[dict, Tokenizer, bytes, Callable[[bytes], list[int]]]:
    """What a worker keeps from task to task: the tokenizer itself, which is small."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rules = {k: parts[k] for k in ("pre_tokenizer", "normalizer")}
    return rules, tokenizer, *_merger(parts["model"])


class TextEncoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, path: str):
        parts, self.tokenizer, self.end, self.merged = _tokenizer(path)
        before, form = parts["pre_tokenizer"], parts["normalizer"]
        if before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not form:
            self.split, self.lower = regex.compile(BYTE_LEVEL_SPLIT), False
        elif before["type"] == "Sequence" and {"type": "Lowercase"} in form["normalizers"]:
            self.split, self.lower = regex.compile(before["pretokenizers"][0]["pattern"]["Regex"]), True
        else:
            raise ValueError(f"{path}: only byte-level and lower-case word tokenizers can be cut at spaces")
        self.size = self.tokenizer.get_vocab_size()
        self.words: dict[str, list[int]] = {}
        self.known = ChunkIds(self._encode)

    def _word(self, word: str) -> list[int]:
        if (ids := self.words.get(word)) is None:
            if len(self.words) > 50_000:
                self.words.clear()
            ids = self.words[word] = self.merged(word.encode() + self.end)
        return ids

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = []
        for piece in pieces:
            text = piece.decode()
            word = text[text[0] == " ":]
            if word.isalpha() and (word.isascii() or _LATIN.fullmatch(word)) and (lower := word.lower()).isalpha():
                # Without lower-casing each piece is a new word, as the ids of whole pieces are kept.
                out.append(self._word(lower) if self.lower else self.merged(piece))
            elif _LATIN.fullmatch(text):
                found = self.split.findall(text.lower() if self.lower else text)
                out.append(self._word(found[0]) if len(found) == 1 else [i for w in found for i in self._word(w)])
            else:
                out.append(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return out

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string column; null counts as empty."""
        for _, _, block in blocks(column, 1 << 19):
            data = block.data
            cut = np.zeros(len(data) + 1, bool)
            cut[:-2] = (data[:-1] == 0x20) & ~_UNCUT[data[1:]] if len(data) else False
            # A space that ends a text has no word behind it in that text.
            cut[np.maximum(block.offsets[1:] - 1, 0)] = False
            cut[1:-1] |= _STOPS[data[1:]] & _LETTERS[data[:-1]]
            cut[block.offsets] = True
            start = np.flatnonzero(cut[:-1])
            end = np.append(start[1:], len(data))
            ids, count = self.known.of(data, start, end, block.hashes(start, end))
            total = np.concatenate(([0], np.cumsum(count)))
            at = total[np.searchsorted(start, block.offsets)]
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                yield ids[a:b]


def encoder(path: str) -> TextEncoder:
    """An encoder for one task: a reused Python worker would hold its words in memory for good."""
    return TextEncoder(path)
