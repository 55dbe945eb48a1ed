"""Toxicity of whole texts, by a small bidirectional gated recurrent network in numpy.

A word enters as the sum of vectors for the word itself and for its character sequences, so
unseen forms of a known insult still score.  Both reading directions meet in an attention
pooling over the words of a window.  Windows overlap by a quarter and cover the whole text; a
text scores as its most toxic window.

Labels belong to texts, not to windows.  Training therefore alternates: score all windows of
the labelled texts, then learn from the window of each text that scores highest.

Null and empty texts, and texts without letters or digits, score 0.  Texts are scored one by
one, so repeated rows get equal scores; an empty table gives an empty result.  Without
labels of both kinds every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import
from .textblocks import Block, mix, ranges, utf8

WINDOW, STRIDE = 32, 24
TABLE, WIDTH, HIDDEN = 1 << 15, 12, 8

# Lower-case letters, digits and everything beyond ASCII form words; the rest parts them.
_READ = np.full(256, 0x20, np.uint8)
for _c in range(256):
    if _c >= 0x80 or chr(_c).isalnum():
        _READ[_c] = ord(chr(_c).lower()) if _c < 0x80 else _c

Parameters = dict[str, np.ndarray]


class Reading:
    """The words of a block of texts as vector numbers, and the windows over them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        block = Block(_READ[data], offsets)
        hashes = block.hashes(block.word_start, block.word_end)
        _, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        start, end = block.word_start[first], block.word_end[first]
        # Each distinct word: itself, then its runs of 3 and 4 bytes, the space before it included.
        runs = [np.maximum(end - start + 2 - size, 0) for size in (3, 4)]
        total = 1 + runs[0] + runs[1]
        self.begin = np.cumsum(total) - total
        self.vector = np.zeros(int(total.sum()), np.int64)
        self.vector[self.begin] = mix(hashes[first]) % np.uint64(TABLE)
        padded = np.concatenate(([0x20], block.data, [0x20])).astype(np.uint64)
        for size, many, after in ((3, runs[0], 1), (4, runs[1], 1 + runs[0])):
            number = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            at = np.repeat(start, many) + number
            # The byte before a word counts as a space, also where a text begins.
            value = np.where(number == 0, np.uint64(0x20), padded[at]) + np.uint64(size << 32)
            for k in range(1, size):
                value = (value << np.uint64(8)) | padded[at + k]
            self.vector[np.repeat(self.begin + after, many) + number] = mix(value) % np.uint64(TABLE)
        counts = np.diff(block.words_at)
        windows = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
        self.text = np.repeat(np.arange(block.n), windows)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.first = block.words_at[self.text] + number * STRIDE
        self.last = block.words_at[self.text + 1]


def _new_parameters(rng: np.random.Generator) -> Parameters:
    draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
    return {"table": rng.normal(0, 0.1, (TABLE, WIDTH)).astype(np.float32),
            "in": draw(2, WIDTH, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "again": draw(2, HIDDEN, 3 * HIDDEN), "look": draw(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1),
            "base": np.zeros((1, 1), np.float32)}


def _summed(p: Parameters, reading: Reading) -> np.ndarray:
    """The input vector of each distinct word."""
    return np.add.reduceat(p["table"][reading.vector], reading.begin, axis=0)


def _forward(p: Parameters, reading: Reading, chosen: np.ndarray, summed: np.ndarray | None = None):
    """Logits of the chosen windows; without ``summed``, also what the backward pass needs."""
    keep = summed is None
    place = reading.first[chosen][None, :] + np.arange(WINDOW)[:, None]
    real = (place < reading.last[chosen])[:, :, None]
    word = reading.word[np.minimum(place, len(reading.word) - 1)]
    if keep:  # only the words of these windows
        used, word = np.unique(word, return_inverse=True)
        word = word.reshape(place.shape)
        many = np.diff(np.append(reading.begin, len(reading.vector)))[used]
        begin = np.cumsum(many) - many
        vector = reading.vector[np.arange(int(many.sum())) + np.repeat(reading.begin[used] - begin, many)]
        summed = np.add.reduceat(p["table"][vector], begin, axis=0)
    states = np.zeros((WINDOW, len(chosen), 2 * HIDDEN), np.float32)
    steps = []
    for d in (0, 1):
        given = summed @ p["in"][d] + p["bias"][d]
        h = np.zeros((len(chosen), HIDDEN), np.float32)
        for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
            x, y = given[word[t]], h @ p["again"][d]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:, :2 * HIDDEN] + y[:, :2 * HIDDEN]))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * y[:, 2 * HIDDEN:])
            if keep:
                steps.append((d, t, h, z, r, new, y[:, 2 * HIDDEN:]))
            h = np.where(real[t], new + z * (h - new), h)
            states[t, :, d * HIDDEN:(d + 1) * HIDDEN] = h
    look = np.where(real, states @ p["look"], -1e9)
    look = np.exp(look - look.max(0))
    look /= look.sum(0)
    pooled = (look * states).sum(0)
    logits = (pooled @ p["out"] + p["base"])[:, 0]
    return (logits, (real, word, vector, begin, summed, states, steps, look, pooled)) if keep else logits


def _slopes(p: Parameters, kept: tuple, error: np.ndarray) -> Parameters:
    """The gradient of the loss for ``error``, its slope by each logit."""
    real, word, vector, begin, summed, states, steps, look, pooled = kept
    g = {k: np.zeros_like(v) for k, v in p.items()}
    error = error[:, None].astype(np.float32)
    g["out"], g["base"] = pooled.T @ error, error.sum(keepdims=True)
    d_pooled = error @ p["out"].T
    d_look = look * ((states - pooled) * d_pooled).sum(2, keepdims=True)
    g["look"] = (states * d_look).sum((0, 1))[:, None]
    d_states = look * d_pooled + d_look * p["look"][:, 0]
    d_summed = np.zeros_like(summed)
    for d in (0, 1):
        d_given = np.zeros((len(summed), 3 * HIDDEN), np.float32)
        d_h = np.zeros((states.shape[1], HIDDEN), np.float32)
        for _, t, h, z, r, new, y in reversed([s for s in steps if s[0] == d]):
            d_h = d_h + d_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
            here = np.where(real[t], d_h, 0)
            d_new = here * (1 - z) * (1 - new * new)
            d_z = here * (h - new) * z * (1 - z)
            d_r = d_new * y * r * (1 - r)
            d_y = np.concatenate((d_z, d_r, d_new * r), 1)
            np.add.at(d_given, word[t], np.concatenate((d_z, d_r, d_new), 1))
            g["again"][d] += h.T @ d_y
            d_h = np.where(real[t], here * z + d_y @ p["again"][d].T, d_h)
        g["in"][d], g["bias"][d] = summed.T @ d_given, d_given.sum(0)
        d_summed += d_given @ p["in"][d].T
    many = np.diff(np.append(begin, len(vector)))
    np.add.at(g["table"], vector, np.repeat(d_summed, many, axis=0))
    return g


def _best_windows(p: Parameters, reading: Reading) -> tuple[np.ndarray, np.ndarray]:
    """The logits of all windows, and for each text with words its best window."""
    summed = _summed(p, reading) if len(reading.text) else None
    logits = np.concatenate([np.zeros(0, np.float32), *(
        _forward(p, reading, np.arange(a, min(a + 2048, len(reading.text))), summed)
        for a in range(0, len(reading.text), 2048))])
    order = np.lexsort((logits, reading.text))
    return logits, order[np.append(np.diff(reading.text[order]) > 0, True)] if len(order) else order


def train_network(texts: pa.Array, toxic: np.ndarray, rounds: int = 14, batch: int = 256, rate: float = 0.01,
                  seed: int = 5) -> Parameters | None:
    """Fit by Adam steps; None if the labels aren't of both kinds."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return None
    rng = np.random.default_rng(seed)
    data, offsets = utf8(texts)
    reading = Reading(data, offsets)
    p = _new_parameters(rng)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for turn in range(rounds):
        some = rng.permutation(len(reading.text))
        chosen = some[np.unique(reading.text[some], return_index=True)[1]]
        if turn > 1:
            best = _best_windows(p, reading)[1]
            # Clean texts also teach by a window taken at random.
            chosen = np.concatenate((best, chosen[toxic[reading.text[chosen]] == 0]))
        chosen = rng.permutation(chosen)
        for a in range(0, len(chosen), batch):
            windows = chosen[a:a + batch]
            logits, kept = _forward(p, reading, windows)
            error = (1 / (1 + np.exp(-logits)) - toxic[reading.text[windows]]) / len(windows)
            step += 1
            for k, slope in _slopes(p, kept, error).items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope * slope - second[k])
                p[k] -= rate * (1 - turn / rounds) * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return p


def score_texts(p: Parameters | None, texts: pa.Array) -> np.ndarray:
    """The toxicity of each text, from 0 to 1."""
    data, offsets = utf8(texts)
    score = np.zeros(len(texts))
    if p is None:
        return score
    for a, b in ranges(offsets, 1 << 21):
        reading = Reading(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        logits, best = _best_windows(p, reading)
        score[a + reading.text[best]] = 1 / (1 + np.exp(-logits[best].astype(float)))
    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_of_a_kind: int = 2500) -> Parameters | None:
    """A network that predicts ``labels.toxic`` from the whole texts of ``docs``.

    ``most_of_a_kind`` bounds the labelled texts of either kind that are read, chosen by a hash
    of the id; they are what reaches the driver.
    """
    usable = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    kinds = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_of_a_kind)
             for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(kinds[0].union(kinds[1])), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().combine_chunks()
            .sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    text = rows.column("text").combine_chunks()
    return train_network(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, rows.column("toxic").to_numpy())


def toxicity_scores(docs: DataFrame, network: Parameters | None) -> DataFrame:
    """``doc_id, score`` for every row."""
    workers_can_import(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(network, batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
