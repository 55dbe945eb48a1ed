"""The main text of web pages, by a linear-chain conditional random field.

A page is a chain of leaf blocks, each either main text or not.  Features are the block's
ancestor tags, the words in their classes and ids, and the shape of its text; neighbours
tend to share a label.  The field is trained on labelled pages, and Viterbi decoding picks
the likeliest labels of a page.

Null, empty and text-free pages give an empty text.  Pages are read one by one, so repeated
rows give equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import workers_can_import
from .html_blocks import LeafBlock, leaf_blocks
from .labelled_pages import labelled_pages


def features(block: LeafBlock) -> list[str]:
    text, words = block.text, block.text.count(" ") + 1
    share = block.linked / len(text)
    found = [f"in {tag}" for tag in set(block.ancestors) - {"html", "body"}]
    found += [f"name {name}" for name in block.names]
    found += [f"tag {block.ancestors[-1] if block.ancestors else ''}", f"words {min(words.bit_length(), 7)}",
              f"linked {0 if share == 0 else 1 if share < 0.5 else 2}", "any"]
    if text[-1] in ".!?\"'":
        found.append("sentence")
    if "©" in text:
        found.append("copyright")
    return found


@dataclass
class ChainField:
    """Scores of label 1 over label 0 for each feature, and of neighbouring labels."""

    weights: dict[str, float]
    moves: list[list[float]]

    def decode(self, blocks: list[LeafBlock]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (a, b), (c, d) = self.moves
        no = yes = 0.0
        back = []
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in features(block))
            if k:
                from_no = (no + a >= yes + c, no + b >= yes + d)
                no, yes = max(no + a, yes + c), max(no + b, yes + d)
                back.append(from_no)
            yes += score
        labels = [yes > no] if blocks else []
        for from_no in reversed(back):
            labels.append(not from_no[labels[-1]])
        return labels[::-1]


def train_field(pages: list[list[LeafBlock]], rounds: int = 250, rate: float = 0.1, decay: float = 1e-4) -> ChainField:
    """Maximise the likelihood of the labels, all pages at once, by Adam steps.

    ``decay`` keeps weights of rare features small.
    """
    pages = [p for p in pages if p]
    names = sorted({f for page in pages for block in page for f in features(block)})
    number = {f: k for k, f in enumerate(names)}
    longest = max(map(len, pages), default=0)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, page in enumerate(pages):
        for k, block in enumerate(page):
            x[p, k, [number[f] for f in features(block)]] = 1
            y[p, k], real[p, k] = block.labelled, True
    x, flat = x.reshape(-1, len(names)), real.ravel()
    x = x[flat]
    seen = np.zeros((2, 2))
    both = real[:, 1:] & real[:, :-1]
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)

    theta = np.zeros(len(names) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        score = np.zeros(real.size)
        score[flat] = x @ theta[:-4]
        score, moves = score.reshape(real.shape), theta[-4:].reshape(2, 2)
        # Forward and backward messages; padding passes them on unchanged.
        ahead, behind = np.zeros((longest, len(pages), 2)), np.zeros((longest, len(pages), 2))
        emit = np.stack([np.zeros_like(score), score], 2).transpose(1, 0, 2)
        ahead[0] = emit[0]
        for k in range(1, longest):
            ahead[k] = np.logaddexp(ahead[k - 1][:, :1] + moves[0], ahead[k - 1][:, 1:] + moves[1]) + emit[k]
        for k in range(longest - 2, -1, -1):
            later = behind[k + 1] + emit[k + 1]
            message = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
            behind[k] = np.where(real[:, k + 1, None], message, 0)
        total = np.logaddexp(*np.moveaxis(ahead[0] + behind[0], -1, 0))
        share = np.exp(ahead + behind - total[None, :, None])[:, :, 1].T
        pair = np.exp(ahead[:-1, :, :, None] + moves + (behind + emit)[1:, :, None, :] - total[None, :, None, None])
        pair = (pair * both.T[:, :, None, None]).sum((0, 1))
        slope = np.concatenate((x.T @ (y - share)[real], (seen - pair).ravel())) / len(pages) - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ChainField(dict(zip(names, theta[:-4].tolist())), theta[-4:].reshape(2, 2).tolist())


def main_text(html: str | None, field: ChainField) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, field.decode(blocks)) if main)


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``labelled`` are training pages whose main parts carry ``data-label="main"``; by default
    the made-up ones of :mod:`labelled_pages`.
    """
    workers_can_import(pages.sparkSession)
    field = train_field([leaf_blocks(p) for p in (labelled_pages() if labelled is None else labelled)])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), field) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
