"""Gradient-boosted trees for yes/no labels, kept as flat numpy node arrays.

All trees are complete and of one depth, so scoring a batch is ``depth`` rounds of array
indexing over rows and trees at once.  A feature may be bound to act in one direction
only: +1 means that a higher value never lowers the score, -1 that it never raises it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # (trees, 2 ** depth - 1)
    threshold: np.ndarray  # rows above it go right
    value: np.ndarray  # (trees, 2 ** depth)
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        score = np.full(len(x), self.base)
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        score += self.value[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smoothing: float = 1.0) -> Trees:
    """Fit by Newton steps on the logistic loss with histogram splits.

    Without rows, or with one label only, the model is that label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth)),
                  float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1)
    score = np.full(len(y), model.base)

    def best_split(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float):
        best = (1e-9, -1, 0, 0.0, 0.0)
        for f, cuts in enumerate(edges):
            if not len(cuts):
                continue
            gs = np.cumsum(np.bincount(binned[rows, f], g[rows], len(cuts) + 1))
            hs = np.cumsum(np.bincount(binned[rows, f], h[rows], len(cuts) + 1))
            gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
            left = np.clip(-gl / (hl + smoothing), low, high)
            right = np.clip(-gr / (hr + smoothing), low, high)
            whole = np.clip(-gs[-1] / (hs[-1] + smoothing), low, high)
            loss = lambda v, gg, hh: gg * v + (hh + smoothing) * v * v / 2
            gain = loss(whole, gs[-1], hs[-1]) - loss(left, gl, hl) - loss(right, gr, hr)
            gain[(hl < 1e-3) | (hr < 1e-3) | (directions[f] * (right - left) < 0)] = -1
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
        return best

    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        # The rows of each node and the bounds that splits above it set for its leaves.
        level = [(np.arange(len(y)), -np.inf, np.inf)]
        for d in range(depth):
            below = []
            for k, (rows, low, high) in enumerate(level):
                node = 2**d - 1 + k
                _, f, cut, left, right = best_split(rows, g, h, low, high) if len(rows) > 1 else (0, -1, 0, 0, 0)
                if f < 0:  # everything goes left
                    below += [(rows, low, high), (rows[:0], low, high)]
                    continue
                model.feature[t, node], model.threshold[t, node] = f, edges[f][cut]
                middle, up = (left + right) / 2, binned[rows, f] > cut
                lower = (low, middle) if directions[f] > 0 else (middle, high) if directions[f] < 0 else (low, high)
                upper = (middle, high) if directions[f] > 0 else (low, middle) if directions[f] < 0 else (low, high)
                below += [(rows[~up], *lower), (rows[up], *upper)]
            level = below
        for k, (rows, low, high) in enumerate(level):
            if len(rows):
                value = rate * float(np.clip(-g[rows].sum() / (h[rows].sum() + smoothing), low, high))
                model.value[t, k] = value
                score[rows] += value
    return model
