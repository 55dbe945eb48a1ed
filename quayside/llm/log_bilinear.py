"""A log-bilinear model of word classes in numpy, trained by noise-contrastive estimation.

The classes of the last few tokens are vectors; each place before the token has its own matrix.
Their sum is multiplied with the output vector of each class, which gives the class's score.
Training tells true next classes from noise, so it needs no sum over all classes.  Scoring
makes that sum, by one matrix product for many tokens, and so gives true probabilities.
"""

from __future__ import annotations

import numpy as np

PLACES, WIDTH = 3, 16

Parameters = dict[str, np.ndarray]


def new_parameters(shares: np.ndarray, seed: int = 13) -> Parameters:
    """A model that predicts ``shares`` of the classes at every place."""
    rng, classes = np.random.default_rng(seed), len(shares)
    return {"seen": rng.normal(0, 0.3, (classes, WIDTH)).astype(np.float32),
            "place": (np.eye(WIDTH) + rng.normal(0, 0.05, (PLACES, WIDTH, WIDTH))).astype(np.float32),
            "next": np.zeros((classes, WIDTH), np.float32), "base": np.log(shares).astype(np.float32)[:, None]}


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes at each place before every token; class 0 stands before a text.

    ``first`` is each token's number in its text.
    """
    out = np.zeros((PLACES, len(classes)), np.int64)
    for k in range(PLACES):
        out[k, k + 1:] = np.where(first[k + 1:] > k, classes[:max(len(classes) - k - 1, 0)], 0)
    return out


def _expected(p: Parameters, before: np.ndarray) -> np.ndarray:
    moved = p["seen"] @ p["place"]
    return sum(moved[k][before[k]] for k in range(PLACES))


def log_shares(p: Parameters, classes: np.ndarray, before: np.ndarray, batch: int = 512) -> np.ndarray:
    """The natural logarithm of each token's class probability, given the classes before it."""
    out = np.empty(len(classes))
    for a in range(0, len(classes), batch):
        scores = _expected(p, before[:, a:a + batch]) @ p["next"].T
        scores += p["base"][:, 0]
        true = scores[np.arange(len(scores)), classes[a:a + batch]].astype(float)
        highest = scores.max(1)
        scores -= highest[:, None]
        out[a:a + batch] = true - highest - np.log(np.exp(scores, out=scores).sum(1))
    return out


class Trainer:
    """Steps of adaptive size over batches of tokens."""

    def __init__(self, p: Parameters, shares: np.ndarray, rate: float, noise: int = 48, seed: int = 13):
        self.p, self.rate, self.noise = {k: v.copy() for k, v in p.items()}, rate, noise
        self.log_shares = np.log(shares * noise).astype(np.float32)
        self.limits = np.cumsum(shares)
        self.rng = np.random.default_rng(seed)
        self.squares = {k: np.full_like(v, 1e-4) for k, v in p.items()}

    def learn(self, classes: np.ndarray, before: np.ndarray, batch: int = 2048) -> None:
        """Learn from all tokens, in a mixed order."""
        order = self.rng.permutation(len(classes))
        for a in range(0, len(order), batch):
            chosen = order[a:a + batch]
            self._step(classes[chosen], before[:, chosen])

    def _step(self, true: np.ndarray, before: np.ndarray) -> None:
        p, classes = self.p, len(self.limits)
        false = np.minimum(np.searchsorted(self.limits, self.rng.random(self.noise)), classes - 1)
        expected = _expected(p, before)
        base = p["base"][:, 0] - self.log_shares
        real = (expected * p["next"][true]).sum(1) + base[true]
        made_up = expected @ p["next"][false].T + base[false]
        # How far each judgement is from certain, and on which side.
        real = (0.5 - 0.5 * np.tanh(0.5 * real)) / len(true)
        made_up = -(0.5 + 0.5 * np.tanh(0.5 * made_up)) / len(true)
        up = real[:, None] * p["next"][true] + made_up @ p["next"][false]
        g = {"next": _added(true, real[:, None] * expected, classes),
             "base": np.bincount(true, real, classes)[:, None], "seen": np.zeros_like(p["seen"]),
             "place": np.empty_like(p["place"])}
        np.add.at(g["next"], false, made_up.T @ expected)
        np.add.at(g["base"][:, 0], false, made_up.sum(0))
        for k in range(PLACES):
            moved = _added(before[k], up, classes)
            g["place"][k] = p["seen"].T @ moved
            g["seen"] += moved @ p["place"][k].T
        for k, slope in g.items():
            self.squares[k] += slope * slope
            p[k] += self.rate * slope / np.sqrt(self.squares[k])


def _added(rows: np.ndarray, values: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The sums of the vectors that belong to each class."""
    at = rows[:, None] * values.shape[1] + np.arange(values.shape[1])
    return np.bincount(at.ravel(), values.ravel(), classes * values.shape[1]).reshape(classes, -1).astype(np.float32)
