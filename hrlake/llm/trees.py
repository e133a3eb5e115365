"""Small gradient-boosted trees for models fitted on a bounded sample of rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A binary tree in heap order: node i has children 2i+1 (value <= threshold) and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), int), np.arange(len(x))
        while True:
            f = self.feature[at]
            if (f < 0).all():
                return self.value[at]
            at = np.where(f < 0, at, 2 * at + 1 + (x[rows, f] > self.threshold[at]))

    def rules(self) -> list[tuple[tuple[int, bool, float], ...]]:
        """The path to every node but the root, as (feature, above threshold?, threshold) terms."""
        paths = {0: ()}
        for i, f in enumerate(self.feature):
            if f >= 0 and i in paths:
                for side in (0, 1):
                    paths[2 * i + 1 + side] = (*paths[i], (int(f), bool(side), float(self.threshold[i])))
        return [p for p in paths.values() if p]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3,
                      bins: int = 32, least: float = 5.0) -> list[Tree]:
    """Fit log-loss boosted trees; the summed values of all trees are the log odds.

    Splits are searched over at most ``bins`` quantiles of each feature. ``least`` is the
    smallest Hessian sum a child may have, so no leaf rests on a handful of rows.
    """
    n, m = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[:-1])) for j in range(m)]
    binned = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], 1)
    slot = binned + np.arange(m) * (bins + 1)
    score, fitted = np.zeros(n), []
    for _ in range(trees):
        p = sigmoid(score)
        grad, hess = y - p, np.maximum(p * (1 - p), 1e-6)
        size = 2 ** (depth + 1) - 1
        tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size))
        members = {0: np.arange(n)}
        for i in range(size):
            if i not in members:
                continue
            rows = members.pop(i)
            g, h = grad[rows].sum(), hess[rows].sum()
            tree.value[i] = rate * g / (h + 1)
            if 2 * i + 2 >= size:
                continue
            flat = slot[rows].ravel()
            left_g, left_h = (np.cumsum(np.bincount(flat, np.repeat(v[rows], m), m * (bins + 1)).reshape(m, -1), 1)
                              for v in (grad, hess))
            gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
            gain[(left_h < least) | (h - left_h < least)] = 0
            f, b = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, b] <= 1e-6 or b >= len(cuts[f]):
                continue
            tree.feature[i], tree.threshold[i] = f, cuts[f][b]
            above = binned[rows, f] > b
            members[2 * i + 1], members[2 * i + 2] = rows[~above], rows[above]
        score += tree.predict(x)
        fitted.append(tree)
    return fitted
