"""Gradient-boosted trees for small tables of features."""

from __future__ import annotations

import numpy as np

from skiplens.llm.learning import sigmoid

ROUNDS, RATE, LEAST_ROWS, CUTS = 40, 0.3, 5, 24


def _split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and cut that gain most; feature -1 if no cut leaves enough rows on both sides."""
    best, found = 1e-9, (-1, 0.0)
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for feature in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS), method="lower"))[:-1]:
            left = x[:, feature] <= cut
            if LEAST_ROWS <= left.sum() <= len(x) - LEAST_ROWS:
                g, h = gradient[left].sum(), weight[left].sum()
                gain = g ** 2 / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1) - whole
                if gain > best:
                    best, found = gain, (feature, float(cut))
    return found


class BoostedTrees:
    """Trees of two levels; each is a list of (feature, cut) for the root and its sides, and four leaf values."""

    def __init__(self):
        self.constant, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        self.constant = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        raw = np.full(len(y), self.constant)
        for _ in range(ROUNDS if len(y) else 0):
            p = sigmoid(raw)
            gradient, weight = y - p, p * (1 - p)
            root = _split(x, gradient, weight)
            if root[0] < 0:
                break
            left = x[:, root[0]] <= root[1]
            sides = [_split(x[rows], gradient[rows], weight[rows]) for rows in (left, ~left)]
            leaf = self._leaf(x, root, sides)
            values = [RATE * gradient[leaf == i].sum() / (weight[leaf == i].sum() + 1) for i in range(4)]
            self.trees.append((root, sides, np.array(values)))
            raw += self.trees[-1][2][leaf]
        return self

    @staticmethod
    def _leaf(x: np.ndarray, root: tuple, sides: list[tuple]) -> np.ndarray:
        right = x[:, root[0]] > root[1]
        deeper = [x[:, f] > cut if f >= 0 else np.zeros(len(x), dtype=bool) for f, cut in sides]
        return 2 * right + np.where(right, deeper[1], deeper[0])

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.constant + sum([values[self._leaf(x, root, sides)] for root, sides, values in self.trees], np.zeros(len(x))))
