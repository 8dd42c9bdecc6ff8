"""A generalised additive model with pairwise interactions, learned by cyclic boosting.

Every feature is cut into bins. In turn, over and over, each feature gets a shallow tree that
improves the prediction a little; as a tree over one feature is a step function, the trees of a
feature add up to one lookup table. The pairs of features whose interplay explains most of what
is left then get two-dimensional tables in the same way. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 120
PAIR_ROUNDS = 60
RATE = 0.15
# Evidence (sum of second derivatives) that a leaf is shrunk by.
SHRINK = 2.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step function over the bins that a tree of ``depth`` levels fits to the sums of
    gradients and second derivatives in each bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1),
                               _shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SHRINK))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a pair's table into four, one cut per feature: its gain and values."""
    def parts(x: np.ndarray) -> list[np.ndarray]:
        both = x.cumsum(0).cumsum(1)
        low, a, b = both[:-1, :-1], both[:-1, -1:], both[-1:, :-1]
        return [low, a - low, b - low, both[-1, -1] - a - b + low]
    gs, hs = parts(g), parts(h)
    gains = sum(_gain(a, b) for a, b in zip(gs, hs, strict=True))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    low, right, down, far = (a[i, j] / (b[i, j] + SHRINK) for a, b in zip(gs, hs, strict=True))
    values = np.full(g.shape, far)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1] = low, right, down
    return float(gains[i, j]), values


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T, strict=True)], 1)

    def coarse(self, bins: np.ndarray) -> np.ndarray:
        """The bins of the pair tables. They share out the bins that a feature has, so that one with
        few values keeps them apart."""
        return bins * PAIR_BINS // np.maximum([len(e) + 1 for e in self.edges], PAIR_BINS)

    def _sum(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(1)
        coarse = self.coarse(bins)
        for (i, j), table in self.pairs.items():
            total += table[coarse[:, i], coarse[:, j]]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``features``."""
        return 1 / (1 + np.exp(-np.clip(self._sum(self.bins(features)), -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learns the tables from rows of features and labels of 0 or 1; without rows, all score 0.5."""
    n = features.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x, inner)) if len(x) else np.empty(0) for x in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((n, BINS)))
    if not len(labels):
        return model
    bins = model.bins(features)
    coarse = model.coarse(bins)
    total = model._sum(bins)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, labels - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i in range(n):
            step = RATE * _shallow_tree(*sums(bins[:, i], BINS))
            model.tables[i] += step
            total += step[bins[:, i]]
    cells = {pair: coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]] for pair in combinations(range(n), 2)}

    def best(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quadrants(*(x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)))

    chosen = sorted(cells, key=lambda pair: -best(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * best(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model
