"""Gradient-boosted decision trees for two classes over small whole-number features, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A complete tree: inner nodes in heap order, then the value of each leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def values(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(at) and at[0] < len(self.feature):
            at = 2 * at + 1 + (x[rows, self.feature[at]] > self.cut[at])
        return self.leaf[at - len(self.feature)]


@dataclass
class BoostedTrees:
    start: float
    trees: list[Tree]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        return 1 / (1 + np.exp(-np.clip(self.start + sum((t.values(x) for t in self.trees), np.zeros(len(x))), -50, 50)))


def quantiles(values: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The values below which the given shares of all rows lie, where every value stands for ``counts`` rows."""
    order = np.argsort(values, kind="stable")
    ends = np.cumsum(counts[order])
    return values[order][np.searchsorted(ends, np.floor(shares * (ends[-1] - 1)), side="right")]


def boost(x: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, rounds: int = 30, depth: int = 3, rate: float = 0.3, least: float = 1.0) -> BoostedTrees:
    """Fit to rows ``x`` with labels 0 and 1, each standing for ``counts`` equal rows, minimising the logistic loss by Newton steps."""
    counts = np.ones(len(y)) if counts is None else counts
    share = (counts @ y + 1) / (counts.sum() + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    total = np.full(len(y), model.start)
    cuts = [np.unique(quantiles(column, counts, np.linspace(0, 1, 17)[:-1])) for column in x.T] if len(x) else []
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = counts * (y - p), counts * p * (1 - p)
        inner = (1 << depth) - 1
        tree = Tree(np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1))
        at = np.zeros(len(y), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            best = 1e-6
            g, h = slope[own], bend[own]
            for k, options in enumerate(cuts):
                above = x[own, k][:, None] > options
                up_g, up_h = g @ above, h @ above
                gain = up_g**2 / (up_h + least) + (g.sum() - up_g) ** 2 / (h.sum() - up_h + least) - g.sum() ** 2 / (h.sum() + least)
                if len(own) and gain.max() > best:
                    best, tree.feature[node], tree.cut[node] = gain.max(), k, options[gain.argmax()]
            at[own] = 2 * node + 1 + (x[own, tree.feature[node]] > tree.cut[node])
        places = at - inner
        tree.leaf = rate * np.bincount(places, slope, inner + 1) / (np.bincount(places, bend, inner + 1) + least)
        total += tree.leaf[places]
        model.trees.append(tree)
    return model
