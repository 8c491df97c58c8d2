"""Boosted decision trees for two classes, fitted with numpy on binned columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Nodes as parallel arrays. A row goes left if its value is at most the limit."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while (inner := self.feature[at] >= 0).any():
            right = x[rows, self.feature[at]] > self.limit[at]
            at = np.where(inner, self.left[at] + right, at)
        return self.value[at]

    def paths(self) -> list[list[tuple[int, bool, float]]]:
        """The conditions (feature, is greater, limit) on the way to each node but the root."""
        found, open_nodes = [], [(0, [])]
        while open_nodes:
            node, path = open_nodes.pop()
            if path:
                found.append(path)
            if self.feature[node] >= 0:
                for side in (0, 1):
                    step = (int(self.feature[node]), bool(side), float(self.limit[node]))
                    open_nodes.append((int(self.left[node]) + side, [*path, step]))
        return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
              least_rows: int = 5, bins: int = 64) -> tuple[float, list[Tree]]:
    """A base score and trees whose summed scores are the log odds of y = 1."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    if len(y) < 2 * least_rows or y.min() == y.max():
        return base, []
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
             for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total, out = np.full(len(y), base), []
    for _ in range(trees):
        p = sigmoid(total)
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        feature, limit, left, value = [-1], [0.0], [0], [0.0]
        open_nodes = [(0, np.arange(len(y)), 0)]
        while open_nodes:
            node, rows, level = open_nodes.pop()
            s, c = slope[rows].sum(), curve[rows].sum()
            value[node] = rate * s / (c + 1)
            if level == depth or len(rows) < 2 * least_rows:
                continue
            best = (1e-3, -1, 0)
            for f in range(x.shape[1]):
                own = codes[rows, f]
                size = len(edges[f]) + 1
                n = np.cumsum(np.bincount(own, minlength=size))[:-1]
                a = np.cumsum(np.bincount(own, slope[rows], size))[:-1]
                b = np.cumsum(np.bincount(own, curve[rows], size))[:-1]
                gain = a ** 2 / (b + 1) + (s - a) ** 2 / (c - b + 1) - s ** 2 / (c + 1)
                gain[(n < least_rows) | (len(rows) - n < least_rows)] = 0
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            if best[1] < 0:
                continue
            _, f, cut = best
            feature[node], limit[node], left[node] = f, edges[f][cut], len(feature)
            right = codes[rows, f] > cut
            for side in (0, 1):
                open_nodes.append((len(feature), rows[right == side], level + 1))
                feature.append(-1), limit.append(0.0), left.append(0), value.append(0.0)
        out.append(Tree(*(np.array(v) for v in (feature, limit, left, value))))
        total = total + out[-1].scores(x)
    return base, out
