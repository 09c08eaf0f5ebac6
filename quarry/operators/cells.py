"""Space cut into cells, so that a search can skip what lies too far away.

A k-d tree is built from a bounded sample of the reference rows: each node cuts
the widest feature at its median.  Its leaves are the cells.  The tree is small
(at most ``MOST_CELLS`` leaves) and goes to the tasks, which use it to name the
cell of a row and all cells within a distance of it.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np

from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

MOST_CELLS = 1 << 14
SAMPLES_PER_CELL = 32


@dataclass
class CellTree:
    """Nodes of the tree; node 0 is the root, and a leaf has feature -1.

    ``low`` and ``high`` are the bounds of the space that a node covers, or of the
    rows in it (``bounded``).
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point (without missing values) lies in."""
        node = np.zeros(len(points), dtype=np.int64)
        while True:
            inner = np.flatnonzero(self.feature[node] >= 0)
            if not len(inner):
                return node
            at = node[inner]
            below = points[inner, self.feature[at]] < self.cut[at]
            node[inner] = np.where(below, self.left[at], self.right[at])

    def within(self, points: np.ndarray, reach: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
        """(point number, leaf) for all leaves whose space comes within ``reach`` of a point.

        A missing coordinate of a point rules out no leaf.
        """
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, numbers = waiting.pop()
            outside = np.maximum(self.low[node] - points[numbers], points[numbers] - self.high[node])
            outside = np.nan_to_num(np.maximum(outside, 0), nan=0.0)
            near = numbers[length(outside, metric) <= reach[numbers]]
            if not len(near):
                continue
            if self.feature[node] < 0:
                found.append((near, np.full(len(near), node)))
            else:
                waiting += [(self.left[node], near), (self.right[node], near)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def merged(self, rows: dict[int, int], least: int) -> CellTree:
        """The tree without leaves of fewer than ``least`` rows, given the rows of each leaf."""
        count = np.array([rows.get(i, 0) for i in range(len(self.feature))], dtype=np.int64)
        feature = self.feature.copy()
        for node in range(len(feature) - 1, -1, -1):  # children have higher numbers
            if feature[node] >= 0:
                children = count[self.left[node]], count[self.right[node]]
                count[node] = sum(children)
                if min(children) < least:
                    feature[node] = -1
        return CellTree(feature, self.cut, self.left, self.right, self.low, self.high)


    def bounded(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> CellTree:
        """The tree with the bounds of the rows that each of ``leaves`` really holds; other leaves are empty.

        Points outside all rows then see how far away each cell is.
        """
        lows, highs = np.full(self.low.shape, np.inf), np.full(self.high.shape, -np.inf)
        lows[leaves], highs[leaves] = low, high
        for node in range(len(self.feature) - 1, -1, -1):  # children have higher numbers
            if self.feature[node] >= 0:
                children = [self.left[node], self.right[node]]
                lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(axis=0)
        return CellTree(self.feature, self.cut, self.left, self.right, lows, highs)


def length(difference: np.ndarray, metric: str) -> np.ndarray:
    """Length of absolute coordinate differences along the last axis."""
    if metric == "manhattan":
        return difference.sum(axis=-1)
    if metric == "euclidean":
        return np.sqrt((difference * difference).sum(axis=-1))
    if metric == "chebyshev":
        return difference.max(axis=-1, initial=0.0)
    raise ValueError(metric)


def build(sample: np.ndarray, cells: int) -> CellTree:
    """A tree with up to ``cells`` leaves of similar size over ``sample`` (rows, features)."""
    dims = sample.shape[1]
    nodes = [[-1, 0.0, -1, -1, np.full(dims, -np.inf), np.full(dims, np.inf)]]
    waiting, leaves = [(0, sample)], 1
    while waiting and leaves < cells:  # the oldest node first, so that the tree grows level by level
        number, rows = waiting.pop(0)
        if len(rows) < 2 or not dims:
            continue
        spread = rows.max(axis=0) - rows.min(axis=0)
        feature = int(spread.argmax())
        if not spread[feature] > 0:
            continue
        values = rows[:, feature]
        cut = np.median(values)
        if not (values < cut).any():
            cut = values[values > cut].min()
        below = values < cut
        node = nodes[number]
        node[:4] = feature, cut, len(nodes), len(nodes) + 1
        low, high = node[5].copy(), node[4].copy()
        low[feature], high[feature] = cut, cut
        nodes += [[-1, 0.0, -1, -1, node[4], low], [-1, 0.0, -1, -1, high, node[5]]]
        waiting += [(len(nodes) - 2, rows[below]), (len(nodes) - 1, rows[~below])]
        leaves += 1
    feature, cut, left, right, low, high = zip(*nodes)
    return CellTree(np.array(feature), np.array(cut, dtype=float), np.array(left), np.array(right), np.array(low), np.array(high))
