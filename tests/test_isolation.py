"""Path lengths of packed isolation trees."""

from __future__ import annotations

import numpy as np

from quarry.operators import isolation


def test_packed_trees_give_the_path_of_every_row(monkeypatch):
    rng = np.random.default_rng(3)
    sample, rows = rng.normal(size=(256, 3)), rng.normal(size=(500, 3))
    nodes = isolation.grow_tree(sample, rng, 8)

    def plain(x, node=0, depth=0):
        feature, threshold, left, right, size = nodes[node]
        return depth + isolation.average_path(size) if feature < 0 else plain(x, left if x[feature] < threshold else right, depth + 1)

    want = [plain(x) for x in rows]
    tree = isolation.packed(nodes)
    monkeypatch.setattr(isolation, "average_path", None)  # scoring computes nothing per row but the way down
    assert np.array_equal(isolation.path_lengths(rows, tree), want)
