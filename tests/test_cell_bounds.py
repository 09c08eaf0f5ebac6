"""Cells know the bounds of their rows."""

import numpy as np

from quarry.operators import cells


def test_a_query_outside_all_rows_visits_few_cells():
    rng = np.random.default_rng(4)
    points = rng.random((16000, 2))
    tree = cells.build(points, 64)
    leaf = tree.cell_of(points)
    filled = np.unique(leaf)
    tight = tree.bounded(filled, *[np.array([side(points[leaf == n], axis=0) for n in filled]) for side in (np.min, np.max)])
    queries = np.column_stack([rng.random(50), np.full(50, 3.0)])
    kth = np.sort(np.linalg.norm(queries[:, None] - points, axis=2), axis=1)[:, 4]
    near = np.linalg.norm(queries[:, None] - points, axis=2) <= kth[:, None]
    row, cell = tight.within(queries, kth, "euclidean")
    assert {(q, leaf[p]) for q, p in zip(*np.nonzero(near))} <= set(zip(row, cell))
    assert len(row) < 3 * len(queries)  # 8 each if the outer cells had no end
