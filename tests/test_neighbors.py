"""Neighbour search through cells against brute force, and how its work grows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import cells, neighbors

FEATURES = ["a", "b", "c", "d"]
SCHEMA = "id int, a double, b double, c double, d double, target int"


def table(rng, n, gaps=0.0):
    """Clustered points, some on a coarse grid so that distances tie."""
    x = rng.normal(size=(n, 4)) + rng.integers(0, 4, (n, 1)) * 3
    x[: n // 3] = np.round(x[: n // 3])
    x[rng.random((n, 4)) < gaps] = np.nan
    x[:, :2] = np.nan_to_num(x[:, :2], nan=1.0)
    return [(i, *[None if np.isnan(v) else float(v) for v in row], i % 3) for i, row in enumerate(x)]


def matrix(rows):
    return np.array([[np.nan if v is None else v for v in r[1:5]] for r in rows])


@pytest.mark.parametrize("metric", ["manhattan", "euclidean", "chebyshev", "nan_euclidean"])
def test_cells_give_the_neighbours_of_brute_force(spark, metric, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(8)
    missing = metric == "nan_euclidean"
    ref, queries = table(rng, 1500, 0.1 * missing), table(rng, 300, 0.2 * missing)
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (queries, ref)]
    found = neighbors.nearest_neighbors(*frames, "id", "id", FEATURES, 6, metric, missing, block_rows=60, carry=["target"])
    got = {(r.q_id, r["rank"]): (r.r_id, r.target) for r in found.collect()}
    dist = np.round(neighbors.distances(matrix(queries), matrix(ref), metric), 9)
    if missing:
        np.fill_diagonal(dist, np.nan)
    order = np.argsort(np.where(np.isnan(dist), np.inf, dist), axis=1, kind="stable")[:, :6]
    assert got == {(q, k + 1): (int(r), int(r) % 3) for q, near in enumerate(order) for k, r in enumerate(near)}


def test_distances_follow_their_definitions():
    q, r = np.array([[0.0, 3.0, np.nan]]), np.array([[4.0, 0.0, 1.0], [np.nan, np.nan, 2.0], [1.0, np.nan, 0.0]])
    assert neighbors.distances(q, r, "nan_euclidean")[0].round(6).tolist()[::2] == [round((25 * 3 / 2) ** 0.5, 6), round(3**0.5, 6)]
    assert np.isnan(neighbors.distances(q, r, "nan_euclidean")[0, 1])
    q, r = q[:, :2], r[:1, :2]
    assert [neighbors.distances(q, r, m)[0, 0] for m in neighbors.METRICS] == [7, 5, 4]


def test_a_search_looks_at_few_cells_however_many_there_are():
    rng = np.random.default_rng(2)
    visited = []
    for cell_count in (64, 640):
        points = rng.random((cell_count * 50, 2))
        tree = cells.build(points, cell_count)
        assert (tree.feature < 0).sum() == cell_count
        queries = rng.random((200, 2))
        kth = np.array([np.sort(np.abs(points - q).sum(axis=1))[4] for q in queries])
        row, cell = tree.within(queries, kth, "manhattan")
        assert set(zip(range(200), tree.cell_of(queries))) <= set(zip(row, cell))
        visited.append(len(row) / 200)
    assert max(visited) < 4


def test_cells_without_enough_rows_are_joined():
    points = np.repeat(np.arange(8.0), 10)[:, None]
    tree = cells.build(points, 8)
    rows = dict(zip(*np.unique(tree.cell_of(points), return_counts=True)))
    merged = tree.merged(rows, 15)
    assert min(np.unique(merged.cell_of(points), return_counts=True)[1]) >= 15
    assert len(cells.build(np.ones((50, 3)), 4).feature) == 1 and len(cells.build(np.empty((0, 2)), 4).feature) == 1


def test_a_value_that_queries_lack_cuts_no_cells(spark):
    """Otherwise each of them would have to visit every cell along it."""
    refs = spark.range(4000).select(F.col("id").alias("_r_id"), (F.col("id") % 50).cast("double").alias("x"), (F.col("id") * 7.0).alias("y"))
    queries = refs.select(F.col("_r_id").alias("_q_id"), "x", F.lit(None).cast("double").alias("y"))
    space = neighbors._Space(refs, queries, ["x", "y"], 6, 100)
    assert [space.features[i] for i in space.complete] == ["x"] and not space.one


def test_shares_of_right_votes_match_single_votes(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *np.round(p).tolist(), int(i % 3 == 0), "even" if i % 2 else "odd") for i, p in enumerate(rng.normal(size=(400, 2)) * 2)]
    df = spark.createDataFrame(rows, "id int, a double, b double, target int, half string")
    found = neighbors.nearest_neighbors(df, df, "id", "id", ["a", "b"], 5, "manhattan", carry=["target"])
    votes = neighbors.count_votes(found, "target", [1, 5]).join(df.select(F.col("id").alias("q_id"), "target", "half"), "q_id")
    want = {(r.half, r.k): r.a for r in votes.groupBy("half", "k").agg(F.avg((F.col("prediction") == F.col("target")).cast("int")).alias("a")).collect()}
    got = neighbors.vote_accuracies(df, df, "id", ["a", "b"], "target", [1, 5], ["manhattan"], by=["half"]).collect()
    assert len(want) == 4 and {(r.half, r.k): r.accuracy for r in got} == pytest.approx(want)


@pytest.mark.parametrize("metric", neighbors.METRICS)
def test_a_search_keeps_the_neighbours_of_a_query_in_one_row(spark, metric):
    """Also where equally distant references of several cells compete by their ids."""
    df = spark.createDataFrame([(f"{i * 7919 % 900:04}", float(i % 30), float(i // 30)) for i in range(900)], "id string, a double, b double")
    placed = neighbors._Cells(df, df, "id", "id", ["a", "b"], 4, metric, False, 60, [])
    found = {r.q_id: [(round(n.distance, 9), n.r_id) for n in r.near] for r in placed.search(metric).collect()}
    assert not placed.space.one and len(found) == 900
    rows = df.orderBy("id").collect()
    points = np.array([[r.a, r.b] for r in rows])
    for r, dist in zip(rows, neighbors.distances(points, points, metric)):
        assert found[r.id] == sorted((round(d, 9), other.id) for d, other in zip(dist, rows))[:4]


def test_majority_takes_the_smaller_of_equally_frequent_labels(spark):
    lists = {(1, 0, 1): 1, (1, 0): 0, (2, 1, 2, 1): 1, (None, None, 1): None, (None, 1, 1): 1, (): None}
    df = spark.createDataFrame([(list(k), v) for k, v in lists.items()], "labels array<int>, want int")
    assert [r.got for r in df.select(neighbors._majority(F.col("labels")).alias("got")).collect()] == list(lists.values())
