"""Naive Bayes and nearest neighbours against brute-force NumPy versions on
small built rows."""

import math

import numpy as np

from quarry.operators import classify, neighbors


def _rows(n=60, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(2)
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    return [(f"id{i:03d}", float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]


def test_gaussian_nb_matches_closed_form(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, a double, b double, c double, target int")
    pred = {r["id"]: r["prediction"] for r in classify.GaussianNB(["a", "b", "c"], "target").fit(df).transform(df).collect()}
    x = np.array([r[1:4] for r in rows])
    y = np.array([r[4] for r in rows])
    eps = 1e-9 * x.var(axis=0).max()
    scores = []
    for k in (0, 1):
        xs = x[y == k]
        mu, var = xs.mean(axis=0), xs.var(axis=0) + eps
        prior = len(xs) / len(x)
        scores.append(math.log(prior) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(axis=1))
    want = np.where(scores[1] > scores[0], 1, 0)
    assert [pred[r[0]] for r in rows] == want.tolist()


def test_multinomial_nb_rejects_negative(spark):
    df = spark.createDataFrame([(1.0, 0), (-1.0, 1)], "a double, target int")
    try:
        classify.MultinomialNB(["a"], "target").fit(df)
    except ValueError:
        return
    raise AssertionError("negative features must fail")


def test_nearest_neighbors_brute_force(spark):
    rows = _rows(80)
    ref = spark.createDataFrame(rows[:50], "id string, a double, b double, c double, target int")
    qry = spark.createDataFrame(rows[50:], "id string, a double, b double, c double, target int")
    for metric in ("manhattan", "euclidean", "chebyshev"):
        nn = neighbors.nearest_neighbors(qry, ref, "id", "id", ["a", "b", "c"], 7, metric, block_rows=16)
        got = {}
        for r in nn.collect():
            got.setdefault(r["q_id"], []).append((r["rank"], r["r_id"]))
        rx = np.array([r[1:4] for r in rows[:50]])
        ids = [r[0] for r in rows[:50]]
        for q in rows[50:]:
            d = np.abs(rx - np.array(q[1:4]))
            dist = {"manhattan": d.sum(1), "euclidean": np.sqrt((d * d).sum(1)), "chebyshev": d.max(1)}[metric]
            want = [ids[i] for i in sorted(range(50), key=lambda i: (round(float(dist[i]), 9), ids[i]))[:7]]
            assert [rid for _, rid in sorted(got[q[0]])] == want


def test_vote_ties_go_to_smaller_class(spark):
    nn = spark.createDataFrame([("q", "r1", 0.1, 1), ("q", "r2", 0.2, 2)], "q_id string, r_id string, distance double, rank int")
    labels = spark.createDataFrame([("r1", 1), ("r2", 0)], "id string, target int")
    got = neighbors.vote(nn, labels, "id", "target", [1, 2]).collect()
    assert {r["k"]: r["prediction"] for r in got} == {1: 1, 2: 0}
