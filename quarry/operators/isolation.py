"""Isolation forest: trees grown on small per-tree samples, scored in bulk.

Each row joins a tree's sample when a seeded hash of (tree, row) falls below
a small threshold, so a sample is drawn without replicating the table.  Trees
are grown per tree in ``applyInPandas`` (each sees about twice its sample
size), the forest -- a few thousand nodes -- is collected and broadcast, and
``mapInPandas`` scores every row with vectorised path lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (feature, threshold, left, right, size) of one isolation tree;
    leaves have feature -1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def packed(nodes: Sequence[tuple]) -> tuple:
    """Feature, threshold, children and path length by node, and the number of levels.  A leaf leads to itself."""
    feature, threshold, left, right, size = (np.array(x) for x in zip(*nodes))
    leaf, own = feature < 0, np.arange(len(nodes))
    depth = np.zeros(len(nodes))
    for node in np.flatnonzero(~leaf):  # children have higher numbers
        depth[[left[node], right[node]]] = depth[node] + 1
    lengths = depth + np.array([average_path(n) for n in size])
    return np.where(leaf, 0, feature), threshold, np.where(leaf, own, left), np.where(leaf, own, right), lengths, int(depth.max())


def path_lengths(x: np.ndarray, tree: tuple) -> np.ndarray:
    """Path length of each row of ``x`` in a ``packed`` tree."""
    feature, threshold, left, right, lengths, levels = tree
    values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
    node = np.zeros(len(x), dtype=np.int64)
    for _ in range(levels):
        node = np.where(values[start + feature[node]] < threshold[node], left[node], right[node])
    return lengths[node]


def fit_forest(df: DataFrame, features: Sequence[str], trees: int = 100, sample: int = 256, seed: int = 42) -> list[list[tuple]]:
    n = df.count()
    p = min(1.0, 2.0 * sample / max(n, 1))
    cols = list(features)
    max_depth = int(math.ceil(math.log2(max(sample, 2))))
    draw = lambda t: F.shiftrightunsigned(F.xxhash64(F.lit(seed), t, F.col("_id")), 11).cast("double") / F.lit(float(1 << 53))
    draws = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(t.alias("tree"), draw(t).alias("u")))
    chosen = F.filter(draws, lambda s: s["u"] < F.lit(p))
    # exploding one hash keeps it from being computed anew for every tree
    own = F.explode(F.array(F.xxhash64(*[F.col(c) for c in df.columns]))).alias("_id")
    picked = df.select(*[F.col(c).cast("double").alias(c) for c in cols], own)
    # most rows of a large table are in no sample; one compiled comparison sets them aside
    picked = picked.where(F.least(F.lit(1.0), *[draw(F.lit(t)) for t in range(trees)]) < F.lit(p)) if p < 1 else picked
    picked = picked.select(*cols, "_id", F.explode(chosen).alias("d")).select(*cols, "d.tree", "d.u")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("u").head(sample)
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + t)
        nodes = grow_tree(pdf[cols].to_numpy(dtype="float64"), rng, max_depth)
        return pd.DataFrame({"tree": [t] * len(nodes), "node": list(range(len(nodes))),
                             "feature": [a for a, *_ in nodes], "threshold": [b for _, b, *_ in nodes],
                             "left": [c for *_, c, _, _ in nodes], "right": [d for *_, d, _ in nodes], "size": [e for *_, e in nodes]})

    schema = "tree int, node int, feature int, threshold double, left int, right int, size int"
    rows = picked.groupBy("tree").applyInPandas(grow, schema).collect()
    forest: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["tree"], r["node"])):
        forest.setdefault(r["tree"], []).append((r["feature"], r["threshold"], r["left"], r["right"], r["size"]))
    return list(forest.values())


def score(df: DataFrame, features: Sequence[str], forest: list[list[tuple]], sample: int = 256, name: str = "anomaly_score") -> DataFrame:
    """Anomaly score 2^(-E[h(x)] / c(sample)) of every row."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast([packed(tree) for tree in forest])
    cols = list(features)
    c = average_path(sample)
    from pyspark.sql.types import DoubleType, StructField, StructType

    out_schema = StructType([*df.schema.fields, StructField(name, DoubleType(), True)])

    def run(batches):
        trees = shared.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            mean_h = np.mean([path_lengths(x, t) for t in trees], axis=0) if len(pdf) else np.array([])
            pdf[name] = np.power(2.0, -mean_h / c)
            yield pdf

    return df.mapInPandas(run, out_schema)


import sys as _sys

from quarry.session import ship_by_value as _ship

_ship(_sys.modules[__name__])
