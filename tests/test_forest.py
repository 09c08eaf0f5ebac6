"""Random forests: their splits, what they learn and how little of a table a round moves."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import forest


def test_best_split_and_nodes_that_no_split_improves():
    counts = np.zeros((2, 2, 2, forest.BINS))
    counts[0, 0, :, :4] = [[3, 3, 3, 3], [3, 3, 3, 3]]
    counts[1, 0, :, :4] = [[6, 6, 0, 0], [0, 0, 6, 6]]
    counts[:, 1, 0, 5] = 7
    feature, cut, shares = forest.best_splits(counts, np.array([[4, 2], [1, 0]]))
    assert (feature[0], cut[0], cut[1]) == (2, 1, forest.BINS)
    assert shares.tolist() == [[0, 1], [0, 0]]


def test_forest_learns_a_ring_and_ignores_noise(spark):
    rng = np.random.default_rng(6)
    rows = [(*map(float, x), int(x[0] ** 2 + x[1] ** 2 < 1.4)) for x in rng.normal(size=(6000, 4))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, target int").repartition(3)
    model = forest.RandomForest(["a", "b", "c", "d"], "target", 60, 7).fit(df.where("c < 1"))
    unseen = model.transform(df.where("c >= 1"))
    right, low, high = unseen.select(F.avg((F.col("prediction") == F.col("target")).cast("double")), F.min("probability"), F.max("probability")).first()
    assert right > 0.9 and 0 <= low < 0.1 and 0.9 < high <= 1


def test_one_class_and_missing_values(spark):
    df = spark.createDataFrame([(float(i), 0) for i in range(50)], "a double, target int")
    model = forest.RandomForest(["a"], "target", 5, 3).fit(df)
    got = model.transform(df.unionByName(spark.createDataFrame([(None, 0)], "a double, target int"))).collect()
    assert len(got) == 51 and all((r.prediction, r.probability) == (0, 0.0) for r in got)


def test_a_round_moves_counts_and_not_a_number_per_row_and_tree(spark):
    df = spark.range(20000).select((F.col("id") % 100).cast("double").alias("a"), (F.col("id") % 2).cast("int").alias("target"))
    model = forest.RandomForest(["a"], "target", 500, 1)
    model.edges = forest.bin_edges(df, ["a"])
    stored = model._blocks(df).agg(F.sum("length"), F.sum(F.length("bins") + F.length("labels"))).first()
    assert tuple(stored) == (20000, 40000)
