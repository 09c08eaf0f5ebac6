"""Random forests of many trees, grown level by level on Spark.

Feature values become bin numbers, one byte each, so that large tables stay small.
In a round every task counts the classes in each bin of its rows, for the features
drawn at each node of all trees.  Spark adds up the counts of a tree, and its best
splits are chosen where they meet.  Only splits come to the driver, and rows never
leave their task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint, ship_by_value

ship_by_value(sys.modules[__name__])

BINS = 32
#: Rows that a task counts, and into how many tasks smaller tables are dealt.
TASK_ROWS = 500_000
LEAST_TASKS = 24
#: How often a row is drawn for a tree, by a random 16-bit number: Poisson with mean 1.
COPIES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def bin_edges(train: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper edges of up to ``BINS`` bins per feature: its values if they are few, else quantiles."""
    fine = 8 * BINS
    found = train.approxQuantile(list(features), [i / fine for i in range(fine + 1)], 0.2 / fine)
    few = [np.unique(values) for values in found]
    return [(v if len(v) <= BINS else np.unique(values[8:-1:8]))[: BINS - 1] for v, values in zip(few, found)]


def to_bins(points: pd.DataFrame, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin numbers, one feature after the other; missing values go to the last bin."""
    return np.concatenate([np.searchsorted(e, points.iloc[:, i].to_numpy(dtype="float64")) for i, e in enumerate(edges)]).astype(np.uint8)


def descend(bins: np.ndarray, rows: np.ndarray, n: int, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Place within its level of the node that each of ``rows`` reaches after ``levels`` splits."""
    start, node = feature * n, np.zeros(len(rows), dtype=np.int64)
    for level in range(levels):
        first = (1 << level) - 1
        right = bins.take(start[first:].take(node) + rows) > cut[first:].take(node)
        node = 2 * node + right
    return node


def best_splits(counts: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, last bin to the left and class-1 shares of both sides for each node, by Gini impurity.

    ``counts`` has axes (drawn feature, node, class, bin).  A node that no split
    improves sends all its rows to the left.
    """
    left = counts.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    purity = lambda x: (x * x).sum(axis=2) / np.maximum(x.sum(axis=2), 1)
    gain = purity(left) + purity(right) - purity(whole)
    flat = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    place, nodes = flat.argmax(axis=1), np.arange(len(flat))
    pick, cut = place // BINS, place % BINS
    closed = flat[nodes, place] <= 1e-9
    cut[closed] = BINS
    share = lambda x: x[pick, nodes, 1, place % BINS] / np.maximum(x[pick, nodes, :, place % BINS].sum(axis=1), 1)
    before = whole[0, :, 1, 0] / np.maximum(whole[0, :, :, 0].sum(axis=1), 1)
    shares = np.stack([np.where(closed, before, share(left)), np.where(closed, before, share(right))], axis=1)
    return drawn[nodes, pick], cut, shares


class RandomForest:
    """``trees`` trees of ``depth`` levels for a 0/1 target, each on a bootstrap of the
    rows; a node chooses among the square root (rounded up) of all features."""

    def __init__(self, features: Sequence[str], target: str, trees: int = 500, depth: int = 7, seed: int = 42):
        self.features, self.target, self.trees, self.depth, self.seed = list(features), target, trees, depth, seed

    def _blocks(self, train: DataFrame) -> DataFrame:
        """Bin numbers and labels of the rows, some thousand at a time."""
        edges, features, target = self.edges, self.features, self.target

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                labels = batch[target].to_numpy(dtype=np.uint8)
                yield pd.DataFrame({"length": [len(batch)], "bins": [to_bins(batch[features], edges).tobytes()], "labels": [labels.tobytes()]})

        packed = train.select(*features, target).mapInPandas(pack, "length int, bins binary, labels binary")
        packed = checkpoint(packed.withColumn("block", F.monotonically_increasing_id()))
        rows = packed.agg(F.sum("length")).first()[0]
        if not rows:
            raise ValueError("there are no rows to train on")
        return checkpoint(packed.repartition(max(LEAST_TASKS, -(-rows // TASK_ROWS))))

    def fit(self, train: DataFrame) -> RandomForest:
        self.edges = bin_edges(train, self.features)
        blocks, trees, seed = self._blocks(train), self.trees, self.seed
        wanted = math.ceil(math.sqrt(len(self.features)))
        nodes = (1 << self.depth) - 1
        self.feature, self.cut = np.zeros((trees, nodes), dtype=np.int64), np.full((trees, nodes), BINS)
        closed = np.zeros((trees, 1), dtype=bool)
        self.shares = np.zeros((trees, 1))
        for level in range(self.depth):
            width = 1 << level
            drawn = np.random.default_rng((seed, level)).random((trees, width, len(self.features))).argsort(axis=2)[..., :wanted]
            shared = train.sparkSession.sparkContext.broadcast((self.feature, self.cut, drawn))

            def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                feature, cut, drawn = shared.value
                sums = None
                for batch in batches:
                    for block, n, packed, known in zip(batch["block"], batch["length"], batch["bins"], batch["labels"]):
                        bins, labels = np.frombuffer(packed, np.uint8), np.frombuffer(known, np.uint8) * BINS
                        sums = np.zeros((trees, wanted, width * 2 * BINS)) if sums is None else sums
                        for tree in range(trees):
                            copies = COPIES[np.random.default_rng((seed, tree, int(block))).integers(0, 1 << 16, n, dtype=np.uint16)]
                            rows = np.flatnonzero(copies)
                            node, weight = descend(bins, rows, n, feature[tree], cut[tree], level), copies[rows]
                            base = node * (2 * BINS) + labels.take(rows)
                            for i in range(wanted):
                                value = bins.take((drawn[tree, :, i] * n).take(node) + rows)
                                sums[tree, i] += np.bincount(base + value, weight, width * 2 * BINS)
                if sums is not None:
                    for tree in range(trees):
                        yield pd.DataFrame({"tree": [tree], "counts": [sums[tree].astype(np.int32).tobytes()]})

            def split(parts: pd.DataFrame) -> pd.DataFrame:
                tree = int(parts["tree"].iloc[0])
                counts = sum(np.frombuffer(c, np.int32).astype(float) for c in parts["counts"]).reshape(wanted, width, 2, BINS)
                feature, cut, shares = best_splits(counts, shared.value[2][tree])
                return pd.DataFrame({"tree": [tree], "feature": [feature], "cut": [cut], "shares": [shares.ravel()]})

            counts = blocks.mapInPandas(count, "tree int, counts binary")
            found = counts.groupBy("tree").applyInPandas(split, "tree int, feature array<long>, cut array<long>, shares array<double>")
            table = found.toPandas().sort_values("tree")  # one row per tree
            shared.unpersist()
            feature, cut, shares = (np.stack(table[c].to_numpy()) for c in ("feature", "cut", "shares"))
            # what is below a node that was not split stays as it is
            cut = np.where(closed, BINS, cut)
            shares = np.where(closed.repeat(2, axis=1), self.shares.repeat(2, axis=1), shares)
            self.feature[:, width - 1 : 2 * width - 1], self.cut[:, width - 1 : 2 * width - 1] = feature, cut
            self.shares, closed = shares, (cut == BINS).repeat(2, axis=1)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``: the mean share of class 1 in the leaves that a row reaches."""
        shared, depth = df.sparkSession.sparkContext.broadcast((self.edges, self.feature, self.cut, self.shares)), self.depth

        @F.pandas_udf("double")
        def chance(points: pd.DataFrame) -> pd.Series:
            edges, feature, cut, shares = shared.value
            bins, rows, total = to_bins(points, edges), np.arange(len(points)), np.zeros(len(points))
            for tree in range(len(shares)):
                total += shares[tree][descend(bins, rows, len(points), feature[tree], cut[tree], depth)]
            return pd.Series(total / len(shares))

        made = df.withColumn("probability", chance(F.struct(*[F.col(c).cast("double").alias(c) for c in self.features])))
        return made.select(*df.columns, (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")
