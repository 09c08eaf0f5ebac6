"""Exact k-nearest-neighbour search that skips distant cells.

The space is cut into cells of many thousand references each (``cells``).
Every query first meets the references of its own cell; its k-th distance there
then limits the search.  Only cells that come within that distance are looked
at in a second step, so the work grows with the number of queries, not with
queries times references.  Ties in distance go to the smaller reference id.

Queries and references of a cell meet in ``cogroup().applyInArrow``.  There the
cell is cut further in the same way, into leaves of a few hundred references:
large cells keep the rows that are shuffled few, small leaves the distances.
A cell that many queries want is dealt to several tasks, so memory per task is
bounded.  Each query keeps its neighbours in one row, and only those for which
another cell holds a nearer reference are merged afterwards.

Only distinct feature vectors are compared, with the k smallest ids of each,
so features with few values cost no more on a larger table.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import cells
from quarry.operators.cells import CellTree, build
from quarry.operators.ordering import global_rank
from quarry.session import checkpoint, save_columns, ship_by_value

ship_by_value(sys.modules[__name__])

METRICS = ("manhattan", "euclidean", "chebyshev")
BLOCK_ROWS = 50_000
LEAF_ROWS = 250
QUERIES_PER_TASK = 50_000
#: Smaller searches are still dealt to about this many tasks.
LEAST_TASKS = 16
QUERY_CHUNK = 10_000
TIE_DIGITS = 9
CHUNK_CELLS = 200_000


def distances(q: np.ndarray, r: np.ndarray, metric: str) -> np.ndarray:
    """Distances of all rows of ``q`` to all rows of ``r``, one feature after the other.

    ``nan_euclidean`` uses the coordinates that both rows have, scaled by
    sqrt(total / shared), and is NaN where they share none.
    """
    if metric not in (*METRICS, "nan_euclidean"):
        raise ValueError(metric)
    total, has_q, has_r = np.zeros((len(q), len(r))), ~np.isnan(q), ~np.isnan(r)
    if metric == "nan_euclidean":
        q, r = np.where(has_q, q, 0.0), np.where(has_r, r, 0.0)
    for i in range(q.shape[1]):
        apart = np.subtract.outer(q[:, i], r[:, i])
        if metric == "manhattan":
            total += np.abs(apart, out=apart)
        elif metric == "chebyshev":
            np.maximum(total, np.abs(apart, out=apart), out=total)  # NaN stays
        else:
            apart *= apart
            if metric == "nan_euclidean" and not has_q[:, i].all():
                apart *= has_q[:, i, None]
            if metric == "nan_euclidean" and not has_r[:, i].all():
                apart *= has_r[None, :, i]
            total += apart
    if metric == "nan_euclidean":
        shared = has_q.astype(float) @ has_r.T.astype(float)
        total = np.where(shared > 0, total * q.shape[1] / np.maximum(shared, 1), np.nan)
    return np.sqrt(total) if metric in ("euclidean", "nan_euclidean") else total


def smallest(dist: np.ndarray, k: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k smallest cells of each row of ``dist`` that lie within
    its ``reach``; ties go to the first column, NaN is never taken."""
    limit = reach
    if k < dist.shape[1] and np.isinf(reach).any():
        limit = np.minimum(reach, np.partition(dist, k - 1, axis=1)[:, k - 1])  # NaN sorts last
        limit = np.where(np.isnan(limit), np.inf, limit)
    # distances equal up to rounding error tie
    rows, columns = np.nonzero(dist <= limit[:, None] + 2 * 10.0**-TIE_DIGITS)
    values = np.round(dist[rows, columns], TIE_DIGITS)
    within = values <= np.round(reach[rows], TIE_DIGITS)
    rows, columns, values = rows[within], columns[within], values[within]
    order = np.lexsort((columns, values, rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def nearest_rows(q: np.ndarray, r: np.ndarray, k: int, metric: str, reach: np.ndarray, q_ids: np.ndarray | None = None, r_ids: np.ndarray | None = None):
    """(row of ``q``, row of ``r``, distance) of the k nearest within each row's ``reach``; ties go to the first row of ``r``.

    With ids, rows of the same id are no neighbours.
    """
    tree = build(r if metric != "nan_euclidean" else r[:0], len(r) // LEAF_ROWS)
    leaf = tree.cell_of(r) if tree.feature[0] >= 0 else np.zeros(len(r), dtype=np.int64)
    if tree.feature[0] >= 0:
        tree = tree.merged(dict(zip(*np.unique(leaf, return_counts=True))), k + 1)
        leaf = tree.cell_of(r)
    members = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[members], np.arange(len(tree.feature) + 1))
    if tree.feature[0] >= 0:
        filled = np.flatnonzero(np.diff(starts))
        tree = tree.bounded(filled, *[side.reduceat(r[members], starts[filled]) for side in (np.minimum, np.maximum)])

    def scan(rows: np.ndarray, leaves: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """Nearest references of each query row in the leaf beside it."""
        order, found = np.argsort(leaves, kind="stable"), [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        wanted, first = np.unique(leaves[order], return_index=True)
        for number, mine in zip(wanted, np.split(rows[order], first[1:])):
            near = members[starts[number] : starts[number + 1]]
            chunk = max(1, CHUNK_CELLS // max(1, len(near)))
            for start in range(0, len(mine) if len(near) else 0, chunk):
                part = mine[start : start + chunk]
                dist = distances(q[part], r[near], metric)
                if q_ids is not None:
                    dist[q_ids[part, None] == r_ids[None, near]] = np.nan
                row, column = smallest(dist, k, reach[part])
                found.append((part[row], near[column], dist[row, column]))
        return [np.concatenate(x) for x in zip(*found)]

    def nearest(rows: np.ndarray, columns: np.ndarray, dist: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((columns, np.round(dist, TIE_DIGITS), rows))
        rows, columns, dist = rows[order], columns[order], dist[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return rows[keep], columns[keep], dist[keep]

    own = tree.cell_of(q) if tree.feature[0] >= 0 else np.zeros(len(q), dtype=np.int64)
    open_rows = np.isinf(reach) | (tree.feature[0] < 0)  # others know their reach already
    found, reach = nearest(*scan(np.flatnonzero(open_rows), own[open_rows], reach)), reach.copy()
    if tree.feature[0] < 0:
        return found
    last = np.bincount(found[0], minlength=len(q)).cumsum() - 1
    full = np.bincount(found[0], minlength=len(q)) == k
    reach[full] = np.minimum(reach[full], found[2][last[full]])
    parts = [found]
    for start in range(0, len(q), QUERY_CHUNK):
        rows, leaves = tree.within(q[start : start + QUERY_CHUNK], reach[start : start + QUERY_CHUNK] + 2 * 10.0**-TIE_DIGITS, metric)
        other = (leaves != own[rows + start]) | ~open_rows[rows + start]
        parts.append(nearest(*scan(rows[other] + start, leaves[other], reach)))
    return nearest(*[np.concatenate(x) for x in zip(*parts)])


def nearest_neighbors(
    query: DataFrame,
    ref: DataFrame,
    query_id: str,
    ref_id: str,
    features: Sequence[str],
    k: int,
    metric: str = "euclidean",
    exclude_self: bool = False,
    block_rows: int = BLOCK_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The k references nearest to each query row: (q_id, r_id, distance, rank).

    ``metric`` is manhattan, euclidean, chebyshev or nan_euclidean (distance
    over shared present coordinates, for imputation).  Ties go to the smaller
    reference id.  ``exclude_self`` skips a reference with the query's id.
    ``carry`` names reference columns that come along with each neighbour.
    Without nan_euclidean, rows with a missing coordinate have no neighbours
    and are none.  ``block_rows`` is the size of a cell.
    """
    if metric != "nan_euclidean":
        query, ref = query.na.drop(subset=list(features)), ref.na.drop(subset=list(features))
    ref = _nearest_copies(ref, ref_id, features, k + exclude_self, carry)
    if not exclude_self and metric != "nan_euclidean":
        # equal queries have equal neighbours: search each distinct vector once
        named = save_columns(query.select(F.col(query_id).alias("_q_own"), *[F.col(c).cast("double").alias(c) for c in features]))
        distinct = named.groupBy(*features).agg(F.min("_q_own").alias(query_id))
        found = _Cells(save_columns(distinct), ref, query_id, ref_id, features, k, metric, False, block_rows, carry).search(metric)
        owners = named.join(distinct.withColumnRenamed(query_id, "q_id"), list(features)).select("_q_own", "q_id")
        found = owners.join(found, "q_id").select(F.col("_q_own").alias("q_id"), "near")
    else:
        found = _Cells(query, ref, query_id, ref_id, features, k, metric, exclude_self, block_rows, carry).search(metric)
    each = found.select("q_id", F.posexplode("near").alias("place", "n"))
    return each.select("q_id", "n.r_id", "n.distance", (F.col("place") + 1).alias("rank"), *[F.col("n")[c].alias(c) for c in carry])


def _nearest_copies(ref: DataFrame, ref_id: str, features: Sequence[str], k: int, carry: Sequence[str]) -> DataFrame:
    """Of rows with equal features, the ``k`` with the smallest ids: the others
    can't be among the k nearest of any query.  Spark keeps only ``k`` of each
    vector before the shuffle, so a hot vector loads no task."""
    place = F.row_number().over(Window.partitionBy(*features).orderBy(ref_id))
    rows = ref.select(ref_id, *features, *carry).withColumn("_q_place", place).where(F.col("_q_place") <= k)
    return save_columns(rows.drop("_q_place"))


def _filled(rows: DataFrame, features: list[str]) -> list[int]:
    """Number of rows, then of the values of each feature."""
    return list(rows.agg(F.count(F.lit(1)), *[F.count(c) for c in features]).first())


class _Space:
    """The cells of a set of references, for the features that all of them and most queries have.

    A cut through a feature that a query lacks would only give it more cells to visit.
    """

    def __init__(self, refs: DataFrame, queries: DataFrame | None, features: list[str], least: int, block_rows: int):
        self.features = features
        n, *have = _filled(refs, features)
        asked, *known = _filled(queries, features) if queries is not None else [n, *have]
        complete = [i for i, c in enumerate(have) if c == n and 2 * known[i] >= asked]
        self.complete = complete
        wanted = min(cells.MOST_CELLS, -(-n // block_rows))
        sample = np.empty((0, len(complete)))
        if wanted > 1:
            share = min(1.0, wanted * cells.SAMPLES_PER_CELL / n)
            picked = refs.where(F.pmod(F.xxhash64("_r_id", F.lit("cells")), F.lit(1 << 30)) < int(share * (1 << 30)))
            sample = picked.select(*[features[i] for i in complete]).toPandas().to_numpy(dtype="float64")
        self.tree = cells.build(sample, wanted)
        self.one = len(self.tree.feature) == 1
        if not self.one:
            names = [features[i] for i in complete]
            bounds = [F.array(*[side(c) for c in names]).alias(name) for name, side in (("low", F.min), ("high", F.max))]
            filled = self.with_cell(refs).groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), *bounds).collect()  # one row per cell
            whole = self.tree.bounded(*[np.array([r[c] for r in filled]) for c in ("cell", "low", "high")])
            self.tree = whole.merged({r["cell"]: r["rows"] for r in filled}, least)
            self.one = self.tree.feature[0] < 0

    def with_cell(self, rows: DataFrame) -> DataFrame:
        """Add the cell of each row."""
        if self.one:
            return rows.withColumn("cell", F.lit(0).cast("long"))
        tree, names = rows.sparkSession.sparkContext.broadcast(vars(self.tree)), [self.features[i] for i in self.complete]

        @F.pandas_udf("long")
        def cell(points: pd.DataFrame) -> pd.Series:
            return pd.Series(CellTree(**tree.value).cell_of(points.to_numpy(dtype="float64")))

        return rows.withColumn("cell", cell(F.struct(*names)))


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


class _Cells:
    """Queries and references, placed in the cells where they are to meet.

    A search by any metric starts from here.
    """

    def __init__(self, query, ref, query_id, ref_id, features, k, metric, exclude_self, block_rows, carry):
        self.features, self.k, self.exclude_self, self.carry = list(features), k, exclude_self, list(carry)
        coordinates = [F.col(c).cast("double").alias(c) for c in features]
        refs = ref.select(F.col(ref_id).alias("_r_id"), *coordinates, *carry)
        queries = query.select(F.col(query_id).alias("_q_id"), *coordinates)
        self.space = _Space(refs, queries if metric == "nan_euclidean" else None, self.features, k + exclude_self, block_rows)
        self.refs, self.queries = self.space.with_cell(refs), self.space.with_cell(queries).withColumn("_q_row", F.monotonically_increasing_id())
        if not self.space.one:
            self.refs, self.queries = save_columns(self.refs), save_columns(self.queries)
        types = dict(self.refs.dtypes)
        self.near = f"array<struct<distance: double, r_id: {types['_r_id']}{''.join(f', `{c}`: {types[c]}' for c in carry)}>>"

    def search(self, metric: str) -> DataFrame:
        """One row per query with its nearest references in order: (q_id, near)."""
        found = self._own(metric)
        if self.space.one:
            return found.select(F.col("_q_id").alias("q_id"), "near")
        found = save_columns(found)
        last = F.try_element_at("near", F.lit(self.k))
        visits = found.select("_q_row", "_q_id", *self.features, last["distance"].alias("reach"), last["r_id"].alias("last"), F.explode("cells").alias("cell"))
        more = self._visit(visits, metric).groupBy("_q_row").agg(F.flatten(F.collect_list("near")).alias("more"))
        # distances equal up to rounding error tie
        order = lambda n: F.struct(F.round(n["distance"], TIE_DIGITS), n["r_id"], n.alias("n"))
        merged = F.slice(F.array_sort(F.transform(F.concat("near", "more"), order)), 1, self.k)["n"]
        return found.join(more, "_q_row", "left").select(F.col("_q_id").alias("q_id"), F.when(F.col("more").isNull(), F.col("near")).otherwise(merged).alias("near"))

    def _own(self, metric: str) -> DataFrame:
        """The nearest references of each query in its own cell, and the other ``cells`` that may hold nearer ones."""
        features, k, complete, one = self.features, self.k, self.space.complete, self.space.one
        tree, nearest = self.queries.sparkSession.sparkContext.broadcast(vars(self.space.tree)), self._nearest(metric)

        def search(q: pa.Table, r: pa.Table) -> pa.Table:
            points = _matrix(q, features)
            counts, near, dist = nearest(q, r, points, np.full(len(q), np.inf))
            out = q.select(["_q_row", "_q_id", *features]).append_column("near", _lists(counts, near))
            if one:
                return out.append_column("cells", pa.nulls(len(q), pa.list_(pa.int64())))
            reach, full = np.full(len(q), np.inf), counts == k
            reach[full] = dist[np.cumsum(counts)[full] - 1]
            reach += 2 * 10.0**-TIE_DIGITS
            if metric == "nan_euclidean":  # at most the query's own coordinates are shared
                reach *= np.sqrt((~np.isnan(points)).sum(axis=1) / len(features))
            row, cell = CellTree(**tree.value).within(points[:, complete], reach, metric.removeprefix("nan_"))
            other = cell != q["cell"].to_numpy()[row]
            row, cell = row[other], cell[other]
            return out.append_column("cells", _lists(np.bincount(row, minlength=len(q)), pa.array(cell[np.argsort(row, kind="stable")], pa.int64())))

        coordinates = "".join(f", `{c}` double" for c in features)
        return self._meet(self.queries, search, f"_q_row long, _q_id {dict(self.queries.dtypes)['_q_id']}{coordinates}, near {self.near}, cells array<long>")

    def _visit(self, visits: DataFrame, metric: str) -> DataFrame:
        """References of other cells that come before the ``last`` neighbour that a query has so far."""
        features, nearest = self.features, self._nearest(metric)

        def search(q: pa.Table, r: pa.Table) -> pa.Table:
            reach = np.nan_to_num(q["reach"].to_numpy(), nan=np.inf)
            counts, near, dist = nearest(q, r, _matrix(q, features), reach)
            rows = np.repeat(np.arange(len(q)), counts)
            earlier = pc.fill_null(pc.less(near.field("r_id"), q["last"].combine_chunks().take(pa.array(rows))), True).to_numpy(zero_copy_only=False)
            earlier |= np.round(dist, TIE_DIGITS) < np.round(reach[rows], TIE_DIGITS)
            row, counts = np.unique(rows[earlier], return_counts=True)
            return pa.table({"_q_row": q["_q_row"].take(pa.array(row)), "near": _lists(counts, near.filter(pa.array(earlier)))})

        return self._meet(visits, search, f"_q_row long, near {self.near}")

    def _nearest(self, metric: str):
        """Function that finds the nearest of some references for each of some queries: how many, which, and how far."""
        features, k, exclude_self, carry = self.features, self.k, self.exclude_self, self.carry

        def nearest(q: pa.Table, r: pa.Table, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
            r = r.take(pc.sort_indices(r["_r_id"]))
            ids = (q["_q_id"].to_numpy(), r["_r_id"].to_numpy()) if exclude_self else ()
            rows, columns, dist = nearest_rows(points, _matrix(r, features), k, metric, reach, *ids)
            picked = r.select(["_r_id", *carry]).take(pa.array(columns, pa.int64())).combine_chunks()
            near = pa.StructArray.from_arrays([pa.array(dist, pa.float64()), *[c.combine_chunks() for c in picked.columns]], ["distance", "r_id", *carry])
            return np.bincount(rows, minlength=len(q)), near, dist

        return nearest

    def _meet(self, queries: DataFrame, search, schema: str) -> DataFrame:
        """Apply ``search`` to the queries and references that name the same cell; busy cells are dealt to several tasks."""
        counts = queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
        per_task = F.least(F.lit(QUERIES_PER_TASK), F.ceil(F.sum("n").over(Window.partitionBy()) / LEAST_TASKS))
        loads = F.broadcast(checkpoint(counts.select("cell", F.ceil(F.col("n") / per_task).cast("int").alias("parts"))))  # one row per cell
        dealt = queries.join(loads, "cell").withColumn("part", F.pmod(F.xxhash64("_q_row"), F.col("parts")).cast("int")).drop("parts")
        copies = self.refs.join(loads, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        return dealt.groupBy("cell", "part").cogroup(copies.groupBy("cell", "part")).applyInArrow(search, schema)


def _matrix(rows: pa.Table, features: list[str]) -> np.ndarray:
    return np.column_stack([rows[c].to_numpy() for c in features])


def vote(neighbours: DataFrame, labels: DataFrame, ref_id: str, label: str, ks: Sequence[int]) -> DataFrame:
    """``count_votes`` for neighbours whose labels are in a table of their own."""
    return count_votes(neighbours.join(labels.select(F.col(ref_id).alias("r_id"), F.col(label)), "r_id"), label, ks)


def count_votes(neighbours: DataFrame, label: str, ks: Sequence[int]) -> DataFrame:
    """Majority vote of the first k neighbours for each k in ``ks``; vote ties
    go to the smaller label.  Returns (q_id, k, prediction)."""
    counts = neighbours.groupBy("q_id", F.col(label).alias("_lab")).agg(*[F.count_if(F.col("rank") <= int(k)).alias(f"_n{k}") for k in ks])
    first = [F.min(F.when(F.col(f"_n{k}") > 0, F.struct((-F.col(f"_n{k}")).alias("m"), F.col("_lab").alias("lab")))) for k in ks]
    votes = F.array(*[F.struct(F.lit(int(k)).alias("k"), c["lab"].alias("prediction")) for k, c in zip(ks, first)])
    return counts.groupBy("q_id").agg(votes.alias("votes")).select("q_id", F.inline("votes"))


def _majority(labels: Column) -> Column:
    """The most frequent of an array of labels; ties go to the smaller one."""
    known = F.size(F.array_compact(labels))
    others = lambda label: F.when(label.isNull(), known).otherwise(F.size(F.array_remove(labels, label)))
    return F.array_min(F.transform(F.array_distinct(labels), lambda label: F.struct(others(label).alias("others"), label.alias("label"))))["label"]


def vote_accuracies(
    query: DataFrame, ref: DataFrame, ref_id: str, features: Sequence[str], label: str, ks: Sequence[int], metrics: Sequence[str] = ("euclidean",), by: Sequence[str] = ()
) -> DataFrame:
    """Share of query rows whose ``label`` the vote of their k nearest references hits: (metric, *by, k, accuracy).

    Rows with equal features get equal votes, so they are counted first and each
    distinct vector is searched and voted on once.  Rows with a missing feature
    take no part.
    """
    features, by = list(features), list(by)
    refs = _nearest_copies(ref.na.drop(subset=features), ref_id, features, max(ks), [label])
    if dict(refs.dtypes)[ref_id] == "string":  # only the order of ids matters, and numbers are shorter
        refs = global_rank(refs, [ref_id], "_q_order").drop(ref_id).withColumnRenamed("_q_order", ref_id)
    rows = query.na.drop(subset=features).select(*[F.col(c).cast("double").alias(c) for c in features], *by, F.col(label).alias("_q_label"))
    cases = rows.groupBy(*features, *by, "_q_label").agg(F.count(F.lit(1)).alias("_q_n"))
    vectors = cases.groupBy(*features).agg(F.collect_list(F.struct(*by, "_q_label", "_q_n")).alias("_q_cases"))
    vectors = save_columns(vectors.withColumn("_q_vector", F.monotonically_increasing_id()))
    placed = _Cells(vectors, refs, "_q_vector", ref_id, features, max(ks), metrics[0], False, BLOCK_ROWS, [label])
    votes = F.array(*[F.struct(F.lit(int(k)).alias("k"), _majority(F.slice(F.col("near")[label], 1, int(k))).alias("prediction")) for k in ks])
    out = None
    for metric in metrics:
        found = placed.search(metric).where(F.size("near") > 0).select("q_id", votes.alias("votes"))
        met = vectors.select(F.col("_q_vector").alias("q_id"), "_q_cases").join(found, "q_id")
        each = met.select("votes", F.inline("_q_cases")).select(*by, "_q_label", "_q_n", F.inline("votes"))
        right = F.col("prediction") == F.col("_q_label")
        share = F.sum(F.when(right, F.col("_q_n")).when(~right, 0)) / F.sum(F.when(right.isNotNull(), F.col("_q_n")))
        part = each.groupBy(*by, "k").agg(share.alias("accuracy")).select(F.lit(metric).alias("metric"), *by, "k", "accuracy")
        out = part if out is None else out.unionByName(part)
    return out
