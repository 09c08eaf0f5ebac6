"""Seeded sampling, splitting and class balancing with exact sizes.

Each candidate row gets a uniform draw from a hash of the seed and the row's
identity, so the choice does not depend on partitioning.  Exact sizes come
from a histogram of the draws (one aggregate, 65,536 buckets per class): rows
in buckets below the boundary are in, rows above are out, and only the one
boundary bucket per class is ranked.  No global sort, no single-task window
over the table.

Tables without a key (repeated rows are separate candidates) get an identity
from the row's content and a copy number: rows are counted per distinct
content (a partial aggregate) and copies are re-expanded in chunks spread
across tasks, so a group of copies holding a third of the table does not
land in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import row_hash, seeded_uniform
from quarry.operators.ordering import global_rank, largest_remainder, share_floor
from quarry.session import checkpoint

BUCKETS = 1 << 16
COPY_CHUNK = 50000


def candidate_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Add ``_q_key`` (row identity) and ``_q_copy`` (copy number).

    With ``key`` the identity is a hash of the key columns and copies of the
    same key are numbered; without, the whole row is the key.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_q_n"))
    counted = counted.withColumn("_q_key", row_hash(*[F.col(c) for c in (key or cols)]))
    # only groups of very many copies are dealt out again; all other rows stay where they were counted
    few = counted.where(F.col("_q_n") <= COPY_CHUNK).withColumn("_q_chunk", F.lit(0).cast("long"))
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_q_n") - 1) / COPY_CHUNK).cast("long")))
    many = counted.where(F.col("_q_n") > COPY_CHUNK).withColumn("_q_chunk", chunk).repartition(F.col("_q_key"), F.col("_q_chunk"))
    start = F.col("_q_chunk") * COPY_CHUNK
    stop = F.least(start + COPY_CHUNK, F.col("_q_n")) - 1
    return few.unionByName(many).withColumn("_q_copy", F.explode(F.sequence(start, stop))).drop("_q_n", "_q_chunk")


def quota_flag(
    df: DataFrame,
    draw: str,
    ties: Sequence[str],
    quotas: Mapping[object, int],
    group: Column | None = None,
    flag: str = "_q_in",
) -> DataFrame:
    """Flag, per group, the ``quotas[group]`` rows with the smallest draws.

    ``draw`` is a uniform [0, 1) column; ``ties`` break equal draws.  The frame
    should be checkpointed by the caller since it is read three times.
    """
    g = group if group is not None else F.lit("all")
    staged = df.withColumn("_q_g", g.cast("string")).withColumn(
        "_q_b", F.least(F.floor(F.col(draw) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
    )
    counts = staged.groupBy("_q_g", "_q_b").count().collect()
    per_group: dict[str, list[tuple[int, int]]] = {}
    for r in counts:
        per_group.setdefault(r["_q_g"], []).append((r["_q_b"], r["count"]))
    boundary, need = {}, {}
    for gname, items in per_group.items():
        want = int(quotas.get(gname, 0))
        acc = 0
        boundary[gname], need[gname] = -1, 0
        for b, n in sorted(items):
            if acc + n >= want:
                boundary[gname], need[gname] = b, want - acc
                break
            acc += n
        else:
            boundary[gname], need[gname] = BUCKETS, 0
    bmap = F.create_map(*[x for k, v in boundary.items() for x in (F.lit(k), F.lit(v))])
    nmap = F.create_map(*[x for k, v in need.items() for x in (F.lit(k), F.lit(v))])
    b_of = F.element_at(bmap, F.col("_q_g"))
    inner = staged.where(F.col("_q_b") < b_of).withColumn(flag, F.lit(True))
    outer = staged.where(F.col("_q_b") > b_of).withColumn(flag, F.lit(False))
    w = Window.partitionBy("_q_g").orderBy(F.col(draw), *[F.col(t) for t in ties])
    edge = (
        staged.where(F.col("_q_b") == b_of)
        .withColumn("_q_r", F.row_number().over(w))
        .withColumn(flag, F.col("_q_r") <= F.element_at(nmap, F.col("_q_g")))
        .drop("_q_r")
    )
    return inner.unionByName(outer).unionByName(edge).drop("_q_g", "_q_b")


def class_counts(df: DataFrame, cls: Column) -> dict:
    """Rows per class; one number per class comes to the driver."""
    rows = df.groupBy(cls.cast("string").alias("c")).count().collect()
    return {r["c"]: int(r["count"]) for r in rows}


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by the seed."""
    cand = checkpoint(candidate_rows(df, key).withColumn("_q_u", seeded_uniform(seed, F.col("_q_key"), F.col("_q_copy"))))
    total = cand.count()
    if total <= n:
        return cand.select(*df.columns)
    flagged = quota_flag(cand, "_q_u", ["_q_key", "_q_copy"], {"all": n})
    return flagged.where("_q_in").select(*df.columns)


def stratified_sample(
    df: DataFrame, cls: Column, fraction: float, seed: int = 42, key: Sequence[str] | None = None
) -> DataFrame:
    """Per class floor(fraction * n_c) rows plus largest-remainder extras,
    totalling round(fraction * n)."""
    cand = checkpoint(
        candidate_rows(df, key)
        .withColumn("_q_cls", cls.cast("string"))
        .withColumn("_q_u", seeded_uniform(seed, F.col("_q_key"), F.col("_q_copy")))
    )
    quotas = largest_remainder(class_counts(cand, F.col("_q_cls")), fraction)
    flagged = quota_flag(cand, "_q_u", ["_q_key", "_q_copy"], quotas, F.col("_q_cls"))
    return flagged.where("_q_in").drop("_q_in", "_q_u", "_q_key", "_q_copy", "_q_cls")


def stratified_split(
    df: DataFrame,
    cls: Column,
    train_fraction: float = 0.7,
    seed: int = 42,
    key: Sequence[str] | None = None,
    split_col: str = "split",
) -> DataFrame:
    """Stratified hold-out: each class sends floor or ceil of its share to
    train (largest remainder), the rest to test."""
    cand = checkpoint(
        candidate_rows(df, key)
        .withColumn("_q_cls", cls.cast("string"))
        .withColumn("_q_u", seeded_uniform(seed, F.col("_q_key"), F.col("_q_copy")))
    )
    quotas = largest_remainder(class_counts(cand, F.col("_q_cls")), train_fraction)
    flagged = quota_flag(cand, "_q_u", ["_q_key", "_q_copy"], quotas, F.col("_q_cls"))
    return flagged.withColumn(split_col, F.when(F.col("_q_in"), "train").otherwise("test")).drop(
        "_q_in", "_q_u", "_q_key", "_q_copy", "_q_cls"
    )


def per_class_split(
    df: DataFrame, cls: Column, train_fraction: float, seed: int, split_col: str = "split"
) -> DataFrame:
    """Split each class separately: round(train_fraction * n_c) rows (half up)
    to train.  ``df`` must carry ``_q_key`` and ``_q_copy``."""
    cand = checkpoint(
        df.withColumn("_q_cls", cls.cast("string")).withColumn(
            "_q_u2", seeded_uniform(seed + 1, F.col("_q_key"), F.col("_q_copy"))
        )
    )
    counts = class_counts(cand, F.col("_q_cls"))
    quotas = {k: share_floor(train_fraction, v, half_up=True) for k, v in counts.items()}
    flagged = quota_flag(cand, "_q_u2", ["_q_key", "_q_copy"], quotas, F.col("_q_cls"), "_q_tr")
    return flagged.withColumn(split_col, F.when(F.col("_q_tr"), "train").otherwise("test")).drop(
        "_q_tr", "_q_u2", "_q_cls"
    )


def shuffle_rows(df: DataFrame, seed: int = 42, key: Sequence[str] | None = None, position: str = "position") -> DataFrame:
    """Random permutation with a 0-based position, fixed by the seed."""
    cand = candidate_rows(df, key).withColumn("_q_u", seeded_uniform(seed, F.col("_q_key"), F.col("_q_copy")))
    ranked = global_rank(cand, ["_q_u", "_q_key", "_q_copy"], position)
    return ranked.drop("_q_u", "_q_key", "_q_copy")


def temporal_split(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.7, split_col: str = "split"
) -> DataFrame:
    """First floor(fraction * n) rows in the given (total) order go to train."""
    ranked = global_rank(df, order_by, "_q_pos")
    n = ranked.count()
    cut = share_floor(train_fraction, n)
    return ranked.withColumn(split_col, F.when(F.col("_q_pos") < cut, "train").otherwise("test")).drop("_q_pos")


def undersample(df: DataFrame, target: str, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Keep the minority count of rows of every class (all of the minority)."""
    cand = checkpoint(
        candidate_rows(df, key).withColumn("_q_u", seeded_uniform(seed, F.col("_q_key"), F.col("_q_copy")))
    )
    counts = class_counts(cand, F.col(target))
    m = min(counts.values())
    flagged = quota_flag(cand, "_q_u", ["_q_key", "_q_copy"], {k: m for k in counts}, F.col(target))
    return flagged.where("_q_in").select(*df.columns)


def oversample(df: DataFrame, target: str, order_key: str, seed: int = 42) -> DataFrame:
    """Replace the minority class by M draws with replacement from it (M the
    majority count); the other classes are unchanged.

    Minority rows get positions 0..m-1; draw d picks position
    floor(u(seed, d) * m); draws join the rows on position (an equi-join, with
    draws spread evenly over positions).
    """
    counts = class_counts(df, F.col(target))
    minority = min(counts, key=lambda k: (counts[k], k))
    big = max(counts.values())
    m = counts[minority]
    spark = df.sparkSession
    minority_rows = global_rank(df.where(F.col(target).cast("string") == minority), [order_key], "_q_pos")
    draws = spark.range(big).select(
        F.floor(seeded_uniform(seed, F.col("id")) * F.lit(m)).cast("long").alias("_q_pos")
    )
    redrawn = draws.join(minority_rows, on="_q_pos", how="inner").drop("_q_pos")
    return df.where(F.col(target).cast("string") != minority).unionByName(redrawn.select(*df.columns))
