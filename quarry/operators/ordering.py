"""Exact global and per-group row positions without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task,
and one partitioned by class into as many tasks as there are classes.  Here
the frame is range-sorted by Spark (sampling picks balanced boundaries, and a
unique sort key splits even a hot value across partitions), each row takes
its position inside its sorted partition, and a per-partition count table --
one row per partition -- turns that into an exact global position.

The sorted, numbered frame is checkpointed once so the count table and the
rows come from the same sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order_by: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a 0-based position ``name`` following ``order_by``.

    The order must be total (end it with a unique key) for the positions to be
    reproducible.
    """
    numbered = checkpoint(df.orderBy(*order_by).withColumn("_q_mid", F.monotonically_increasing_id()))
    sizes = numbered.groupBy(F.shiftright("_q_mid", 33).alias("_q_pid")).agg(F.count(F.lit(1)).alias("_q_before"))
    position = F.col("_q_before") + F.col("_q_mid").bitwiseAND(F.lit(_LOW_BITS))
    return _with_earlier(numbered, sizes).withColumn(name, position).drop("_q_mid", "_q_pid", "_q_before")


def _with_earlier(numbered: DataFrame, totals: DataFrame) -> DataFrame:
    """Join to each row what the sorted partitions before its own add up to.

    ``totals`` has one row per partition (_q_pid and the columns to add up), so
    it always fits a broadcast.
    """
    before = Window.orderBy("_q_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in totals.columns if c != "_q_pid"]
    return numbered.withColumn("_q_pid", F.shiftright("_q_mid", 33)).join(F.broadcast(totals.select("_q_pid", *earlier)), "_q_pid")


def share_floor(fraction: float, n: int, half_up: bool = False) -> int:
    """Whole part of ``fraction * n`` (or its nearest whole number), computed
    without rounding errors: 0.7 of 90 is 63."""
    exact = Fraction(str(fraction)) * n
    return math.floor(exact + Fraction(1, 2)) if half_up else math.floor(exact)


def largest_remainder(counts: dict, fraction: float) -> dict:
    """Per-class quotas: floor(fraction * n_c) plus one for the classes with the
    largest remainders until the total is round(fraction * n) (half up)."""
    total = sum(counts.values())
    target = share_floor(fraction, total, half_up=True)
    base = {k: share_floor(fraction, v) for k, v in counts.items()}
    extra = target - sum(base.values())
    order = sorted(counts, key=lambda k: (-(Fraction(str(fraction)) * counts[k] - base[k]), str(k)))
    for k in order[: max(extra, 0)]:
        base[k] += 1
    return base


def running_totals(df: DataFrame, order_by: Sequence[Column | str], cols: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``cols`` in the given (total) order.

    A distributed prefix sum: rows are range-sorted, each sorted partition
    sums its rows, the per-partition totals (one row per partition) become
    offsets, and a window inside each partition adds its own running sum.
    """
    numbered = checkpoint(df.orderBy(*order_by).withColumn("_q_mid", F.monotonically_increasing_id()))
    totals = numbered.groupBy(F.shiftright("_q_mid", 33).alias("_q_pid")).agg(*[F.sum(c).alias(f"_q_{c}") for c in cols])
    w = Window.partitionBy("_q_pid").orderBy("_q_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"{prefix}{c}": F.col(f"_q_{c}") + F.sum(c).over(w) for c in cols}
    return _with_earlier(numbered, totals).withColumns(sums).drop("_q_mid", "_q_pid", *[f"_q_{c}" for c in cols])
