"""Seeded, partition-independent pseudo-random numbers.

``rand()`` and ``sample()`` depend on how rows fall into partitions.  A hash of
the seed and a row key gives the same draw for the same row whatever the
partitioning, task retries included, which is what makes samples and splits
reproducible and lets lost executors recompute them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = float(1 << 53)


def row_hash(*cols: Column) -> Column:
    """64-bit hash of a row in which nulls count: the plain hash skips them, so
    that (5, null) and (null, 5) would be the same."""
    return F.xxhash64(*cols, _empty_cells(cols))


def _empty_cells(cols: Sequence[Column]) -> Column:
    return F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])


def wide_hash(*cols: Column) -> Column:
    """128-bit hash of a row: its ``row_hash`` (a) and a second, independent one (b).
    It tells rows apart without shuffling all their cells."""
    return F.struct(row_hash(*cols).alias("a"), F.xxhash64(F.lit("b"), *cols, _empty_cells(cols)).alias("b"))


def seeded_hash(seed: int, *cols: Column) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """Uniform double in [0, 1) from the seed and the given columns."""
    h = seeded_hash(seed, *cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(_MANTISSA)
