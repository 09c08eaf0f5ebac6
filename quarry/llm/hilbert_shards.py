"""Shards along a Hilbert curve over several metadata columns.

Rows that are close in all of the chosen columns end up in the same shard, so
the minima and maxima of a file are tight in every column and a filter on any
of them skips most files.  Sorting by one column after the other would only
do that for the first.

Every column is cut into 16 quantile steps, texts by their whole value; a fixed table gives the place on the
curve of each cell of that grid.  Rows are ranked along the curve and cut into
runs of equal counts (at most one apart).  Nulls are in the lowest step.

All work is done with Spark functions; only the grid table (4,096 cells for
three columns) and the quantiles come from the driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.operators.ordering import running_totals

BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a grid cell on the Hilbert curve (Skilling's transposed form)."""
    x, n = list(cell), len(cell)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations from the coarsest level down
        for i in range(n):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn, bit = 0, 1 << (bits - 1)
    while bit > 1:
        if x[-1] & bit:
            turn ^= bit - 1
        bit >>= 1
    x = [v ^ turn for v in x]
    index = 0
    for b in reversed(range(bits)):
        for v in x:
            index = index << 1 | v >> b & 1
    return index


def _text_cuts(df: DataFrame, name: str) -> list[str]:
    """The least text of each quantile step above the lowest, by the whole texts.

    Equal texts are counted first, so a hot value is one row of the running total.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    upto = running_totals(counts, [name], ["n"], "upto_")
    total = upto.agg(F.max("upto_n")).first()[0] or 1
    step = F.expr(f"(upto_n - n) * {1 << BITS} div {total}")
    starts = upto.groupBy(step.alias("step")).agg(F.min(name).alias("least")).where("step > 0")
    return [r["least"] for r in starts.orderBy("step").collect()]  # at most 15 texts


def shard_rows(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard) to ``rows``.

    ``rows`` should be narrow (keys and metadata); it is read more than once.
    """
    names = [f"_q_{i}" for i in range(len(dimensions))]
    texts = {c: d for c, d in zip(names, dimensions) if rows.schema[d].dataType.typeName() == "string"}
    df = rows.withColumns({c: F.col(d) if c in texts else F.col(d).cast("double") for c, d in zip(names, dimensions)})
    steps = [(k + 1) / (1 << BITS) for k in range((1 << BITS) - 1)]
    cuts = df.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, steps, 10000).alias(c) for c in names if c not in texts]).first()
    total = cuts["n"]
    for c in names:
        if c in texts:
            above = [F.when(F.col(c) >= v, 1).otherwise(0) for v in _text_cuts(rows, texts[c])]
        else:
            above = [F.when(F.col(c) > v, 1).otherwise(0) for v in cuts[c] or []]
        df = df.withColumn(c, sum(above, F.lit(0)))
    grid = df.sparkSession.createDataFrame(
        [(*cell, hilbert_index(cell)) for cell in product(range(1 << BITS), repeat=len(names))], ", ".join(f"{c} int" for c in [*names, "_q_curve"])
    )
    # a cell may hold a third of all rows: parts of it, by hash, are ranked apart
    parts = 256 + total // 100_000
    ordered = df.join(F.broadcast(grid), names).withColumn("_q_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).drop(*names)

    counts = ordered.groupBy("_q_curve", "_q_part").count()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy("_q_curve").agg(F.sum("count").alias("in_cell"))
    cells = cells.select("_q_curve", F.coalesce(F.sum("in_cell").over(earlier.orderBy("_q_curve")), F.lit(0)).alias("cell_first"))
    within = F.sum("count").over(earlier.partitionBy("_q_curve").orderBy("_q_part"))
    first = counts.withColumn("part_first", F.coalesce(within, F.lit(0))).join(F.broadcast(cells), "_q_curve")
    first = first.select("_q_curve", "_q_part", (F.col("cell_first") + F.col("part_first")).alias("_q_first"))
    own = F.row_number().over(Window.partitionBy("_q_curve", "_q_part").orderBy(*rows.columns)) - 1
    return (
        ordered.withColumn("_q_own", own).join(first, ["_q_curve", "_q_part"])
        .withColumn("_q_rank", F.col("_q_first") + F.col("_q_own"))
        .withColumn("shard", F.expr(f"_q_rank * {shards} div {max(total, 1)}").cast("int"))
        .withColumn("slot", F.col("_q_rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shards of ``docs`` (doc_id, text, lang, source) by language, source and size.

    Returns doc_id, size (bytes of the text and 16 more), text_crc32, shard and slot.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(stored(narrow, "shard-keys"), ["lang", "source", "size"], shards).select("doc_id", "size", "text_crc32", "shard", "slot")
