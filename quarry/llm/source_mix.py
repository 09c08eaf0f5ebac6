"""Mix the sources of a corpus to target weights.

Every source gets a budget of words in proportion to its weight.  A budget ends
at a given number of epochs of its source; what a small source can't use goes
to the others by weight, until no budget is above its limit.

Documents of a source are taken in a random order that a hash fixes, so reruns
agree: all rows are range-sorted by source and hash, a distributed running total
tells how many words of its source come before each document, and the source is
cut exactly where its budget ends.  Whole epochs come first; the document at the
cut gives only its first words.  A hot source is just a longer range of the sort,
and sources are never listed on the driver.

Null sources are one source, the last.  Null and negative sizes count as 0.
Repeated rows are documents of their own.  Columns of the same names as those
that ``mix`` adds are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import row_hash
from quarry.llm.common import let, words_of
from quarry.operators.ordering import global_rank, running_totals
from quarry.session import checkpoint

#: Up to this many sources their budgets are broadcast; beyond it documents are spread over copies of them.
BROADCAST_SOURCES = 1_000_000
SPREAD = 64
SEED = 12


def word_count(text: Column) -> Column:
    """Number of words of a whole text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` and ``start`` to ``sizes`` (source, source_size), one row per source.

    Sources take ``weights`` in turn, in code point order, nulls last.  ``start``
    counts the words of all sources before this one.
    """
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = running_totals(global_rank(sizes, order, "place"), order, ["source_size"]).select(
        "source", "source_size", (F.col("cum_source_size") - F.col("source_size")).alias("start"), weight.alias("weight"),
        (F.col("source_size") * F.lit(float(most_epochs))).alias("limit"),
    )
    # Filling all budgets at one rate (words per unit of weight) stops first at the sources with the lowest limit
    # for their weight.  The rate that the others reach is the highest found by taking these away one after another.
    filled = running_totals(placed, [F.col("limit") / F.col("weight"), *order], ["limit", "weight"])
    whole = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    open_words = F.col("words") * F.lit(float(share)) - F.col("cum_limit") + F.col("limit")
    open_weight = F.greatest(F.col("weights") - F.col("cum_weight") + F.col("weight"), F.col("weight"))
    rate = filled.join(F.broadcast(whole)).agg(F.max(open_words / open_weight).alias("rate"))
    return filled.join(F.broadcast(rate)).select("source", "source_size", "start", F.least("limit", F.col("weight") * F.col("rate")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_epochs: float = 2.0, seed: int = SEED) -> DataFrame:
    """Add to ``docs`` (source, size) how much of each document the mix takes.

    ``share`` is the size of the mix relative to all documents.  New columns:
    source_size, target (words of the document's source) and taken (words of the
    document, repeats counted).
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    sized = docs.select(*own).withColumn("size", F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0)))
    drawn = sized.withColumn("_q_draw", F.xxhash64(F.lit(seed), row_hash(*[F.col(c) for c in own])))
    placed = running_totals(drawn, [F.col("source").asc_nulls_last(), "_q_draw"], ["size"])

    sources = checkpoint(budgets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs))
    sources = sources.withColumnRenamed("source", "_q_source")
    same = F.col("source").eqNullSafe(F.col("_q_source"))
    if sources.count() <= BROADCAST_SOURCES:
        joined = placed.join(F.broadcast(sources), same)
    else:
        copies = sources.withColumn("_q_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = placed.withColumn("_q_part", F.pmod("_q_draw", F.lit(SPREAD)).cast("int")).join(copies, same & (F.col("_q_part") == F.col("_q_copy")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    before = F.col("cum_size") - F.col("size") - F.col("start")
    last = F.greatest(F.least(budget - epochs * F.col("source_size") - before, F.col("size")), F.lit(0))
    return joined.select(*[F.col(c) for c in own], "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The rows that ``mixed`` (with text) takes: one per document and epoch, the last cut to the words taken.

    ``epoch`` counts from 0.  A cut text keeps its words, joined by single spaces.
    """
    rounds = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), rounds - 1)))
    left = (F.col("taken") - F.col("epoch") * F.col("size")).cast("int")
    cut = let(words_of(F.col("text")), lambda words: F.array_join(F.slice(words, F.lit(1), left), " "))
    return rows.withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(cut)).drop("size", "source_size", "target", "taken")
