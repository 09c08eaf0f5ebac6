"""Benchmark passages in training text.

A document leaks a benchmark item if a window as long as the item, in words,
has a weighted shingle similarity (shared five-word runs over all, counting
repeats) of at least 0.8 with it.  The search has four steps:

1. Most runs of such a window occur in items of its length, wherever words were
   inserted, removed or moved.  All windows with enough of them are looked at.
2. Each window and each item gets a 64-bit SimHash over its runs.
3. Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1``
   blocks, so a join on blocks and length finds them all.  At a similarity of 0.8
   about ten bits differ, with a deviation of three: the radius lies over four
   deviations above.
4. The exact similarity decides.

All work is done with Spark functions.  A-Z count as a-z; words end at ASCII
white space.  Items with fewer than five words match only a whole document, so that
a common short phrase drops no clean text.  Null texts and empty items match
nothing; repeated rows are reported once per document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import let, shingle_hashes, words_of
from quarry.session import checkpoint

RUN = 5
RADIUS = 23
BROADCAST_RUNS = 2_000_000


def simhash(hashes: Column) -> Column:
    """Majority vote of each bit over an array of 64-bit hashes."""

    def with_bit(out: Column, b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b))
        return F.when(votes * 2 > F.size(hashes), out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(out)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def blocks_of(fingerprint: Column) -> Column:
    """The bits of each of ``RADIUS + 1`` blocks, with the number of the block."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + 256 * k for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ])


def numbered(hashes: Column) -> Column:
    """Each hash mixed with how often it came before, so that sets keep repeats apart."""
    return let(F.array_sort(hashes), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i + 1 - F.array_position(s, h))))


def _row_key() -> Column:
    """Tells rows apart that share an id or have none."""
    return F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.xxhash64("text").cast("string"))


def _runs(n_words: Column) -> Column:
    return F.greatest(n_words - (RUN - 1), F.lit(1))


def full_windows(hits: Column, runs: Column, enough: Column) -> Column:
    """First places of all windows of ``runs`` places that hold ``enough`` of the ascending places ``hits``."""

    def beginning_before(hit: Column, i: Column) -> Column:
        """Windows whose first hit is the i-th."""
        last = F.get(hits, i + enough - 1)
        low = F.greatest(last - runs + 1, F.coalesce(F.get(hits, i - 1) + 1, F.lit(0)), F.lit(0))
        return F.when(last.isNotNull() & (low <= hit), F.sequence(low, hit)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(hits, beginning_before))


def _leaky_windows(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """All windows of ``docs`` that are similar to an item, with the key of their row."""
    items = checkpoint(
        benchmark.select("item_id", words_of(F.col("text"), lower=True).alias("words")).where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words"), RUN).alias("hashes"))
        .select("item_id", "n_words", simhash(F.col("hashes")).alias("item_print"), numbered(F.col("hashes")).alias("item_runs"), "hashes")
    )
    lengths = items.select("n_words", F.explode("hashes").alias("run")).distinct()
    if lengths.count() <= BROADCAST_RUNS:
        lengths = F.broadcast(lengths)

    keyed = docs.select(_row_key().alias("key"), "doc_id", shingle_hashes(words_of(F.col("text"), lower=True), RUN).alias("hashes"))
    runs = _runs(F.col("n_words"))
    enough = F.greatest(F.ceil(least * runs - 1e-9), F.lit(1)).cast("int")
    windows = checkpoint(
        keyed.select("key", F.posexplode("hashes").alias("position", "run"))
        .join(lengths, "run")
        .groupBy("key", "n_words").agg(F.array_sort(F.collect_set("position")).alias("hits"))
        .select("key", "n_words", full_windows(F.col("hits"), runs, enough).alias("starts")).where(F.size("starts") > 0)
    )
    fingerprinted = checkpoint(
        keyed.join(windows, "key").dropDuplicates(["key", "n_words"])
        .select("key", "doc_id", "n_words", "hashes", F.explode("starts").alias("first_word"))
        .where(F.col("first_word") <= F.greatest(F.size("hashes") - runs, F.lit(0)))  # a shorter text is one window
        .select("key", "doc_id", "n_words", "first_word", F.slice("hashes", F.col("first_word") + 1, runs).alias("part"))
        .select("key", "doc_id", "n_words", "first_word", simhash(F.col("part")).alias("print"), numbered(F.col("part")).alias("window_runs"))
    )
    window = ["key", "n_words", "first_word"]
    near = (
        fingerprinted.select(*window, "print", F.explode(blocks_of(F.col("print"))).alias("block"))
        .join(items.select("item_id", "n_words", "item_print", "item_runs", F.explode(blocks_of(F.col("item_print"))).alias("block")), ["n_words", "block"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*window, "item_id", "item_runs").distinct()
    )
    common = F.size(F.array_intersect("window_runs", "item_runs"))
    return (
        near.join(fingerprinted, window)
        .withColumn("similarity", common / (F.size("window_runs") + F.size("item_runs") - common))
        .where(F.col("similarity") >= least)
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Leaks of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, item_id, first_word (from 0) and n_words of the best window,
    and its similarity: one row per document and item.
    """
    near = _leaky_windows(docs, benchmark, least)
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return near.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the rows that leak a benchmark item, with all their columns.

    Each row is judged by its own text, also when it shares its id with
    another row or has none.
    """
    leaky = _leaky_windows(docs, benchmark, least).select(F.col("key").alias("_q_leaky")).distinct()
    return docs.join(leaky, _row_key() == F.col("_q_leaky"), "left_anti")
