"""Near-duplicates by SimHash and ball hashing.

A SimHash bit is the majority vote of the shingle hashes of a text, so similar
texts have fingerprints that differ in few bits.  All pairs within three bits
are linked without comparing all pairs: two fingerprints within a radius meet
in the middle, where each can be reached by half the radius.

* Up to two bits: every fingerprint emits itself and its 64 neighbours at one
  bit.  Whoever shares a variant is linked, and at most 65 fingerprints can.
* Three bits: an odd radius has no whole half, so one third of the bits is
  left out, the one with most differences; at most one difference remains in
  each other third.  The fingerprint with an even number of ones emits the
  flips of the lower third, the odd one those of the upper third, and
  colliding pairs are verified.

Equal fingerprints are joined before, so copies cost nothing, and the second
step skips groups that the first has already connected.  Texts without words
have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.session import checkpoint, ship_by_value

ship_by_value(sys.modules[__name__])

#: First bit and width of the three parts of a fingerprint.
PARTS = ((0, 21), (21, 21), (42, 22))


def simhash(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint of one whole text.

    A-Z count as a-z, words end at ASCII white space, repeated shingles vote
    each time.  A bit is set if over half the XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for a in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[a : a + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def connected(edges: DataFrame) -> DataFrame:
    """(node, label) for the nodes of ``edges`` (a, b): the smallest node of each connected component.

    Every node hands its larger neighbours over to the smallest node around it,
    then its smaller ones.  Paths shrink by a factor in each round, so even a long
    chain takes few of them, until only stars around the smallest nodes are left.
    Each round is written out: plans stay short, and a lost executor costs one round.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).where("node <> label").distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, label))")).first()
        if state == before:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.min("label").alias("least")).select("node", F.least("node", "least").alias("least"))
        # larger neighbours of a node join its smallest
        large = both.where("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        # so do its smaller ones, and the node itself
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("label") == F.col("least"), F.col("node")).otherwise(F.col("label")).alias("node"), F.col("least").alias("label"))
        pairs = stored(small.distinct(), "components")
    return pairs.unionByName(pairs.select(F.col("label").alias("node"), "label").distinct())


def _bits(first: int, width: int) -> list[int]:
    return [(1 << b) - (1 << 64 if b == 63 else 0) for b in range(first, first + width)]


def _in_part(part: int, variants: Column) -> Column:
    return F.transform(variants, lambda v: F.struct(F.lit(part).alias("part"), v.alias("variant")))


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``prints`` (f) within three bits."""
    flips = F.array(F.col("f"), *[F.col("f").bitwiseXOR(F.lit(b)) for b in _bits(0, 64)])
    around = prints.select("f", F.explode(flips).alias("variant"))
    close = (
        around.withColumn("hub", F.min("f").over(Window.partitionBy("variant")))
        .where("f <> hub").select(F.col("f").alias("a"), F.col("hub").alias("b")).distinct()
    )
    close = checkpoint(close)
    groups = connected(close)
    labelled = prints.join(groups, F.col("f") == F.col("node"), "left").select("f", F.coalesce("label", "f").alias("label"), (F.bit_count("f") % 2).alias("odd"))

    variants = []
    for k, (first, width) in enumerate(PARTS):
        rest = F.col("f").bitwiseAND(F.lit(~sum(_bits(first, width))))
        lower, upper = (_bits(*p) for i, p in enumerate(PARTS) if i != k)
        own = [F.array(rest, *[rest.bitwiseXOR(F.lit(b)) for b in side]) for side in (lower, upper)]
        variants.append(_in_part(k, F.when(F.col("odd") == 0, own[0]).otherwise(own[1])))
    meeting = Window.partitionBy("part", "variant")
    mixed = checkpoint(
        labelled.select("f", "label", "odd", F.inline(F.concat(*variants)))
        .withColumns({"low": F.min("label").over(meeting), "high": F.max("label").over(meeting)})
        .where("low <> high").select("part", "variant", "odd", "f", "label")
    )
    even, odd = (mixed.where(F.col("odd") == k).select("part", "variant", F.col("f").alias(f"f{k}"), F.col("label").alias(f"label{k}")) for k in (0, 1))
    three = (
        even.join(odd, ["part", "variant"])
        .where((F.col("label0") != F.col("label1")) & (F.bit_count(F.col("f0").bitwiseXOR(F.col("f1"))) <= 3))
        .select(F.col("f0").alias("a"), F.col("f1").alias("b")).distinct()
    )
    return close.unionByName(three)


def components(rows: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``rows`` (doc_id, f): the smallest doc_id within reach.

    Null ids never win; a component of null ids alone has a null component_id.
    """
    prints = checkpoint(rows.groupBy("f").agg(F.min("doc_id").alias("least")))
    groups = connected(links(prints.select("f")))
    named = prints.join(groups, F.col("f") == F.col("node"), "left").select(F.col("f").alias("print"), "least", F.coalesce("label", "f").alias("label"))
    first = named.groupBy("label").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(first, "label").select("print", "component_id"), F.col("f") == F.col("print")).drop("print")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs`` (doc_id, text)."""
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("f")), "simhash")
    return components(rows).select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of each group of near-duplicates stays: that with the smallest doc_id, with all its columns.

    Among rows with the same id the one with the lowest text hash stays; a
    group without any id keeps one row too.
    """
    key = F.xxhash64("doc_id", "text")
    rows = stored(docs.select("doc_id", key.alias("key"), fingerprint(F.col("text"), shingle).alias("f")), "simhash")
    prints = checkpoint(rows.groupBy("f").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("best")))
    groups = connected(links(prints.select("f")))
    kept = (
        prints.join(groups, F.col("f") == F.col("node"), "left")
        .groupBy(F.coalesce("label", "f")).agg(F.min("best").alias("best"))
        .select(F.col("best.key").alias("_q_kept"))
    )
    return docs.withColumn("_q_key", key).join(kept, F.col("_q_key") == F.col("_q_kept"), "left_semi").dropDuplicates(["_q_key"]).drop("_q_key")
