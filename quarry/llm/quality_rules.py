"""Quality rules whose thresholds follow the data.

Fixed cutoffs that suit one site reject half of another.  Here the shape of a
text is compared with other texts of the same language and source: mergeable
quantile sketches give the quartiles of each measure per group, and a text
outside the fences ``median +/- reach * spread`` is rejected.  The spread is
twice the distance from the median to the nearer quartile, so junk on one side
does not widen the fences while it is less than half of the group.  A small group
says little about itself, so its fences are averaged with those of its language
(the merged sketches of all its sources), which count as much as ``prior`` texts.

Two base rules hold everywhere: a text needs 50 words, and at most half of its
words may lie in repeated three-word windows.

All work is done with Spark functions.  A null text has no words; null
languages and sources are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, let, shingle_hashes, stored, words_of

SYMBOLS = "#*$%&|<>"
#: Each measure is a share or a mean, with the smallest spread that counts as variation.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.05),
    "upper_share": ("n_upper / greatest(word_chars, 1)", 0.03),
}


def _count_of(text: Column, signs: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, signs, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds at least twice."""

    def covered(starts: Column) -> Column:
        # each repeated window covers three words, fewer if the next one begins earlier
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        )

    def repeated(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k + 1)["h"]) | x["h"].eqNullSafe(F.get(s, k - 1)["h"])), lambda x: x["i"])))

    windows = F.when(F.size(words) >= 3, shingle_hashes(words, 3)).otherwise(F.array().cast("array<bigint>"))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(let(repeated(h), covered)))


def base_counts(text: Column) -> Column:
    """A struct of counts over one whole text."""
    plain = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(plain, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.translate(plain, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(plain, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        _count_of(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"),
    ))


def judge(docs: DataFrame, keep: list[str], reach: float = 6.0, prior: int = 200) -> DataFrame:
    """Judge every row of ``docs`` (text, lang, source and more).

    Returns the columns ``keep`` with a struct ``rules``: the counts,
    ``base_failed`` and ``kept``.
    """
    counted = docs.select(F.struct(*keep).alias("own"), F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), base_counts(F.col("text")).alias("c"))
    counted = stored(
        counted.select("own", "g_lang", "g_source", "c.*").withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "quality-counts"
    ).withColumns({m: F.expr(e).cast("double") for m, (e, _) in MEASURES.items()})

    groups = (
        counted.where("not base_failed")
        .groupBy("g_lang", "g_source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    )
    by_lang = groups.groupBy("g_lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES])

    def fences(measure: str) -> Column:
        def shape(sketch: Column) -> Column:
            """Median and spread of a sketch."""
            q = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(x) for x in (0.25, 0.5, 0.75)]))
            half = lambda q: F.least(q[1] - q[0], q[2] - q[1])
            return let(q, lambda q: F.struct(q[1].alias("middle"), F.greatest(2 * half(q), F.lit(MEASURES[measure][1])).alias("spread")))

        def fence(own: Column, lang: Column, side: int) -> Column:
            edge = lambda s: s["middle"] + side * reach * s["spread"]
            return (F.col("n") * edge(own) + prior * edge(lang)) / (F.col("n") + prior)

        both = F.struct(shape(F.col(measure)).alias("own"), shape(F.col(f"{measure}_lang")).alias("lang"))
        return let(both, lambda b: F.struct(fence(b["own"], b["lang"], -1).alias("low"), fence(b["own"], b["lang"], 1).alias("high")))

    l = by_lang.withColumnRenamed("g_lang", "l_lang")
    limits = groups.join(l, F.col("g_lang").eqNullSafe(F.col("l_lang"))).select(
        F.col("g_lang").alias("t_lang"), F.col("g_source").alias("t_source"), *[fences(m).alias(f"t_{m}") for m in MEASURES]
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"t_{m}.low"), F.col(f"t_{m}.high"))
    own = F.col("g_lang").eqNullSafe(F.col("t_lang")) & F.col("g_source").eqNullSafe(F.col("t_source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.join(limits, own, "left").select(
        "own.*", F.struct(*counts, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")).alias("rules")
    )
