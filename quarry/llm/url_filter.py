"""URL filtering with host rules and a list of known URLs.

Host rules decide first: the longest rule that fits wins.  Other URLs are
looked up in a list that may be far larger than memory.  A blocked Bloom
filter of the listed canonical URLs (512 bits per block, one bit in each of
its eight words) lets through the few that may be listed, and an exact join on
the canonical URL removes the false positives.

The filter has a bounded number of blocks.  A longer list only lets more URLs
through to the join; the result stays exact.  A null URL, or one without
``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import LOWER, UPPER

WORDS = 8
MOST_BLOCKS = 1 << 17
URLS_PER_BLOCK = 32

#: Query parameters that only tell where a visitor came from.
TRACKING = ("utm_[a-z]+", "ref", "fbclid", "gclid")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without ``www.`` or a default port, path without a last slash, query without tracking, no scheme or fragment."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"/+$", "")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^({'|'.join(TRACKING)})(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.

    ``rules`` are (verdict, host, path start); a host stands for its subdomains too.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _bit(url: Column, word: int) -> Column:
    """Which of the 64 bits a URL sets in a word of its block."""
    return F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of ``listed`` (url_key): at most ``blocks`` rows of a block number and eight words."""
    bits = [F.expr(f"bit_or(shiftleft(1L, bit{w}))").alias(f"word{w}") for w in range(WORDS)]
    return (
        listed.select(F.pmod(F.xxhash64("url_key"), F.lit(blocks)).alias("block"), *[_bit(F.col("url_key"), w).alias(f"bit{w}") for w in range(WORDS)])
        .groupBy("block").agg(*bits)
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """Judge ``pages`` (page_id, url): page_id, host, path, rule and verdict (allow or block).

    ``listed`` (url) has the URLs to block where no rule fits.
    """
    keys = listed.where("url is not null").select(canonical(F.col("url")).alias("url_key")).where("url_key <> ''").distinct()
    blocks = int(min(MOST_BLOCKS, max(1, keys.count() // URLS_PER_BLOCK)))
    judged = (
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("page_key"))
        .withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("block", F.pmod(F.xxhash64("page_key"), F.lit(blocks)))
        .join(F.broadcast(bloom_blocks(keys, blocks)), "block", "left")  # at most MOST_BLOCKS rows
    )
    maybe = F.col("fit").isNull() & (F.col("host") != "")
    for w in range(WORDS):
        set_here = F.call_function("shiftright", F.col(f"word{w}"), _bit(F.col("page_key"), w)).bitwiseAND(F.lit(1)) == 1
        maybe = maybe & F.coalesce(set_here, F.lit(False))
    # only possible hits have a key to join; the others pass the outer join unmatched
    looked_up = judged.select("page_id", "host", "path", "fit", F.when(maybe, F.col("page_key")).alias("maybe_key"))
    passed = looked_up.where("maybe_key is null").withColumn("url_key", F.lit(None).cast("string"))
    checked = looked_up.where("maybe_key is not null").join(keys, F.col("maybe_key") == F.col("url_key"), "left")
    verdict = F.coalesce("fit.verdict", F.when(F.col("url_key").isNotNull(), "block").otherwise("allow"))
    return passed.unionByName(checked).select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
