"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import job_folder

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column that a lambda refers to would otherwise be evaluated again for
    every element; a lambda variable is evaluated once.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column, lower: bool = False) -> Column:
    """The words of a text as an array; a null text has none."""
    plain = F.coalesce(text, F.lit(""))
    if lower:
        plain = F.translate(plain, UPPER, LOWER)
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingle_hashes(words: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words; a shorter text is one run, no words give none."""
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(
            F.size(h) >= n,
            F.transform(
                F.slice(h, F.lit(1), F.greatest(F.size(h) - (n - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, n)]),
            ),
        )
        .when(F.size(h) > 0, F.array(F.xxhash64(F.array_join(words, " "))))
        .otherwise(F.array().cast("array<bigint>")),
    )


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    Later steps then share one computation, read only the columns they need,
    and survive the loss of executors.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
