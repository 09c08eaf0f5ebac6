"""Parsing of free-text tokens: booleans in several languages, numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their unaccented forms, position by position.
ACCENTED = "àáâãäåèéêëìíîïòóôõöùúûüçñýÿÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"

# Words read as true: English and Portuguese spellings.
TRUE_WORDS = ["true", "verdadeiro", "sim", "yes", "y"]
# Words read as false, in the same languages.
FALSE_WORDS = ["false", "falso", "nao", "no", "n"]


def normalise_text(c: Column) -> Column:
    """Trim, strip accents and lower-case a text column."""
    return F.lower(F.translate(F.trim(c), ACCENTED, UNACCENTED))


#: Decimal notation; a cast alone would also take type suffixes such as in ``1d``.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_or_null(c: Column) -> Column:
    """Text in decimal notation as a double, else null."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def finite_number(c: Column) -> Column:
    """Text parsed as a finite double; null for anything else (NaN, inf, words)."""
    v = number_or_null(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def binary_flag(c: Column) -> Column:
    """Read a boolean-like token as 1 or 0.

    Trimmed, accent-free, lower-cased text in ``TRUE_WORDS`` gives 1; a number
    truncated toward zero gives 1 when non-zero; anything else (null too) 0.
    """
    t = normalise_text(c.cast("string"))
    num = finite_number(t)
    return (
        F.when(t.isin(TRUE_WORDS), F.lit(1))
        .when(num.isNotNull() & (F.abs(num) >= 1), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def truth_value(c: Column) -> Column:
    """Read a boolean-like token as 1 or 0, and as null if it is neither.

    Unlike ``binary_flag``, text that is no truth word and no whole number stays unknown.
    """
    t = normalise_text(c.cast("string"))
    whole = t.rlike(r"\A[+-]?[0-9]+\z")
    return (
        F.when(t.isin(TRUE_WORDS) | (whole & t.rlike("[1-9]")), F.lit(1))
        .when(t.isin(FALSE_WORDS) | whole, F.lit(0))
        .cast("int")
    )


def coerce_number(c: Column) -> Column:
    """Text (after trimming) that is a number becomes a double, else null."""
    return number_or_null(F.trim(c.cast("string")))
