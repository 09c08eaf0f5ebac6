"""Hierarchy labels: calendar groups, right-closed bins, lookups, keyword rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names by ISO weekday number (1 = Monday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def quarter_of_month(month: Column) -> Column:
    """Q1..Q4 of a month number 1..12."""
    return F.when((month >= 1) & (month <= 12), F.concat(F.lit("Q"), F.ceil(month / 3).cast("string")))


def semester_of_month(month: Column) -> Column:
    """S1 for months 1..6, S2 for 7..12."""
    return F.when((month >= 1) & (month <= 6), "S1").when((month >= 7) & (month <= 12), "S2")


def week_of_month(day: Column) -> Column:
    """W1 (up to day 7), W2 (14), W3 (21), else W4."""
    return (
        F.when(day <= 7, "W1").when(day <= 14, "W2").when(day <= 21, "W3").when(day.isNotNull(), "W4")
    )


def month_part(day: Column) -> Column:
    """early (up to day 10), mid (20), else late."""
    return F.when(day <= 10, "early").when(day <= 20, "mid").when(day.isNotNull(), "late")


def is_weekend(weekday: Column) -> Column:
    """True for ISO weekdays 6 and 7."""
    return F.when(weekday.isNotNull(), weekday.isin(6, 7))


def day_name(weekday: Column) -> Column:
    """Monday..Sunday for ISO weekday 1..7, Unknown otherwise, null for null."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(weekday.isNull(), None).when(
        (weekday >= 1) & (weekday <= 7), F.element_at(names, weekday.cast("int"))
    ).otherwise(F.lit("Unknown"))


def day_period(hour: Column) -> Column:
    """night [0,6), morning [6,12), afternoon [12,18), evening [18,24)."""
    return (
        F.when((hour >= 0) & (hour < 6), "night")
        .when((hour >= 6) & (hour < 12), "morning")
        .when((hour >= 12) & (hour < 18), "afternoon")
        .when((hour >= 18) & (hour < 24), "evening")
    )


def rush_class(hour: Column) -> Column:
    """rush in [7,9) and [17,19), work in [9,17), else off_peak."""
    return (
        F.when(hour.isNull(), None)
        .when(((hour >= 7) & (hour < 9)) | ((hour >= 17) & (hour < 19)), "rush")
        .when((hour >= 9) & (hour < 17), "work")
        .otherwise("off_peak")
    )


def right_closed_bin(x: Column, edges: Sequence[float]) -> Column:
    """Index of the first edge that ``x`` does not exceed; beyond the last edge
    the last bin (``len(edges)``).  Null and NaN give null."""
    x = F.when(~F.isnan(x.cast("double")), x)
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(x <= edge, i) if expr is None else expr.when(x <= edge, i)
    return expr.when(x.isNotNull(), len(edges)).cast("int")


def lookup(c: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map values through a literal dictionary; unmapped or null gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(hit, F.lit(default)) if default is not None else hit


def first_keyword_rule(
    text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str
) -> Column:
    """Label of the first rule with any keyword contained in upper-cased text."""
    t = F.upper(F.coalesce(text, F.lit("")))
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = t.contains(w.upper())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)
