"""Cyclic encodings: sine and cosine of an angle, clock numbers, time blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def sin_cos(angle: Column, name: str, digits: int | None = None) -> list[Column]:
    """``<name>_sin`` and ``<name>_cos`` of an angle, optionally rounded."""
    s, c = F.sin(angle), F.cos(angle)
    if digits is not None:
        s, c = F.round(s, digits), F.round(c, digits)
    return [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]


def period_angle(x: Column, period: int, one_based: bool = True) -> Column:
    """Angle 2 pi ((x - base) mod period) / period for a fixed period."""
    base = 1 if one_based else 0
    return F.lit(TWO_PI) * F.pmod(x.cast("long") - F.lit(base), F.lit(period)) / F.lit(period)


def clock_minutes(v: Column) -> Column:
    """Minutes in the day of an HHMM clock number; null when not a valid time."""
    i = v.try_cast("long")
    hour = F.floor(i / 100)
    minute = F.pmod(i, F.lit(100))
    ok = (i >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(ok, hour * 60 + minute)


def clock_terms(v: Column, name: str, digits: int = 6) -> list[Column]:
    """Sine and cosine of the clock angle; an invalid or null clock gives (0, 1)."""
    m = clock_minutes(v)
    angle = F.lit(TWO_PI) * m / F.lit(1440.0)
    s = F.coalesce(F.round(F.sin(angle), digits), F.lit(0.0))
    c = F.coalesce(F.round(F.cos(angle), digits), F.lit(1.0))
    return [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]


BLOCK_PATTERN = r"^[0-9]{4}-[0-9]{4}$"
