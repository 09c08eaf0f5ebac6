"""Date and time parsing into zone-free timestamps and epoch numbers.

Values are parsed with ``try_to_timestamp`` / ``try_to_date`` (invalid text,
such as 31 February, gives null under ANSI mode) and kept as
``timestamp_ntz`` so that results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRASH_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy")


def parse_timestamp(c: Column, fmt: str) -> Column:
    """Text to ``timestamp_ntz`` by pattern; null when it does not parse."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def parse_crash_date(c: Column) -> Column:
    """Crash report time ``MM/dd/yyyy hh:mm:ss AM``."""
    return parse_timestamp(F.trim(c), CRASH_DATE_FORMAT)


def parse_day_first_date(c: Column) -> Column:
    """Day-first date with ``-`` or ``/`` as separator; null when invalid."""
    t = F.trim(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in DAY_FIRST_FORMATS])


def exact_day_first_date(c: Column) -> Column:
    """Day-first date written with two, two and four digits and nothing around them; null for other text."""
    written = c.rlike(r"\A[0-9]{2}([-/])[0-9]{2}\1[0-9]{4}\z")
    return F.when(written, parse_day_first_date(c))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    day = F.unix_date(ts.cast("date")).cast("long")
    return (
        day * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )


def epoch_days(d: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(d)


def date_parts(ts: Column, prefix: str) -> list[Column]:
    """``<prefix>_year``, ``_quarter``, ``_month`` and ``_day`` of a timestamp."""
    return [
        F.year(ts).alias(f"{prefix}_year"),
        F.quarter(ts).alias(f"{prefix}_quarter"),
        F.month(ts).alias(f"{prefix}_month"),
        F.dayofmonth(ts).alias(f"{prefix}_day"),
    ]


def traffic_slot(date_text: Column, time_text: Column) -> Column:
    """Traffic reading time from ``dd/MM/yyyy`` and ``h:mm:ss AM`` texts."""
    return parse_timestamp(
        F.concat_ws(" ", F.trim(date_text), F.trim(time_text)), "dd/MM/yyyy h:mm:ss a"
    )
