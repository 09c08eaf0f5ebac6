"""Scalers fitted on training rows and applied to any rows.

MLlib's ``StandardScaler`` uses the sample deviation and its ``MinMaxScaler``
maps a constant column to 0.5; these scalers use the population deviation and
map constant columns to 0, as expressions over plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard(train: DataFrame, cols: Sequence[str]) -> dict:
    row = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))]).collect()[0]
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def apply_standard(df: DataFrame, fitted: dict) -> DataFrame:
    """(x - mean) / population std; 0 when the std is 0."""
    out = []
    for c in df.columns:
        if c in fitted:
            mean, sd = fitted[c]
            if sd is None or sd == 0:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict:
    row = train.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).collect()[0]
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def apply_minmax(df: DataFrame, fitted: dict) -> DataFrame:
    """(x - min) / (max - min); 0 when max = min; not clipped."""
    out = []
    for c in df.columns:
        if c in fitted:
            lo, hi = fitted[c]
            if lo is None or hi == lo:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def scale_maxabs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Shift every column by the overall minimum when it is negative, then
    divide each column by its largest absolute value (zeros stay 0).  Rows
    with a null in any of the columns are left out."""
    data = df.where(F.lit(True) if not cols else F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    row = data.agg(
        F.least(*[F.min(c) for c in cols]).alias("_m"),
        *[x for c in cols for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))],
    ).collect()[0]
    m = row["_m"]
    shift = -m if (m is not None and m < 0) else 0.0
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
            big = None if lo is None else max(abs(lo + shift), abs(hi + shift))
            v = F.col(c) + F.lit(shift)
            out.append((v / F.lit(big) if big else v * F.lit(0.0)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return data.select(*out)
