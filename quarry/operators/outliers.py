"""Outlier treatment: dropping, clamping or replacing values beyond fitted
bounds, and the z-score filter.  Bounds are computed once, in one aggregate,
and applied as literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.profile import column_moments, iqr_bounds, std_bounds


def fit_bounds(df: DataFrame, cols: Sequence[str], method: str = "iqr", k: float | None = None) -> dict:
    m = column_moments(df, cols)
    if method == "iqr":
        return {c: iqr_bounds(m[c], 1.5 if k is None else k) for c in cols}
    return {c: std_bounds(m[c], 2.0 if k is None else k) for c in cols}


def drop_outliers(df: DataFrame, bounds: dict) -> DataFrame:
    """Drop rows with a non-null value strictly outside its bounds in any column."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        if lo is None:
            continue
        cond = cond & (F.col(c).isNull() | ((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))))
    return df.where(cond)


def truncate_outliers(df: DataFrame, bounds: dict) -> DataFrame:
    """Clamp values into their bounds; nulls stay null."""
    out = []
    for c in df.columns:
        if c in bounds and bounds[c][0] is not None:
            lo, hi = bounds[c]
            v = F.col(c)
            out.append(F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def replace_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Replace values strictly outside the interquartile bounds by the median."""
    m = column_moments(df, cols)
    out = []
    for c in df.columns:
        if c in cols and m[c]["q1"] is not None:
            lo, hi = iqr_bounds(m[c], k)
            v = F.col(c)
            out.append(F.when((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(m[c]["median"])).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def zscore_filter(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Keep rows whose absolute z-score (population std) is below ``threshold``
    in every column; zero-variance columns are skipped."""
    row = df.agg(
        *[x for c in cols for x in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))]
    ).collect()[0]
    cond = F.lit(True)
    for c in cols:
        mean, sd = row[f"{c}__m"], row[f"{c}__s"]
        if sd is None or sd == 0:
            continue
        cond = cond & (F.abs((F.col(c) - F.lit(mean)) / F.lit(sd)) < F.lit(threshold))
    return df.where(cond)
