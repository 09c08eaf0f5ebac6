"""Keyed time-series operators over long frames ``(key, t, values...)``.

Windows are ``partitionBy(key).orderBy(t)``.  A cleaned series holds at most
one reading per time slot, so each key's window is bounded by the span of
time, not by the size of the table; the table grows by adding keys, and keys
spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.profile import QUARTILES, equal_width_bin


def dedupe_slots(df: DataFrame, key: str, t: str, order: Sequence[str]) -> DataFrame:
    """One reading per (key, t): the one with the largest ``order`` values,
    compared left to right.  A partial ``max(struct)`` aggregate, so repeated
    readings of a hot slot are combined before the shuffle."""
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_q_best")
    return df.groupBy(key, t).agg(best).select(key, t, *[F.col(f"_q_best.{c}").alias(c) for c in order])


def positions(df: DataFrame, key: str, t: str, name: str = "i") -> DataFrame:
    """0-based record number within each series."""
    return df.withColumn(name, (F.row_number().over(Window.partitionBy(key).orderBy(t)) - 1).cast("long"))


def extent(df: DataFrame, key: str, t: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("records"), F.min(t).alias("first_t"), F.max(t).alias("last_t"))


def calendar_means(df: DataFrame, key: str, t: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Mean and count of ``value`` per calendar bucket (labelled by its start)."""
    buckets = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.date_trunc(lv, F.col(t)).cast("timestamp_ntz").alias("bucket")) for lv in levels]))
    return (
        df.select(key, F.col(value).alias("_v"), buckets.alias("b"))
        .groupBy(key, "b.level", "b.bucket")
        .agg(F.avg("_v").alias("mean_total"), F.count(F.lit(1)).alias("readings"))
    )


def bucket_rows(df: DataFrame, key: str, t: str, sums: dict[str, str], sizes: Sequence[int]) -> DataFrame:
    """Buckets of ``size`` consecutive records (record number div size), the
    partial last bucket kept: first time and sums per bucket."""
    numbered = positions(df, key, t)
    exploded = numbered.withColumn("size", F.explode(F.array(*[F.lit(int(s)) for s in sizes])))
    return exploded.groupBy(key, "size", F.floor(F.col("i") / F.col("size")).cast("long").alias("bucket")).agg(
        F.min(t).alias("first_t"), *[F.sum(src).cast("long").alias(dst) for src, dst in sums.items()]
    )


def lags(df: DataFrame, key: str, t: str, value: str, ks: Sequence[int], prefix: str = "lag_") -> DataFrame:
    w = Window.partitionBy(key).orderBy(t)
    return df.select(key, t, value, *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in ks])


def trailing_means(df: DataFrame, key: str, t: str, value: str, sizes: Sequence[int]) -> DataFrame:
    """Mean of each record and the size - 1 before it; null until full."""
    w = Window.partitionBy(key).orderBy(t)
    n = F.row_number().over(w)
    return df.select(
        key, t,
        *[F.when(n >= s, F.avg(value).over(w.rowsBetween(1 - s, 0))).cast("double").alias(f"smooth_{s}") for s in sizes],
    )


def differences(df: DataFrame, key: str, t: str, value: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(t)
    d1 = F.col(value) - F.lag(value, 1).over(w)
    d2 = F.col(value) - 2 * F.lag(value, 1).over(w) + F.lag(value, 2).over(w)
    return df.select(key, t, d1.alias("diff_1"), d2.alias("diff_2"))


def standardise(df: DataFrame, key: str, t: str, value: str) -> DataFrame:
    """(x - series mean) / series population std; 0 when the std is 0."""
    w = Window.partitionBy(key)
    sd = F.stddev_pop(value).over(w)
    z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(value) - F.avg(value).over(w)) / sd)
    return df.select(key, t, z.cast("double").alias("z"))


def autocorrelation(df: DataFrame, key: str, t: str, value: str, max_lag: int) -> DataFrame:
    """Mean-centred autocorrelation at lags 1..max_lag by record position.

    Each record meets its max_lag predecessors through lag windows; the
    products are exploded right before a partial aggregate per (key, lag).
    """
    w = Window.partitionBy(key).orderBy(t)
    whole = Window.partitionBy(key)
    centred = df.select(
        key, t, (F.col(value) - F.avg(value).over(whole)).alias("_c"), F.count(F.lit(1)).over(whole).alias("_n")
    )
    lagged = centred.select(
        key, "_c", "_n",
        F.array(*[F.lag("_c", k).over(w) for k in range(1, max_lag + 1)]).alias("_lags"),
    )
    denom = centred.groupBy(key).agg(F.sum(F.col("_c") * F.col("_c")).alias("_den"), F.first("_n").alias("_n"))
    prods = lagged.select(key, F.posexplode("_lags").alias("_k", "_l"), "_c").where(F.col("_l").isNotNull())
    num = prods.groupBy(key, (F.col("_k") + 1).alias("lag")).agg(F.sum(F.col("_c") * F.col("_l")).alias("_num"))
    grid = denom.select(key, "_den", "_n", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    out = grid.join(num, [key, "lag"], "left")
    acf = F.when((F.col("_den") > 0) & (F.col("lag") < F.col("_n")), F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_den"))
    return out.select(key, F.col("lag").cast("int"), acf.cast("double").alias("acf"))


def segment_profile(df: DataFrame, key: str, t: str, value: str, segments: int = 10) -> DataFrame:
    """Mean and population std in ``segments`` equal runs of each series
    (segment s holds records floor(s n / B) .. floor((s + 1) n / B) - 1)."""
    w = Window.partitionBy(key)
    numbered = positions(df, key, t).withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_all", F.avg(value).over(w)
    )
    seg = F.floor((F.lit(segments) * (F.col("i") + 1) - 1) / F.col("_n")).cast("int")
    return numbered.groupBy(key, seg.alias("segment")).agg(
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"), F.first("_all").alias("overall_mean")
    )


def decompose(df: DataFrame, key: str, order: str, value: str, period: int = 24) -> DataFrame:
    """Additive decomposition: centred moving-average trend (half weights at the
    ends for an even period; null within half a period of either end),
    zero-centred phase means of the detrended values, and the residual."""
    w = Window.partitionBy(key).orderBy(order)
    h = period // 2
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    i = F.row_number().over(w) - 1
    if period % 2 == 0:
        inner = F.sum(value).over(w.rowsBetween(-(h - 1), h - 1))
        ends = F.lag(value, h).over(w) + F.lead(value, h).over(w)
        ma = (inner + 0.5 * ends) / F.lit(float(period))
    else:
        ma = F.avg(value).over(w.rowsBetween(-h, h))
    staged = df.select(key, order, F.col(value).cast("double").alias("value"), i.alias("_i"), n.alias("_n"), ma.alias("_ma"))
    trend = F.when((F.col("_i") >= h) & (F.col("_i") < F.col("_n") - h), F.col("_ma"))
    staged = staged.withColumn("trend", trend.cast("double")).withColumn("_phase", F.pmod(F.col("_i"), F.lit(period)))
    phase_means = staged.groupBy(key, "_phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    centred = phase_means.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(key)))
    out = staged.join(centred.select(key, "_phase", "seasonal"), [key, "_phase"], "left")
    return out.select(key, order, "value", "trend", "seasonal", (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))


def profile_by_size(df: DataFrame, key: str, size: str, value: str, bins: int = 20) -> DataFrame:
    """Summary statistics and equal-width bin counts (an array of ``bins``) of
    ``value`` per (key, size).  Ranges come from a first aggregate joined back
    (one row per group)."""
    ranges = df.groupBy(key, size).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    staged = df.join(ranges, [key, size])
    staged = staged.withColumn("_b", equal_width_bin(F.col(value), F.col("_lo"), F.col("_hi"), bins))
    counts = F.array(*[F.count_if(F.col("_b") == j).cast("long") for j in range(bins)])
    v = F.col(value).cast("double")
    return staged.groupBy(key, size).agg(
        F.count(v).alias("cnt"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.percentile(v, F.lit(QUARTILES)).alias("_q"), F.max(v).alias("max"), counts.alias("bins"),
    ).select(key, size, "cnt", "mean", "std", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max", "bins")


def split_in_order(df: DataFrame, key: str, order: str, train_fraction: float, split: str = "split") -> DataFrame:
    """First floor(fraction * n) records of each series train, the rest test."""
    w = Window.partitionBy(key)
    i = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    n = F.count(F.lit(1)).over(w)
    share = Fraction(str(train_fraction))
    return df.withColumn("_q_i", i).withColumn("_q_n", n).withColumn(
        split, F.when(F.col("_q_i") < F.expr(f"_q_n * {share.numerator} div {share.denominator}"), "train").otherwise("test")
    ).drop("_q_n")


def sliding_windows(df: DataFrame, key: str, order: str, value: str, size: int, split: str = "split") -> DataFrame:
    """Windows of ``size`` consecutive values with the next value as target,
    built inside each (key, split) run."""
    w = Window.partitionBy(key, split).orderBy(order)
    win = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(0, size - 1))
    target = F.lead(F.col(value).cast("double"), size).over(w)
    return df.select(key, split, F.col(order).alias("start_t"), win.alias("window"), target.alias("target")).where(
        F.col("target").isNotNull()
    )


def regression_scores(pred: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MSE, RMSE, MAE, R2 (about the group mean) and MAPE (with an epsilon floor)."""
    err = F.col(actual) - F.col(predicted)
    eps = 2.220446049250313e-16
    agg = pred.groupBy(*by).agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.sum(F.col(actual) * F.col(actual)) - F.sum(F.col(actual)) ** 2 / F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err) / F.greatest(F.abs(F.col(actual)), F.lit(eps))).alias("mape"),
        F.var_pop(actual).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
    )
    sst = F.col("_var") * F.col("_n")
    r2 = F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst)
    return agg.select(*by, "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), "mape")
