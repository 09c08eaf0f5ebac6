"""Profiling aggregates: counts, types, missing cells, distributions, class rates.

Every statistic over many columns comes from one aggregate over the table
(plus, where a statistic depends on another, one more pass with the first
pass's numbers as literals).  Only those per-column numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.functions.tokens import NUMBER
from quarry.operators.ordering import running_totals
from quarry.operators.reshape import melt

DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy", "MM/dd/yyyy hh:mm:ss a")
QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer and floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _value(df: DataFrame, c: str) -> Column:
    """Column value with NaN read as null, as a double when numeric."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, NumericType):
        v = F.col(c).cast("double")
        return F.nanvl(v, F.lit(None).cast("double"))
    return F.col(c)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dimensionality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Record and variable counts of each table."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("table_name"),
                "records",
                F.lit(len(df.columns)).cast("long").alias("variables"),
            )
            for name, df in tables.items()
        ]
    )


def variable_types(df: DataFrame, table_name: str) -> DataFrame:
    """Semantic type per column: binary, numeric, date or symbolic.

    Exactly two distinct non-null values make a column binary; otherwise a
    column whose values all parse as numbers is numeric, one whose values all
    parse as dates is a date, and the rest are symbolic.

    Two aggregates over the wide rows decide: the first has the smallest and
    largest value of each column and the values that don't parse, the second
    counts values other than those two, which is zero exactly when a column
    has at most two distinct values.
    """
    present = {c: _value(df, c) for c in df.columns}
    facts = []
    for i, c in enumerate(df.columns):
        v = present[c]
        facts += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if isinstance(df.schema[c].dataType, StringType):
            t = F.trim(v)
            # failed parses are costly: only text in the shape of a date is tried
            date = F.when(t.rlike(r"^[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}"), F.coalesce(*[F.try_to_timestamp(t, F.lit(fm)) for fm in DATE_FORMATS]))
            facts += [F.count_if(v.isNotNull() & ~t.rlike(NUMBER)).alias(f"nonnum{i}"), F.count_if(v.isNotNull() & date.isNull()).alias(f"nondate{i}")]
    row = df.agg(*facts).first().asDict()
    others = df.agg(*[F.count_if((v != F.lit(row[f"lo{i}"])) & (v != F.lit(row[f"hi{i}"]))).alias(f"n{i}") for i, v in enumerate(present.values())]).first()

    def kind(i: int) -> str:
        if row[f"lo{i}"] is None:
            return "numeric"
        if row[f"lo{i}"] != row[f"hi{i}"] and not others[f"n{i}"]:
            return "binary"
        if not row.get(f"nonnum{i}"):
            return "numeric"
        return "symbolic" if row[f"nondate{i}"] else "date"

    kinds = [(table_name, c, kind(i)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(kinds, "table_name string, column_name string, semantic_type string")


def missing_values(df: DataFrame, table_name: str, token: str = "UNKNOWN") -> DataFrame:
    """Missing cells per column (null, NaN, or the marker token after trimming,
    any case); columns without any are left out.  One aggregate counts all
    columns."""
    flags = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        cond = F.col(c).isNull()
        if isinstance(dtype, NumericType):
            cond = cond | F.isnan(F.col(c).cast("double"))
        elif isinstance(dtype, StringType):
            cond = cond | (F.upper(F.trim(F.col(c))) == F.lit(token.upper()))
        flags.append(F.count_if(cond))
    counts = df.agg(*[n.alias(f"n{i}") for i, n in enumerate(flags)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("missing")) for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows)).where(F.col("missing") > 0)


def numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows of numeric columns as doubles, NaN read as null."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("value")) for c in cols])
    ).alias("p")
    return df.select(pairs).select("p.column_name", "p.value")


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max
    per numeric column, over non-null, non-NaN values; a column without any
    has a count of 0 and nulls."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    stats = [
        (c, m["n"], m["mean"], m["std"], m["min"], m["q1"], m["median"], m["q3"], m["max"])
        for c, m in column_moments(df, cols).items()
    ]
    schema = "column_name string, cnt bigint, mean double, std double, min double, q1 double, median double, q3 double, max double"
    return df.sparkSession.createDataFrame(stats, schema)


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """count, mean, sample and population std, min, max and exact quartiles of
    each column; a few numbers per column reach the driver.

    The columns are melted into (column, value) rows and aggregated per
    column, so the aggregate stays the same size however wide the table is.
    """
    rows = numeric_long(df, cols).groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.stddev_pop("value").alias("pstd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).collect()
    empty = {"n": 0, "mean": None, "std": None, "pstd": None, "min": None, "max": None}
    found = {r["column_name"]: r.asDict() for r in rows}
    out = {c: {k: found.get(c, empty)[k] for k in empty} for c in cols}
    quantiles = exact_quantiles(df, {c: m["n"] for c, m in out.items()}, QUARTILES)
    for c, m in out.items():
        m["q1"], m["median"], m["q3"] = quantiles[c]
    return out


def exact_quantiles(df: DataFrame, counts: Mapping[str, int], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column with linear interpolation between neighbours.

    ``counts`` has the number of values of each column.  Equal values are
    counted first; running totals over the sorted distinct values of all
    columns then show which value holds each wanted place, so no task gathers
    a column.  At most two values per quantile reach the driver.
    """
    first, start = {}, 0
    for c in sorted(counts):
        first[c], start = start, start + counts[c]
    places = {(c, p): p * (n - 1) for c, n in counts.items() if n for p in shares}
    wanted = {(c, first[c] + k) for (c, _), at in places.items() for k in (math.floor(at), math.ceil(at))}
    if not wanted:
        return {c: [None] * len(shares) for c in counts}
    values = numeric_long(df, list(counts)).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = running_totals(values, ["column_name", "value"], ["n"])
    places_df = df.sparkSession.createDataFrame(sorted(wanted), "of string, place bigint")
    held = (F.col("column_name") == F.col("of")) & (F.col("place") < F.col("cum_n")) & (F.col("place") >= F.col("cum_n") - F.col("n"))
    at_place = {(r["of"], r["place"]): r["value"] for r in totals.join(F.broadcast(places_df), held).select("of", "place", "value").collect()}

    def quantile(c: str, p: float) -> float | None:
        if (c, p) not in places:
            return None
        low, part = math.floor(places[c, p]), places[c, p] % 1
        below, above = (at_place[c, first[c] + k] for k in (low, math.ceil(places[c, p])))
        return below if below == above else (1 - part) * below + part * above

    return {c: [quantile(c, p) for p in shares] for c in counts}


def iqr_bounds(m: dict, k: float = 1.5) -> tuple[float | None, float | None]:
    if m["q1"] is None:
        return None, None
    iqr = m["q3"] - m["q1"]
    return m["q1"] - k * iqr, m["q3"] + k * iqr


def std_bounds(m: dict, k: float = 2.0, ddof: int = 1) -> tuple[float | None, float | None]:
    s = m["std"] if ddof == 1 else m["pstd"]
    if m["mean"] is None or s is None:
        return None, None
    return m["mean"] - k * s, m["mean"] + k * s


def boxplot_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within k IQR of the box, and
    the count of values beyond the whiskers."""
    m = column_moments(df, cols)
    exprs = []
    structs = []
    for c in cols:
        v = _value(df, c)
        lo, hi = iqr_bounds(m[c], k)
        if lo is None:
            lw, uw, fl = F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(0).cast("long")
        else:
            lw = F.min(F.when(v >= F.lit(lo), v))
            uw = F.max(F.when(v <= F.lit(hi), v))
            fl = F.count_if((v < F.lit(lo)) | (v > F.lit(hi)))
        exprs += [lw.alias(f"{c}__lw"), uw.alias(f"{c}__uw"), fl.alias(f"{c}__fl")]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(m[c]["q1"]).cast("double").alias("q1"),
                F.lit(m[c]["median"]).cast("double").alias("median"),
                F.lit(m[c]["q3"]).cast("double").alias("q3"),
                F.col(f"{c}__lw").cast("double").alias("lower_whisker"),
                F.col(f"{c}__uw").cast("double").alias("upper_whisker"),
                F.col(f"{c}__fl").cast("long").alias("fliers"),
            )
        )
    return df.agg(*exprs).select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def outlier_counts(
    df: DataFrame, cols: Sequence[str], nrstdev: float = 2.0, iqrfactor: float = 1.5
) -> DataFrame:
    """Bounds and counts of values strictly outside them, by the deviation rule
    (mean +- nrstdev sample std) and the interquartile rule."""
    m = column_moments(df, cols)
    exprs, structs = [], []
    for c in cols:
        v = _value(df, c)
        for method, (lo, hi) in (
            ("std", std_bounds(m[c], nrstdev)),
            ("iqr", iqr_bounds(m[c], iqrfactor)),
        ):
            key = f"{c}__{method}"
            if lo is None:
                exprs.append(F.lit(0).cast("long").alias(key))
            else:
                exprs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(key))
            structs.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(method).alias("method"),
                    F.lit(lo).cast("double").alias("lower"),
                    F.lit(hi).cast("double").alias("upper"),
                    F.col(key).cast("long").alias("outliers"),
                )
            )
    return df.agg(*exprs).select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def equal_width_bin(v: Column, lo: float | Column, hi: float | Column, bins: int) -> Column:
    """Bin 0..bins-1 of equal width over [lo, hi], last bin closed; a constant
    column puts everything in bin 0.  Edges are lo + i * width, and the bin is
    checked against them so values on an edge land in the bin it opens."""
    lo, hi = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    width = (hi - lo) / bins
    place = F.when(width > 0, (v - lo) / width).otherwise(0)
    raw = F.least(F.greatest(F.floor(place), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower_edge = lo + raw * width
    upper_edge = F.when(width > 0, lo + (raw + 1) * width).otherwise(float("inf"))
    adjusted = (
        F.when(v < lower_edge, raw - 1)
        .when((v >= upper_edge) & (raw < bins - 1), raw + 1)
        .otherwise(raw)
    )
    return F.when(v.isNotNull(), F.least(F.greatest(adjusted, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram per column: one row per non-empty bin with its edges."""
    exprs = []
    for c in cols:
        v = _value(df, c)
        exprs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*exprs).collect()[0].asDict()
    pairs, edges = [], []
    for c in cols:
        lo, hi = row[f"{c}__min"], row[f"{c}__max"]
        if lo is None:
            continue
        b = equal_width_bin(_value(df, c), float(lo), float(hi), bins)
        pairs.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
        width = (hi - lo) / bins
        for i in range(bins if hi > lo else 1):
            e_lo = lo + i * width
            e_hi = hi if (i == bins - 1 or hi == lo) else lo + (i + 1) * width
            edges.append((c, i, float(e_lo), float(e_hi)))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, lo double, hi double, cnt bigint"
        )
    counts = (
        df.select(F.explode(F.array(*pairs)).alias("p"))
        .where(F.col("p.bin").isNotNull())
        .groupBy("p.column_name", "p.bin")
        .count()
    )
    edge_expr = F.create_map(
        *[x for c, i, lo_, hi_ in edges for x in (F.lit(f"{c}#{i}"), F.array(F.lit(lo_), F.lit(hi_)))]
    )
    key = F.concat_ws("#", F.col("column_name"), F.col("bin").cast("string"))
    return counts.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        F.element_at(edge_expr, key)[0].alias("lo"),
        F.element_at(edge_expr, key)[1].alias("hi"),
        F.col("count").cast("long").alias("cnt"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each column, compared exactly."""
    return (
        melt(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def class_balance(labelled: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Class counts per dataset with minority, majority and their ratio.

    ``labelled`` maps a dataset name to (frame, class expression); null
    classes are left out.  Ties go to the smaller class value as text.
    """
    parts = []
    for name, (df, cls) in labelled.items():
        parts.append(
            df.select(cls.cast("string").alias("class_value"))
            .where(F.col("class_value").isNotNull())
            .groupBy("class_value")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("dataset", F.lit(name))
        )
    counts = union_all(parts)
    w = Window.partitionBy("dataset")
    by_min = F.row_number().over(w.orderBy(F.col("cnt").asc(), F.col("class_value").asc()))
    by_max = F.row_number().over(w.orderBy(F.col("cnt").desc(), F.col("class_value").asc()))
    return counts.select(
        "dataset",
        "class_value",
        "cnt",
        (by_min == 1).alias("is_minority"),
        (by_max == 1).alias("is_majority"),
        (F.min("cnt").over(w) / F.max("cnt").over(w)).cast("double").alias("ratio"),
    )


def class_rates(df: DataFrame, target: str, positive: str, variables: Sequence[str]) -> DataFrame:
    """Share of the positive class within each category of each variable,
    ranked by share (descending), then category, nulls last."""
    data = df.where(F.col(target).isNotNull()).withColumn(
        "_q_pos", (F.col(target) == F.lit(positive)).cast("long")
    )
    counts = (
        melt(data, variables, keep=["_q_pos"], name_col="variable", value_col="category")
        .groupBy("variable", "category")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_q_pos").alias("_q_p"))
    )
    share = (F.col("_q_p") / F.col("rows")).cast("double")
    ranked = counts.withColumn("positive_share", share)
    w = Window.partitionBy("variable").orderBy(F.col("positive_share").desc(), F.col("category").asc_nulls_last())
    return ranked.select(
        "variable",
        "category",
        "rows",
        "positive_share",
        (F.lit(1.0) - F.col("positive_share")).alias("negative_share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def candidate_targets(df: DataFrame, table_name: str, low: int = 2, high: int = 20) -> DataFrame:
    """Columns with between ``low`` and ``high`` distinct non-null values.

    Each distinct value of each column is one row before it is counted, so a
    column of any cardinality is counted exactly and in parallel.  When no
    column qualifies, the last column is reported with its exact count.
    """
    cols = df.columns
    values = melt(df, cols).where(F.col("value").isNotNull()).distinct()
    exact = {r["column_name"]: r["count"] for r in values.groupBy("column_name").count().collect()}
    hits = [c for c in cols if low <= exact.get(c, 0) <= high]
    spark = df.sparkSession
    schema = "table_name string, column_name string, distinct_values bigint, is_first boolean"
    if hits:
        rows = [(table_name, c, exact[c], i == 0) for i, c in enumerate(hits)]
        return spark.createDataFrame(rows, schema)
    last = cols[-1]
    return df.agg(F.count_distinct(F.col(last)).alias("distinct_values")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(last).alias("column_name"),
        F.col("distinct_values").cast("long"),
        F.lit(True).alias("is_first"),
    )


def fit_distributions(df: DataFrame, cols: Sequence[str], grid: int = 24, rounds: int = 4) -> DataFrame:
    """Maximum-likelihood normal, exponential and three-parameter log-normal fits.

    Normal and exponential are closed forms of one aggregate.  For the
    log-normal, the likelihood is profiled over the location: for a given
    ``loc`` the best shape and scale are the population std and exp(mean) of
    ln(x - loc).  Each round scores a grid of locations below the minimum in
    one aggregate (sums of ln(x - loc) and its square), then narrows the grid
    around the best one.
    """
    rows = []
    base = df.agg(
        *[
            x
            for c in cols
            for x in (
                F.count(_value(df, c)).alias(f"{c}__n"),
                F.avg(_value(df, c)).alias(f"{c}__mean"),
                F.stddev_pop(_value(df, c)).alias(f"{c}__pstd"),
                F.min(_value(df, c)).alias(f"{c}__min"),
                F.max(_value(df, c)).alias(f"{c}__max"),
            )
        ]
    ).collect()[0].asDict()
    half_log_2pi = 0.5 * math.log(2 * math.pi)
    for c in cols:
        n, mean, sd, lo, hi = (base[f"{c}__{k}"] for k in ("n", "mean", "pstd", "min", "max"))
        if not n:
            continue
        ll_norm = -n * (math.log(sd) + half_log_2pi + 0.5) if sd and sd > 0 else None
        rows.append((c, "normal", None, mean, sd, ll_norm))
        es = mean - lo
        ll_exp = -n * math.log(es) - n if es > 0 else None
        rows.append((c, "exponential", None, lo, es, ll_exp))
        span = max(hi - lo, abs(lo), 1.0)
        # Candidate offsets below the minimum, spread log-uniformly.
        offsets = [span * 10 ** (-6 + 9 * i / (grid - 1)) for i in range(grid)]
        best = None
        for _ in range(rounds):
            v = _value(df, c)
            exprs = []
            for j, d in enumerate(offsets):
                z = F.log(v - F.lit(lo - d))
                exprs += [F.sum(z).alias(f"s{j}"), F.sum(z * z).alias(f"q{j}")]
            sums = df.agg(*exprs).collect()[0].asDict()
            scored = []
            for j, d in enumerate(offsets):
                s1, s2 = sums[f"s{j}"], sums[f"q{j}"]
                mu = s1 / n
                var = max(s2 / n - mu * mu, 0.0)
                if var <= 0:
                    continue
                sigma = math.sqrt(var)
                ll = -s1 - n * math.log(sigma) - n * half_log_2pi - 0.5 * n
                scored.append((ll, d, sigma, mu))
            if not scored:
                break
            top = max(scored)
            if best is None or top[0] > best[0]:
                best = top
            d = best[1]
            offsets = [d * 10 ** (-0.5 + i / (grid - 1)) for i in range(grid)]
        if best is not None:
            ll, d, sigma, mu = best
            rows.append((c, "lognormal", sigma, lo - d, math.exp(mu), ll))
    schema = "column_name string, law string, shape double, loc double, scale double, log_likelihood double"
    return df.sparkSession.createDataFrame(rows, schema)


def sparsity_grid(df: DataFrame, variables: Sequence[str], class_col: str, bins: int = 10) -> DataFrame:
    """Occupied cells of a bins x bins grid for every pair of variables, per class.

    Bins are equal-width over each variable's range across all rows.  Each row
    is exploded into its variable pairs right before a partial aggregate, so
    only per-cell counts cross the shuffle.
    """
    variables = sorted(variables)
    stats = df.agg(
        *[x for c in variables for x in (F.min(_value(df, c)).alias(f"{c}__min"), F.max(_value(df, c)).alias(f"{c}__max"))]
    ).collect()[0].asDict()
    binned = {}
    for c in variables:
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        binned[c] = equal_width_bin(_value(df, c), float(lo), float(hi), bins) if lo is not None else F.lit(None).cast("int")
    pairs = [
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), binned[a].alias("bx"), binned[b].alias("by"))
        for i, a in enumerate(variables)
        for b in variables[i + 1 :]
    ]
    cells = (
        df.where(F.col(class_col).isNotNull())
        .select(F.col(class_col).cast("string").alias("class_value"), F.explode(F.array(*pairs)).alias("p"))
        .where(F.col("p.bx").isNotNull() & F.col("p.by").isNotNull())
        .groupBy("p.var_a", "p.var_b", "class_value", "p.bx", "p.by")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy("var_a", "var_b", "class_value")
    return cells.select(
        "var_a",
        "var_b",
        "class_value",
        F.col("bx").cast("int"),
        F.col("by").cast("int"),
        "cnt",
        (F.count(F.lit(1)).over(w) / F.lit(float(bins * bins))).alias("coverage"),
    )


def value_counts_with_nulls(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Row count per (column, value), null values counted as their own value."""
    return (
        melt(df, cols, name_col=name_col)
        .groupBy(name_col, "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
