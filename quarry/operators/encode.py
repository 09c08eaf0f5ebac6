"""Encoders: fixed ranks, dictionary codes, one-hot flags, target shares,
cyclic terms, clock numbers, time blocks and dates.

Fitted dictionaries use MLlib's ``StringIndexer`` in alphabetical order, so
they persist with ``Pipeline`` save/load; codes are remapped so that unseen
and null values give -1.  Fixed mappings are literal maps applied with
``try_element_at`` inside code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.cyclic import BLOCK_PATTERN, TWO_PI, clock_terms
from quarry.operators.ordering import global_rank


def ordinal(c: Column, mapping: Mapping[str, int], normalise: bool = True) -> Column:
    """Fixed value-to-rank mapping; unmapped or null gives null.  With
    ``normalise`` the text is trimmed and upper-cased first."""
    key = F.upper(F.trim(c)) if normalise else c
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))]
    return F.try_element_at(F.create_map(*pairs), key).cast("int")


def fit_label_codes(train: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Fit one alphabetical dictionary per column on the training rows."""
    stages = []
    for c in cols:
        idx = StringIndexer(
            inputCol=f"_q_txt_{c}", outputCol=f"_q_idx_{c}", stringOrderType="alphabetAsc", handleInvalid="keep"
        ).fit(train.select(F.col(c).cast("string").alias(f"_q_txt_{c}")))
        stages.append(idx)
    return PipelineModel(stages)


def fit_shared_codes(train: DataFrame, cols: Sequence[str], shared_name: str) -> StringIndexerModel:
    """One alphabetical dictionary over the values of several columns together."""
    values = train.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias(shared_name))
    return StringIndexer(
        inputCol=shared_name, outputCol=f"_q_idx_{shared_name}", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(values)


def apply_codes(df: DataFrame, labels: Sequence[str], col: str, out: str) -> DataFrame:
    """Code of ``col``'s text in ``labels``; -1 when null or unseen."""
    model = StringIndexerModel.from_labels(
        list(labels), inputCol=f"_q_txt_{out}", outputCol=f"_q_idx_{out}", handleInvalid="keep"
    )
    staged = df.withColumn(f"_q_txt_{out}", F.col(col).cast("string"))
    coded = model.transform(staged)
    n = len(labels)
    return coded.withColumn(
        out, F.when(F.col(f"_q_idx_{out}") < n, F.col(f"_q_idx_{out}").cast("long")).otherwise(F.lit(-1).cast("long"))
    ).drop(f"_q_txt_{out}", f"_q_idx_{out}")


def label_encode(df: DataFrame, model: PipelineModel, cols: Sequence[str], outputs: Sequence[str]) -> DataFrame:
    """Apply fitted per-column dictionaries: codes 0.. in string order, -1 for
    null or unseen values."""
    for stage, c, out in zip(model.stages, cols, outputs):
        df = apply_codes(df, stage.labels, c, out)
    return df


def one_hot_categories(train: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of ``col`` in training rows, sorted."""
    return sorted(r[0] for r in train.where(F.col(col).isNotNull()).select(col).distinct().collect())


def target_shares(train: DataFrame, col: str, positive: Column, digits: int = 2) -> DataFrame:
    """Share of positive rows per value of ``col`` in training, rounded half to
    even; a small frame (one row per value) to join on."""
    return (
        train.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.bround(F.avg(positive.cast("double")), digits).alias(f"{col}_share"))
    )


def fit_maxima(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = train.agg(*[F.max(F.col(c)).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def cyclic_by_max(c: Column, maximum: float | None, name: str, digits: int = 6) -> list[Column]:
    """sin and cos of 2 pi x / maximum, rounded; maximum 0 gives (0, 1)."""
    if maximum is None:
        return [F.lit(None).cast("double").alias(f"{name}_sin"), F.lit(None).cast("double").alias(f"{name}_cos")]
    if maximum == 0:
        zero = F.when(c.isNotNull(), F.lit(0.0))
        one = F.when(c.isNotNull(), F.lit(1.0))
        return [zero.alias(f"{name}_sin"), one.alias(f"{name}_cos")]
    angle = F.lit(TWO_PI) * c.cast("double") / F.lit(float(maximum))
    return [F.round(F.sin(angle), digits).alias(f"{name}_sin"), F.round(F.cos(angle), digits).alias(f"{name}_cos")]


def clock_encode(df: DataFrame, cols: Sequence[str], digits: int = 6) -> list[Column]:
    """Sine and cosine of HHMM clock numbers; invalid or null gives (0, 1)."""
    return [x for c in cols for x in clock_terms(F.col(c), c, digits)]


def time_block_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every distinct block text of ``cols`` with its rank, from 0: well-formed
    ``HHMM-HHMM`` blocks by start time (then text), malformed text after them
    in string order."""
    texts = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("block")).where(F.col("block").isNotNull()).distinct()
    start = F.when(F.col("block").rlike(BLOCK_PATTERN), F.substring("block", 1, 4).cast("int"))
    return global_rank(texts, [start.asc_nulls_last(), F.col("block")], "rank").withColumn("rank", F.col("rank").cast("int"))


def dictionary_lookup(c: Column, dictionary: Mapping[str, int]) -> Column:
    """Code of ``c`` in a fitted dictionary; null when absent."""
    if not dictionary:
        return F.lit(None).cast("int")
    pairs = [x for k, v in dictionary.items() for x in (F.lit(k), F.lit(int(v)))]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def block_terms(rank: Column, name: str, period: int = 19) -> list[Column]:
    angle = F.lit(TWO_PI) * rank.cast("double") / F.lit(float(period))
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def split_compound(text: Column) -> tuple[Column, Column]:
    """Road alignment text into curvature (curve 0, straight 1) and grade
    (level 0, grade 1, hillcrest 2); no match gives null."""
    t = F.upper(F.coalesce(text, F.lit("")))
    curvature = F.when(t.contains("CURVE"), 0).when(t.contains("STRAIGHT"), 1).cast("int")
    grade = F.when(t.contains("LEVEL"), 0).when(t.contains("GRADE"), 1).when(t.contains("HILLCREST"), 2).cast("int")
    return curvature, grade
