"""Encode a whole table from a list of column roles.

``TableEncoder`` is an MLlib estimator: it takes steps of a role and a column, learns
what they need in one pass over the training rows, and gives a ``TableEncoderModel``
that adds the encoded columns to any table, a stream too.  Both save themselves and
can be stages of a pipeline.

| Role | New column | Learned |
|---|---|---|
| ``code`` | ``x_code``: 0-based place of the value in text order; -1 if unseen or null | yes |
| ``odds`` | ``x_odds``: log-odds of the target among rows with this value | yes |
| ``rank`` | ``x_rank``: place in a given list of values; null if not in it | |
| ``cycle`` | ``x_sin`` and ``x_cos`` of a given period | |
| ``clock`` | ``x_sin`` and ``x_cos`` of an HHMM clock number | |
| ``flag`` | ``x_flag``: 0 or 1 of a truth word | |
| ``missing`` | ``x_missing``: 1 for null, else 0 | |
| ``day`` | ``x_day``: days since 1970 of a day-first date text | |

Odds are drawn towards those of all rows, as if ``strength`` more rows had the
average share; unseen values get these odds, and null is a value like others.  What
is learned is kept as a table of values, so a column may have any number of them: it
is broadcast up to ``BROADCAST_VALUES`` and joined by a shuffle beyond.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.cyclic import TWO_PI, clock_terms
from quarry.functions.dates import epoch_days, parse_day_first_date
from quarry.functions.tokens import binary_flag
from quarry.operators.ordering import global_rank
from quarry.session import checkpoint

BROADCAST_VALUES = 1_000_000
LEARNED = ("code", "odds")
VALUES = "column string, value string, code long, odds double"


class _Steps(Params):
    steps = Param(Params._dummy(), "steps", "roles and columns, as JSON", typeConverter=TypeConverters.toString)
    target = Param(Params._dummy(), "target", "0/1 column that odds are taken of", typeConverter=TypeConverters.toString)
    strength = Param(Params._dummy(), "strength", "rows that the average share counts for", typeConverter=TypeConverters.toFloat)

    def listed(self) -> list[list]:
        return json.loads(self.getOrDefault(self.steps))


def _fixed(role: str, column: str, *given) -> list[Column]:
    """New columns of a role that needs no learning."""
    c = F.col(column)
    if role == "rank":
        place = F.array_position(F.array(*[F.lit(v) for v in given[0]]), c)
        return [F.when(place > 0, place - 1).cast("int").alias(f"{column}_rank")]
    if role == "cycle":
        angle = c * F.lit(TWO_PI / given[0])
        return [F.sin(angle).alias(f"{column}_sin"), F.cos(angle).alias(f"{column}_cos")]
    if role == "clock":
        return list(clock_terms(c, column, 6))
    if role == "flag":
        return [binary_flag(c).alias(f"{column}_flag")]
    if role == "missing":
        return [c.isNull().cast("int").alias(f"{column}_missing")]
    if role == "day":
        return [epoch_days(parse_day_first_date(c)).alias(f"{column}_day")]
    raise ValueError(f"unknown role {role}")


class TableEncoder(_Steps, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the encoding of a table; ``steps`` are tuples of a role, a column and what the role needs."""

    @keyword_only
    def __init__(self, *, steps: Sequence[tuple] = (), target: str = "target", strength: float = 100.0):
        super().__init__()
        self._set(steps=json.dumps([list(s) for s in steps]), target=target, strength=strength)

    def _fit(self, dataset: DataFrame) -> TableEncoderModel:
        steps = self.listed()
        for step in steps:
            if step[0] not in LEARNED:
                _fixed(*step)  # a wrong role fails here, not in the first transform
        columns = list(dict.fromkeys(step[1] for step in steps if step[0] in LEARNED))
        has_odds = any(step[0] == "odds" for step in steps)
        target = F.col(self.getOrDefault(self.target)).cast("double") if has_odds else F.lit(None).cast("double")
        cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
        empty = F.array().cast("array<struct<column:string,value:string>>")
        rows = dataset.select(target.alias("hit"), F.array(*cells).alias("cells") if cells else empty.alias("cells"))
        counts = checkpoint(
            rows.select("hit", F.inline("cells")).groupBy("column", "value").agg(F.count("hit").alias("n"), F.coalesce(F.sum("hit"), F.lit(0.0)).alias("hits"))
        )
        whole = counts.groupBy("column").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()  # one row per column
        share = max((r["hits"] / r["n"] for r in whole if r["n"]), default=0.5)
        share = min(max(share, 1e-6), 1 - 1e-6)
        strength = self.getOrDefault(self.strength)
        mean = (F.col("hits") + strength * share) / (F.col("n") + strength)
        mean = F.greatest(F.least(mean, F.lit(1 - 1e-6)), F.lit(1e-6))
        placed = global_rank(counts, ["column", F.col("value").asc_nulls_last()], "place")
        first = placed.groupBy("column").agg(F.min("place").alias("first"))
        values = placed.join(F.broadcast(first), "column").select(
            "column", "value", F.when(F.col("value").isNotNull(), F.col("place") - F.col("first")).otherwise(-1).alias("code"), F.log(mean / (1 - mean)).alias("odds")
        )
        values = checkpoint(values)
        sizes = {r["column"]: r["count"] for r in values.groupBy("column").count().collect()}
        model = TableEncoderModel(values)
        model._set(steps=self.getOrDefault(self.steps), sizes=json.dumps(sizes), average=math.log(share / (1 - share)))
        return model


class TableEncoderModel(_Steps, Model, MLReadable, MLWritable):
    """Adds the encoded columns; ``values`` holds what was learned of each value of each column."""

    sizes = Param(Params._dummy(), "sizes", "number of values of each learned column, as JSON", typeConverter=TypeConverters.toString)
    average = Param(Params._dummy(), "average", "log-odds of the target over all rows", typeConverter=TypeConverters.toFloat)

    def __init__(self, values: DataFrame | None = None):
        super().__init__()
        self.values = values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes, own = json.loads(self.getOrDefault(self.sizes)), dataset.columns
        fixed, learned = [], []
        for step in self.listed():
            if step[0] in LEARNED:
                learned.append(step)
            else:
                fixed += _fixed(*step)
        out = dataset.select(*[F.col(f"`{c}`") for c in own], *fixed)
        kept = out.columns
        for column in dict.fromkeys(step[1] for step in learned):
            known = self.values.where(F.col("column") == column).select(F.col("value").alias("_q_value"), F.col("code").alias("_q_code"), F.col("odds").alias("_q_odds"))
            if sizes.get(column, 0) <= BROADCAST_VALUES:
                known = F.broadcast(known)
            joined = out.join(known, F.col(f"`{column}`").cast("string").eqNullSafe(F.col("_q_value")), "left")
            made = {
                "code": F.coalesce("_q_code", F.lit(-1)).cast("long").alias(f"{column}_code"),
                "odds": F.coalesce("_q_odds", F.lit(self.getOrDefault(self.average))).alias(f"{column}_odds"),
            }
            new = [made[role] for role, name, *_ in learned if name == column]
            out = joined.select(*[F.col(f"`{c}`") for c in kept], *new)
            kept = out.columns
        return out

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: TableEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.values.write.parquet(f"{path}/values")


class _ModelReader(MLReader):
    def load(self, path: str) -> TableEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TableEncoderModel(self.sparkSession.read.schema(VALUES).parquet(f"{path}/values"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
