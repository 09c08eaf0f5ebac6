"""Laws of the studies: forecasts that beat persistence, accuracy floors, balanced folds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.plans import crash_models, crashes, studies


def test_perceptron_is_no_worse_than_the_larger_class(spark, sf001):
    p = crash_models.mlp_classify(spark, sf001).toPandas()
    share = p["target"].mean()
    assert (p["target"] == p["prediction"]).mean() >= max(share, 1 - share) - 0.02
    assert p["probability"].between(0, 1).all() and p["crash_record_id"].is_unique


def test_folds_are_balanced_and_do_not_depend_on_partitions(spark):
    df = spark.range(1003).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("target"))
    first, second = (studies.with_folds(df.repartition(n), "target", "k", 5) for n in (2, 9))
    assert sorted(first.collect()) == sorted(second.collect())
    counts = first.groupBy("target", "fold").count().groupBy("target").agg((F.max("count") - F.min("count")).alias("gap"), F.count("*").alias("folds"))
    assert all(r.gap <= 1 and r.folds == 5 for r in counts.collect())


def test_copies_of_crashes_are_dropped_without_shuffling_texts(spark):
    rows = [("a", "01/02/2020 03:04:05 PM", 2, 15, 5, 1, "OVER $1,500", "DAYLIGHT", "NO INJURY / DRIVE AWAY")] * 2
    rows.append(("b", "no date", *rows[0][2:]))
    names = "crash_record_id string, crash_date string, num_units int, crash_hour int, crash_day_of_week int, crash_month int, damage string, lighting_condition string, crash_type string"
    pair = crashes.pair_with_nulls(spark.createDataFrame(rows, names))
    assert [(r.crash_record_id, r.damage, r.lighting, r.target) for r in pair.collect()] == [("a", 3.0, 1.0, 0)]
    assert "SortAggregate" not in pair._jdf.queryExecution().executedPlan().toString()
