"""Flights are told apart by all their cells without shuffling them."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.hashing import row_hash
from quarry.plans.flights import PAIR_FEATURES, distinct_flights, model_pair, training_targets


def test_only_wanted_columns_are_shuffled(spark):
    rows = [(1, 5, None, "a"), (1, 5, None, "a"), (1, None, 5, "a"), (1, 5, None, "b"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "kept int, x int, y int, note string")
    found = distinct_flights(df, F.col("kept"))
    want = df.distinct().select(row_hash(*[F.col(c) for c in df.columns]).alias("row_id"), "kept")
    assert sorted(found.collect()) == sorted(want.collect()) and found.count() == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "note" in plan and not any("note" in line for line in plan.split("\n") if "Exchange" in line or "HashAggregate" in line)


def test_training_targets_are_those_of_the_pair_without_its_features(spark):
    cases = [(1.0, "no"), (1.0, "no"), (4.0, "Yes"), (5.0, "no"), (None, "yes"), (float("nan"), "no"), (2.0, None)]
    rows = [(text, *[month if c == "Month" else 3.0 for c in PAIR_FEATURES]) for month, text in cases]
    rows += [("yes", *[None if c == "Distance" else 2.0 for c in PAIR_FEATURES]), ("no", *[float("nan") if c == "Distance" else 2.0 for c in PAIR_FEATURES])]
    df = spark.createDataFrame(rows, "Cancelled string, " + ", ".join(f"{c} double" for c in PAIR_FEATURES))
    found = training_targets(df)
    want = model_pair(df).where("split = 'train'").select("row_id", "target")
    assert sorted(found.collect()) == sorted(want.collect()) and found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("Distance" in line for line in plan.split("\n") if "Exchange" in line or "HashAggregate" in line)
