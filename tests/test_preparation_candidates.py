"""Candidate series read off one row per record."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.plans.traffic import preparation_candidates


def test_candidates_have_their_places_values_and_splits(spark):
    totals = [(i * i) % 17 for i in range(40)]
    s = spark.createDataFrame([(1, datetime(2023, 10, 9) + timedelta(minutes=15 * i), n, 0, 0, 0, n) for i, n in enumerate(totals)],
                              "site_id long, t timestamp_ntz, CarCount long, BikeCount long, BusCount long, TruckCount long, Total long")
    made = preparation_candidates(s)
    assert made._jdf.queryExecution().optimizedPlan().toString().count("Window") == 0  # nothing is sorted once there is a row per candidate
    got = [(r["_i"], r.v, r.before, r.split) for r in made.where("candidate = 'record|smooth=none|diff=1'").orderBy("_i").collect()]
    steps = [float(b - a) for a, b in zip(totals, totals[1:])]
    assert got == [(i, v, steps[i - 1] if i else None, "train" if i < 35 else "test") for i, v in enumerate(steps)]
    sizes = {r.candidate: r["count"] for r in made.groupBy("candidate").count().collect()}
    assert sizes["record|smooth=15|diff=2"] == 24 and sizes["hourly|smooth=10|diff=0"] == 1
    assert made.where(F.col("candidate") == "record|smooth=10|diff=0").agg(F.min("_i"), F.max("_i")).first()[:] == (0, 30)
