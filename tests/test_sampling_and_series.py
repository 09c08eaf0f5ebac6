"""Sampling laws, series windows and closed-form forecasts on built rows."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import sampling, timeseries


def _table(spark, n=500):
    rows = [(i % 7, f"c{i % 3}") for i in range(n)] + [(1, "c0")] * 40
    return spark.createDataFrame(rows, "a int, cls string")


def test_sample_rows_exact_size_and_partition_independent(spark):
    df = _table(spark)
    one = sampling.sample_rows(df, 123, seed=7)
    two = sampling.sample_rows(df.repartition(5), 123, seed=7)
    assert one.count() == 123
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_copies_are_numbered_once_also_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_CHUNK", 10)
    df = spark.createDataFrame([("a",)] * 37 + [("b",)] * 10 + [("c",), (None,)], "v string")
    got = sorted((r["v"] or "", r["_q_copy"]) for r in sampling.candidate_rows(df).collect())
    assert got == [("", 0)] + [("a", i) for i in range(37)] + [("b", i) for i in range(10)] + [("c", 0)]


def test_stratified_split_sizes_and_disjoint(spark):
    df = _table(spark)
    out = sampling.stratified_split(df, F.col("cls"), 0.7, seed=1)
    counts = {(r["cls"], r["split"]): r["count"] for r in out.groupBy("cls", "split").count().collect()}
    total = df.count()
    assert sum(counts.values()) == total
    train = sum(v for (c, s), v in counts.items() if s == "train")
    assert train == int(0.7 * total + 0.5)
    for c in ("c0", "c1", "c2"):
        n_c = counts[(c, "train")] + counts[(c, "test")]
        assert abs(counts[(c, "train")] - 0.7 * n_c) < 1


def test_shuffle_is_a_permutation(spark):
    df = _table(spark, 100)
    out = sampling.shuffle_rows(df, seed=3)
    assert sorted(r["position"] for r in out.collect()) == list(range(df.count()))


def test_windows_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(minutes=15 * i), float(i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v double").withColumn("split", F.lit("train"))
    out = timeseries.sliding_windows(df, "k", "t", "v", 4).orderBy("start_t").collect()
    assert len(out) == 6
    assert list(out[0]["window"]) == [1.0, 2.0, 3.0, 4.0] and out[0]["target"] == 5.0
