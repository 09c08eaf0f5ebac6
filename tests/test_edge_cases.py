"""Built rows for the edges of number parsing, splits, bins, row ids and searches."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.cyclic import clock_minutes
from quarry.functions.hashing import row_hash
from quarry.functions.hierarchies import right_closed_bin
from quarry.functions.tokens import binary_flag, coerce_number
from quarry.operators import classify, neighbors, ordering, profile, timeseries
from quarry.plans import flights
from quarry.streaming import flights_stream


def column(spark, values, kind, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_only_decimal_notation_is_a_number(spark):
    values = ["1d", "2f", "1", "-2.5", ".5", "1e3", "NaN", "sim", "", None]
    assert column(spark, values, "string", binary_flag) == [0, 0, 1, 1, 0, 1, 0, 1, 0, 0]
    assert column(spark, values, "string", coerce_number) == [None, None, 1.0, -2.5, 0.5, 1000.0, None, None, None, None]


def test_nan_is_no_clock_and_no_bin(spark):
    values = [float("nan"), 130.0, None]
    assert column(spark, values, "double", clock_minutes) == [None, 90, None]
    assert column(spark, values, "double", lambda v: right_closed_bin(v, [0, 200])) == [None, 1, None]


def test_shares_have_no_rounding_errors():
    assert [ordering.share_floor(0.7, n) for n in (90, 10, 99, 180)] == [63, 7, 69, 126]
    assert ordering.share_floor(0.5, 3, half_up=True) == 2
    assert sum(ordering.largest_remainder({"a": 90, "b": 1}, 0.7).values()) == 64


def test_nulls_count_in_row_ids(spark):
    rows = spark.createDataFrame([(5, None), (None, 5), (5, 5), (None, None)], "a int, b int")
    assert rows.select(row_hash(F.col("a"), F.col("b"))).distinct().count() == 4


def test_values_on_an_edge_open_their_bin(spark):
    df = spark.createDataFrame([("s", 1, float(v)) for v in range(45)], "site string, size int, v double")
    bins = timeseries.profile_by_size(df, "site", "size", "v", 20).first()["bins"]
    want = [sum(1 for v in range(45) if min(v * 20 // 44, 19) == b) for b in range(20)]
    assert bins == want


def test_negative_test_rows_fail_multinomial_naive_bayes(spark):
    train = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 0.0, 1)], "a double, b double, y int")
    model = classify.MultinomialNB(["a", "b"], "y").fit(train)
    assert [r["prediction"] for r in model.transform(train).orderBy("y").collect()] == [0, 1]
    with pytest.raises(Exception, match="non-negative"):
        model.transform(train.withColumn("a", -F.col("a"))).collect()


def test_types_and_missing_cells(spark):
    rows = [("1", "x", "01-02-2022", 1, None, "1d"), ("2", "y", "03/02/2022", 2, None, "2"), ("3", " unknown", None, 2, None, "3")]
    df = spark.createDataFrame(rows, "num string, sym string, day string, two int, none double, suffix string")
    kinds = {r["column_name"]: r["semantic_type"] for r in profile.variable_types(df, "t").collect()}
    assert kinds == {"num": "numeric", "sym": "symbolic", "day": "binary", "two": "binary", "none": "numeric", "suffix": "symbolic"}
    missing = {r["column_name"]: r["missing"] for r in profile.missing_values(df, "t").collect()}
    assert missing == {"sym": 1, "day": 1, "none": 3}
    targets = {r["column_name"]: r["distinct_values"] for r in profile.candidate_targets(df, "t").collect()}
    assert targets == {"num": 3, "sym": 3, "day": 2, "two": 2, "suffix": 3}


@pytest.mark.parametrize("metric", ["manhattan", "euclidean", "chebyshev"])
def test_neighbours_equal_brute_force_with_many_copies(spark, metric):
    rng = np.random.default_rng(5)
    ref = [(i, *map(float, rng.integers(0, 4, 2))) for i in range(400)]
    queries = [(i, *map(float, rng.integers(0, 4, 2))) for i in range(60)] + [(99, 1.5, 7.0)]
    schema = "id int, a double, b double"
    got = neighbors.nearest_neighbors(spark.createDataFrame(queries, schema), spark.createDataFrame(ref, schema), "id", "id", ["a", "b"], 7, metric, block_rows=50)
    size = {"manhattan": lambda d: sum(d), "euclidean": lambda d: sum(x * x for x in d) ** 0.5, "chebyshev": max}[metric]
    want = set()
    for q, *x in queries:
        near = sorted((round(size([abs(u - v) for u, v in zip(x, y)]), 9), r) for r, *y in ref)[:7]
        want |= {(q, r, k + 1) for k, (_, r) in enumerate(near)}
    assert {(r["q_id"], r["r_id"], r["rank"]) for r in got.collect()} == want


def test_stream_reads_a_file_and_a_folder_and_resumes(spark, sf0001, tmp_path):
    source = f"{sf0001}/flights.parquet"
    batch = sorted(map(str, flights_stream.encode_flights(spark.read.parquet(source)).collect()))
    table = tmp_path / "flights.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(str(table))
    parts = sorted(table.glob("part-*"))
    late = tmp_path / "late"
    late.mkdir()
    later = shutil.move(parts[-1], late / parts[-1].name)

    def run(path, name):
        flights_stream.start_encoding(spark, str(path), str(tmp_path / name), str(tmp_path / f"{name}-state"), 1).awaitTermination()
        return sorted(map(str, spark.read.parquet(str(tmp_path / name)).collect()))

    assert run(source, "from-file") == batch
    first = run(table, "from-folder")
    assert 0 < len(first) < len(batch)
    shutil.move(later, parts[-1])
    assert run(table, "from-folder") == batch


def test_an_absent_column_is_skipped(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/flights.parquet")
    whole.drop("Distance").write.parquet(str(tmp_path / "flights.parquet"))
    out = flights.flights_variable_drop(spark, str(tmp_path))
    assert "Distance" not in out.columns and out.count() == whole.count()
