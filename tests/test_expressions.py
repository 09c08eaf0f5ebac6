"""Column expressions on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from quarry.functions.cyclic import clock_terms
from quarry.functions.hierarchies import right_closed_bin
from quarry.functions.tokens import binary_flag
from quarry.operators import encode, scale


def test_binary_flag_tokens(spark):
    df = spark.createDataFrame([("Sim",), ("não",), ("2",), ("0.5",), (None,), (" TRUE ",), ("-1.5",), ("nan",), ("maybe",)], "t string")
    got = [r[0] for r in df.select(binary_flag(F.col("t"))).collect()]
    assert got == [1, 0, 1, 0, 0, 1, 1, 0, 0]


def test_clock_terms_examples(spark):
    df = spark.createDataFrame([(600.0,), (2400.0,), (1260.0,), (None,)], "v double")
    got = [tuple(r) for r in df.select(*clock_terms(F.col("v"), "v")).collect()]
    assert got[0] == (1.0, 0.0)
    assert got[1] == (0.0, 1.0) and got[2] == (0.0, 1.0) and got[3] == (0.0, 1.0)


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(15.0,), (16.0,), (None,), (500.0,)], "d double")
    got = [r[0] for r in df.select(right_closed_bin(F.col("d"), [0, 15, 30, 60, 120])).collect()]
    assert got == [1, 2, None, 5]


def test_label_codes_string_order_and_unseen(spark):
    train = spark.createDataFrame([(2,), (10,), (None,)], "v bigint")
    model = encode.fit_label_codes(train, ["v"])
    test = spark.createDataFrame([(2,), (10,), (7,), (None,)], "v bigint")
    got = [r["c"] for r in encode.label_encode(test, model, ["v"], ["c"]).collect()]
    assert got == [1, 0, -1, -1]


def test_cyclic_max_hours(spark):
    df = spark.createDataFrame([(0,), (23,)], "h int")
    got = [tuple(r) for r in df.select(*encode.cyclic_by_max(F.col("h"), 23, "h")).collect()]
    assert got == [(0.0, 1.0), (0.0, 1.0)]


def test_standard_scaler_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = scale.apply_standard(df, scale.fit_standard(df, ["a", "b"])).collect()
    assert [(r["a"], r["b"]) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_time_block_dictionary_orders_malformed_last(spark):
    df = spark.createDataFrame([("2300-2359", "0001-0559"), ("junk", "0600-0659"), (None, "1200-1259")], "a string, b string")
    ranks = {r["block"]: r["rank"] for r in encode.time_block_ranks(df, ["a", "b"]).collect()}
    assert ranks == {"0001-0559": 0, "0600-0659": 1, "1200-1259": 2, "2300-2359": 3, "junk": 4}
