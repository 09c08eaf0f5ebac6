"""Intermediate tables saved in columns."""

from pyspark.sql import functions as F

from quarry.session import save_columns


def test_a_saved_table_is_read_by_column(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).cast("double").alias("x"), F.lit("train").alias("split"))
    saved = save_columns(df)
    assert all(f.endswith(".parquet") for f in saved.inputFiles()) and saved.inputFiles()
    assert sorted(saved.collect()) == sorted(df.collect())
    assert save_columns(df.where("id < 0")).count() == 0
