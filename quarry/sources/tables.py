"""Table scans and sinks.

``load_table`` reads one named Parquet table from a data folder.  With
``declared=True`` it applies the declared schema of that table, so the scan
needs no footer-driven inference and type drift fails at read time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.schemas import SCHEMAS


def load_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = False
) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``)."""
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    sep: str = ",",
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV or Parquet table.

    CSV files are read with a header; ``na_values`` tokens become nulls (Spark
    supports one null token natively, the others are mapped after the scan).
    Without a schema, CSV types are inferred, which costs one extra pass.
    """
    from pyspark.sql import functions as F

    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    tokens = list(na_values)
    if tokens:
        reader = reader.option("nullValue", tokens[0])
    df = reader.csv(path)
    if len(tokens) > 1:
        string_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        df = df.select(
            *[
                F.when(F.col(c).isin(tokens[1:]), None).otherwise(F.col(c)).alias(c)
                if c in string_cols
                else F.col(c)
                for c in df.columns
            ]
        )
    return df


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
