"""Encode flights arriving as a stream of Parquet files.

The encoders are stateless projections (date parsing, clock terms, time-block
ranks over the fixed 19 blocks), so the same expressions run on a streaming
frame.  A file sink with a checkpoint location gives exactly-once output: a
stopped query restarted on the same checkpoint neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cyclic import clock_terms
from quarry.functions.dates import epoch_days, parse_day_first_date
from quarry.operators.encode import dictionary_lookup
from quarry.session import job_folder
from quarry.sources.schemas import FLIGHTS

# The 19 standard departure blocks, in order of start time.
STANDARD_BLOCKS = ["0001-0559"] + [f"{h:02d}00-{h:02d}59" for h in range(6, 24)]


def encode_flights(df: DataFrame) -> DataFrame:
    dep_sin, dep_cos = clock_terms(F.col("CRSDepTime"), "dep", 6)
    ranks = {b: i for i, b in enumerate(STANDARD_BLOCKS)}
    return df.select(
        "FlightDate", "CRSDepTime", "DepTimeBlk",
        epoch_days(parse_day_first_date(F.col("FlightDate"))).alias("flight_day"),
        dep_sin, dep_cos, dictionary_lookup(F.col("DepTimeBlk"), ranks).alias("dep_block"),
    )


def start_encoding(
    spark: SparkSession, table: str, out: str, checkpoint: str, files_per_batch: int = 1000
):
    """Start (or resume) the streaming encoder over the table at path ``table``,
    a Parquet file or a folder of them; returns the running query."""
    # as a pattern, the path may be a file too; a plain path has to be a folder
    pattern = f"{table[:-1]}[{table[-1]}]"
    stream = spark.readStream.schema(FLIGHTS).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    return (
        encode_flights(stream).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def flights_stream_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flights table read as a stream; the encoded rows are written
    to a folder under a restartable checkpoint and read back."""
    folder = job_folder(spark, "flights_stream_encode")
    query = start_encoding(spark, f"{data_dir.rstrip('/')}/flights.parquet", folder + "/encoded", folder + "/checkpoint")
    query.awaitTermination()
    return spark.read.schema(encode_flights(spark.createDataFrame([], FLIGHTS)).schema).parquet(folder + "/encoded")
