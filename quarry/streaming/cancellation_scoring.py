"""Score new flights for cancellation as they arrive.

An encoder and a logistic regression learn from past flights, are saved as one
pipeline and reloaded by the scoring stream, which may run anywhere and any time
later.  Only what is known before departure is used.  The stream is a projection
and lookups in saved tables, so with its checkpoint a restarted query neither
repeats nor loses rows, and new flights never change the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.table_encoder import TableEncoder
from quarry.plans.flights import cancelled_flag, flights
from quarry.session import checkpoint, job_folder
from quarry.sources.schemas import FLIGHTS

LAST_PAST_MONTH = 4
#: Columns whose values have cancellation rates of their own.
RATED = (
    "Operating_Airline", "Marketing_Airline_Network", "OriginAirportID", "DestAirportID", "OriginState", "DestState",
    "DepTimeBlk", "ArrTimeBlk", "DayOfWeek", "DistanceGroup", "Tail_Number",
)
STEPS = [*[("odds", c) for c in RATED], ("clock", "CRSDepTime"), ("missing", "Tail_Number")]
FEATURES = [*[f"{c}_odds" for c in RATED], "CRSDepTime_sin", "CRSDepTime_cos", "Tail_Number_missing"]
COPIED = ("FlightDate", "Operating_Airline", "Flight_Number_Operating_Airline", "Origin", "Dest", "CRSDepTime")


def learn(past: DataFrame) -> PipelineModel:
    """Encoder and model of the chance that a flight of ``past`` is cancelled."""
    known = checkpoint(past.select(*RATED, "CRSDepTime", cancelled_flag().alias("cancelled")))
    stages = [
        TableEncoder(steps=STEPS, target="cancelled"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="cancelled", regParam=0.001, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(known)


def score(model: PipelineModel, new: DataFrame) -> DataFrame:
    """The copied columns of ``new`` flights, whether each was cancelled, and its predicted chance."""
    scored = model.transform(new.withColumn("cancelled", cancelled_flag()))
    return scored.select(*COPIED, "cancelled", vector_to_array("probability")[1].alias("probability"))


def start_scoring(spark: SparkSession, model: str, table: str, out: str, progress: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Start (or resume) scoring the new flights of the table at path ``table`` with the model saved at ``model``.

    ``table`` is a Parquet file or a folder of them.
    """
    pattern = f"{table[:-1]}[{table[-1]}]"  # as a pattern, the path may be a file too
    stream = spark.readStream.schema(FLIGHTS).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    new = stream.where(F.col("Month") > LAST_PAST_MONTH)
    return (
        score(PipelineModel.load(model), new).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", progress).trigger(availableNow=True).start()
    )


def cancellation_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the flights of months 1 to 4, then score the later ones read as a stream."""
    folder = job_folder(spark, "cancellation_scoring")
    past = flights(spark, data_dir, declared=True).where(F.col("Month") <= LAST_PAST_MONTH)
    learn(past).write().save(folder + "/model")
    start_scoring(spark, folder + "/model", f"{data_dir.rstrip('/')}/flights.parquet", folder + "/scored", folder + "/progress").awaitTermination()
    schema = "FlightDate string, Operating_Airline string, Flight_Number_Operating_Airline long, Origin string, Dest string, CRSDepTime double, cancelled int, probability double"
    return spark.read.schema(schema).parquet(folder + "/scored")
