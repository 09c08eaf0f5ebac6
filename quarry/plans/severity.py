"""Score crashes by how badly people were probably hurt.

An encoder and a five-class logistic regression learn from the earlier crashes, are
saved as one pipeline, and are reloaded to score the later ones.  Only what
describes the road, the light, the vehicles and the cause is used: nothing that was
recorded about the injuries themselves.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_crash_date
from quarry.functions.hashing import row_hash
from quarry.operators.sampling import temporal_split
from quarry.operators.table_encoder import TableEncoder
from quarry.plans.crashes import crashes
from quarry.session import checkpoint, job_folder
from quarry.sources import write_table

#: The classes from unhurt to dead, with the column of each one's chance.
CLASSES = {
    "NO INDICATION OF INJURY": "p_none",
    "REPORTED, NOT EVIDENT": "p_not_evident",
    "NONINCAPACITATING INJURY": "p_minor",
    "INCAPACITATING INJURY": "p_major",
    "FATAL": "p_fatal",
}
#: Every value of these columns, null included, gets the odds of an injury among earlier crashes.
DESCRIBED = (
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type", "trafficway_type", "alignment",
    "roadway_surface_cond", "road_defect", "intersection_related_i", "damage", "prim_contributory_cause", "num_units",
    "crash_hour", "crash_day_of_week", "crash_month",
)


def dated_crashes(raw: DataFrame) -> DataFrame:
    """Distinct crashes of a known severity and date, the first 70% of them in time marked ``train``."""
    severity = F.upper(F.trim("most_severe_injury"))
    place = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), severity)
    rows = raw.distinct().select(
        "crash_record_id", *DESCRIBED, severity.alias("severity"), (place - 1).cast("double").alias("label"), (place > 1).cast("int").alias("hurt"),
        parse_crash_date(F.col("crash_date")).alias("at"), row_hash(*[F.col(c) for c in raw.columns]).alias("row"),
    )
    return temporal_split(rows.where("label >= 0 and at is not null"), ["at", "crash_record_id", "row"], 0.7)


def learn(earlier: DataFrame) -> PipelineModel:
    """Encoder and model of the severity of crashes."""
    return Pipeline(stages=[
        TableEncoder(steps=[("odds", c) for c in DESCRIBED], target="hurt", strength=20.0),
        VectorAssembler(inputCols=[f"{c}_odds" for c in DESCRIBED], outputCol="features"),
        LogisticRegression(labelCol="label", family="multinomial", regParam=0.01, maxIter=100),
    ]).fit(earlier)


def score(model: PipelineModel, later: DataFrame) -> DataFrame:
    """Chance of each class and the likeliest one; a class that no earlier crash had gets 0."""
    scored = model.transform(later).withColumn("chances", vector_to_array("probability"))
    likeliest = F.array_position("chances", F.array_max("chances")).cast("int")
    chances = [F.coalesce(F.get("chances", F.lit(i)), F.lit(0.0)).alias(name) for i, name in enumerate(CLASSES.values())]
    return scored.select("crash_record_id", "severity", F.element_at(F.array(*[F.lit(c) for c in CLASSES]), likeliest).alias("predicted"), *chances)


def confusion(scored: DataFrame) -> DataFrame:
    """Crashes of each severity by predicted severity: five rows and a column for each class."""
    counted = scored.groupBy("severity").agg(*[F.count_if(F.col("predicted") == c).alias(name) for c, name in zip(CLASSES, ("none", "not_evident", "minor", "major", "fatal"))])
    every = scored.sparkSession.createDataFrame([(c,) for c in CLASSES], "severity string")
    return every.join(counted, "severity", "left").na.fill(0)


def crash_severity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn severity from the earlier 70% of crashes and score the later ones.

    The pipeline and the confusion matrix are written beside the scores.
    """
    folder = job_folder(spark, "crash_severity_scoring")
    rows = checkpoint(dated_crashes(crashes(spark, data_dir)))
    learn(rows.where("split = 'train'")).write().save(folder + "/model")
    scored = score(PipelineModel.load(folder + "/model"), rows.where("split = 'test'"))
    path = write_table(scored, folder + "/scored")
    saved = spark.read.schema(scored.schema).parquet(path)
    write_table(confusion(saved), folder + "/confusion")
    return saved
