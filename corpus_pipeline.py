"""Prepare a raw corpus for training: score, filter, deduplicate, decontaminate, pack.

``run`` applies the stages in order.  Each stage works on everything that the
one before it kept, and its result is written as Parquet before the next one
reads it, so a failed run can be looked at and resumed stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jobs, packing, quality_classifier, quality_rules, simhash_dedup
from quarry.llm.common import stored
from quarry.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = jobs.quality_model(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.score(model, F.col("text")) >= jobs.REJECT_BELOW)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules of their language and source."""
    whole = docs.withColumn("document", F.struct(*docs.columns))  # a column may be named like the verdict
    return quality_rules.judge(whole, ["document"]).where("rules.kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    return packing.pack(docs, jobs.vocabulary_file(), jobs.PACKING_END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near-duplicates", keep_distinct),
    ("benchmark passages", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
