"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, data_dir) and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, hilbert_shards, packing, quality_classifier, quality_rules, simhash_dedup, source_mix, token_alignment, token_counts, token_files, toxicity
from quarry.llm.common import stored
from quarry.session import job_folder
from quarry.sources.tables import load_table

REJECT_BELOW = 0.3
PACKING_END_ID = 0
FILE_END_ID = 2
SHARDS = 40
#: Weights of the sources in order, the size of the mix relative to all documents, and how often a source may be used.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """A fixed fold of a document by its id; rows without an id are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel | None:
    """Trained on documents outside fold 0 of five, with those labelled good as trusted."""
    learn = fold(5) != 0
    return quality_classifier.fit(docs.where(learn), labels.where(learn & (F.col("quality") == 1)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = load_table(spark, data_dir, "documents")
    model = quality_model(docs, load_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), quality_classifier.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document: doc_id, n_words, n_tokens."""
    docs = load_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(spark, token_counts.byte_level_pieces(vocabulary_file()), F.col("text"))
    return docs.select("doc_id", counts.alias("c")).select("doc_id", "c.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, and the numbers of its offending sentences."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    learn = fold(4) != 2
    model = toxicity.fit(docs.where(learn), labels.where(learn))
    scored = docs.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), toxicity.score(model, F.col("text")).alias("s"))
    return scored.select("doc_id", "held_out", "s.score", (F.col("s.score") >= REJECT_BELOW).cast("int").alias("predicted"), "s.sentences")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1,024 ids."""
    return packing.pack(load_table(spark, data_dir, "documents"), vocabulary_file(), PACKING_END_ID)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back: doc_id, start, n_tokens, ids_crc32."""
    path = job_folder(spark, "token-files")
    token_files.write_token_files(load_table(spark, data_dir, "documents"), path, vocabulary_file(), FILE_END_ID)
    return token_files.read_documents(spark, path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality_rules.judge(load_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "rules.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, place and similarity."""
    return decontamination.find_leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id."""
    return simhash_dedup.near_duplicates(load_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document along a Hilbert curve over language, source and size."""
    sharded = hilbert_shards.shard_documents(load_table(spark, data_dir, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.alignment_report(spark, load_table(spark, data_dir, "documents"), vocabulary_file(), pieces)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    return source_mix.mix(stored(docs, "document-sizes"), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS).select("doc_id", "size", "source_size", "target", "taken")
