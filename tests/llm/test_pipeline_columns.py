"""Columns that are named like the verdict pass through the rule stage unchanged."""

from __future__ import annotations

import random

import corpus_pipeline

from tests.llm.test_scoring import prose


def test_rule_stage_keeps_clashing_columns(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 12), "en", "a", f"own {i}", i) for i in range(40)] + [(99, "too short", "en", "a", "own", 0), (98, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rules string, document long")
    kept = corpus_pipeline.keep_regular(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.rules, r.document) for r in kept.collect()) == [(i, f"own {i}", i) for i in range(40)]
