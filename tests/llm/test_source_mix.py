"""Source mixing against budgets found by handing out the excess again and again."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quarry.llm import source_mix

WEIGHTS = (5, 2, 1)


def plain_targets(sizes, share, most):
    """Targets by source: start with the weighted shares, then reshare what is above a limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(target[s] for s in full)
        free = [s for s in names if s not in full]
        for s in free:
            target[s] = left * weight[s] / sum(weight[x] for x in free)
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return target
        for s in above:
            target[s] = most * sizes[s]
            full.add(s)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["a", "b", "B", "ä", "z", None, "hot", "hot", "hot", "hot"]
    return [(i, rng.choice(sources), rng.choice([0, 1, 3, 20, 700]), "clash") for i in range(900)] + [(5, "none", 0, "clash"), (6, "a", None, "clash")]


def test_budgets_are_met_to_the_word(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = source_mix.mix(docs.repartition(7), WEIGHTS, 1.5, 2).collect()
    assert sorted(got) == sorted(source_mix.mix(docs.repartition(3), WEIGHTS, 1.5, 2).collect()) and len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = plain_targets(sizes, 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)


def test_many_sources_get_the_same_mix(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, extra string")
    small = sorted(map(str, source_mix.mix(docs, WEIGHTS, 1.5, 2).collect()))
    monkeypatch.setattr(source_mix, "BROADCAST_SOURCES", 0)
    assert sorted(map(str, source_mix.mix(docs, WEIGHTS, 1.5, 2).collect())) == small


def test_texts_hold_the_words_taken(spark):
    texts = ["one two  three", None, "", "a", " b\tc\n"] * 30
    docs = spark.createDataFrame([(i, f"s{i % 4}", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    mixed = source_mix.mix(docs.withColumn("size", source_mix.word_count(docs["text"])), (3, 1), 1.2, 2)
    words = defaultdict(int)
    for r in source_mix.mixed_texts(mixed).collect():
        assert texts[r.doc_id].split()[: len(r.text.split())] == r.text.split()
        words[r.doc_id] += len(r.text.split())
    assert dict(words) == {r.doc_id: r.taken for r in mixed.collect() if r.taken}


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert source_mix.mix(docs, WEIGHTS).count() == 0
    empty = spark.createDataFrame([(1, "a", 0), (2, None, 0)], docs.schema)
    assert [(r.target, r.taken) for r in source_mix.mix(empty, WEIGHTS).collect()] == [(0.0, 0), (0.0, 0)]
