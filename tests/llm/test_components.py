"""Fingerprints and connected components against plain versions."""

from __future__ import annotations

import random

import xxhash

from quarry.llm import simhash_dedup


def plain_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def test_components_of_random_edges(spark):
    rng = random.Random(2)
    edges = [(rng.randint(-400, 400), rng.randint(-400, 400)) for _ in range(330)]
    edges = [(a, b) for a, b in edges if a != b]
    got = simhash_dedup.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.label for r in got} == plain_components(edges) and len(got) == len({r.node for r in got})


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    names = random.Random(7).sample(range(10**6), 5000)
    rounds, write = [], simhash_dedup.stored
    monkeypatch.setattr(simhash_dedup, "stored", lambda df, job: rounds.append(job) or write(df, job))
    for order in (names, sorted(names)):
        rounds.clear()
        got = simhash_dedup.connected(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")).collect()
        assert len(got) == 5000 and {r.label for r in got} == {min(names)} and len(rounds) <= 24


def test_fingerprint_is_a_majority_of_hash_bits():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 9, 400):
        words = [rng.choice(["Ab", "c", "Ünd", "x.", "Zz9"]) for _ in range(n)]
        lower = [w.replace("A", "a").replace("Z", "z") for w in words]
        runs = [" ".join(lower[i : i + 3]) for i in range(n - 2)] or [" ".join(lower)] * (n > 0)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.simhash(rng.choice([" ", "\n\t"]).join(words)) == want
