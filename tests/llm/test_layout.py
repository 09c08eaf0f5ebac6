"""Packing, token files, near-duplicates, leaks, shards and URL filtering against plain versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import cutting_stock, decontamination, hilbert_shards, packing, simhash_dedup, token_files, url_filter
from quarry.llm.tokens import TextEncoder

from tests.llm.test_scoring import prose


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    odd = ["", None, " ", "a", "a  b \n c ", "it's 12,5 %, isn't it?", "  x\t\ty", "naïve  Ünder.\n\nNew", "<|endoftext|> end", "word, word. word.\nWord"]
    return odd + [prose(rng, rng.randint(1, 60)) for _ in range(120)] + [prose(rng, 2000)]


@pytest.fixture(scope="module")
def ids(texts):
    t = Tokenizer.from_file(vocabulary())
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_word_memory_gives_the_ids_of_whole_texts(texts, ids):
    encoder = TextEncoder(open(vocabulary(), encoding="utf-8").read())
    assert all(encoder.ids(t).tolist() == want for t, want in zip(texts, ids))


def test_segments_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 127, 128, 129, 5000):
        for values in (rng.integers(0, 50257, n), np.full(n, 7), np.where(rng.random(n) < 0.03, 2**32 - 1, rng.integers(9, 40, n))):
            assert (token_files.decode_ids(token_files.encode_ids(values.astype("<u4"))) == values).all()


def test_token_files_hold_all_documents_in_order(spark, texts, ids, tmp_path):
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(3 * i, texts[i]) for i in order], "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary(), 2)
    start = 0
    for i, r in enumerate(token_files.read_documents(spark, str(tmp_path / "files")).orderBy("doc_id").collect()):
        assert tuple(r) == (3 * i, start, len(ids[i]) + 1, checksum(ids[i] + [2]))
        start += len(ids[i]) + 1
    assert start == sum(map(len, ids)) + len(ids)


def test_patterns_stay_within_stock_and_capacity():
    rng = np.random.default_rng(3)
    for n in (0, 5, 400, 30000):
        demand = np.bincount(rng.integers(1, 129, n), minlength=129)[1:]
        plan, left = cutting_stock.plan_patterns(demand, 128)
        used = sum((p * k for p, k in plan), np.zeros(128, dtype=int))
        assert (used + left == demand).all() and (left >= 0).all()
        assert all(p @ np.arange(1, 129) <= 128 for p, _ in plan)
    assert left.sum() < 0.05 * n


def test_every_id_is_packed_once(spark, texts, ids):
    copies = [(500 + i, texts[20]) for i in range(50)] + [(None, "no id")]
    docs = spark.createDataFrame(list(enumerate(texts)) + copies, "doc_id long, text string").repartition(4)
    out = packing.pack(docs, vocabulary()).toPandas()
    for i, own in enumerate(ids):
        at = 0
        for r in out[out.doc_id == i].sort_values("start").itertuples():
            assert r.start == at and r.doc_tokens == len(own) + 1
            assert r.ids_crc32 == checksum((own + [0])[at : at + r.length])
            at += r.length
        assert at == len(own) + 1
    padding = 0
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 1024
        total = int(s.length.sum())
        padding += 0 if total & (total - 1) == 0 else 1024 - total
    assert padding < 0.02 * out.length.sum()
    assert packing.pack(docs.limit(0), vocabulary()).count() == 0


def test_groups_equal_a_comparison_of_all_fingerprints(spark):
    rng = random.Random(13)
    prints = []
    for _ in range(60):
        f = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.append(f)
            for b in rng.sample(range(64), rng.randint(0, 4)):
                f ^= 1 << b
    rows = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(prints)]
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.components(spark.createDataFrame(rows, "doc_id long, f long")).collect()}
    want = list(range(len(prints)))
    for _ in range(12):
        want = [min(want[j] for j, g in enumerate(prints) if (f ^ g).bit_count() <= 3) for f in prints]
    assert got == dict(enumerate(want))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(14)
    text = prose(rng, 200)
    rows = [(5, text, "b"), (2, text.upper(), "a"), (9, text + " sor", "c"), (7, prose(rng), "d"), (8, None, "e"), (6, "", "f"), (6, "", "f"), (None, text, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f string")
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["f"]) for r in kept.collect()) == [(2, "a"), (6, "f"), (7, "d")]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(15)
    items = [prose(rng, n) for n in (2, 3, 5, 40)] + ["", None, "three short words"]
    long = items[3].split()
    edited = " ".join(long[:200] + ["changed"] + long[201:])
    rows = [
        (1, prose(rng) + " " + items[0].upper() + "\n" + prose(rng)), (2, items[1]), (3, prose(rng, 300)), (4, None), (5, ""),
        (6, prose(rng) + " " + edited), (7, "x " + " ".join(long[:150])), (8, "so three short words end"), (None, items[2]), (2, items[1]),
        (None, prose(rng, 9)), (2, prose(rng, 9)),  # clean rows beside leaking ones of the same id
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (2, 1), (6, 3), (None, 2)}
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 2, 3, 4, 5, 7, 8]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_no_edited_passage_at_the_limit_is_lost(spark):
    rng = random.Random(17)
    items, rows = [], []
    for i in range(1200):
        # replaced words break 3 of 27 runs or 10 of 90: a similarity of exactly 0.8
        n, replaced = ((31, [2]), (94, [30, 60]))[i % 2]
        words = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(n)]
        items.append((i, " ".join(words)))
        rows.append((i, " ".join(["before"] * (i % 3) + ["new" if k in replaced else w for k, w in enumerate(words)] + ["after"])))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, i, i % 3, (31, 94)[i % 2], 0.8) for i in range(1200)]


def test_hilbert_neighbours_differ_in_one_step():
    cells = sorted(((a, b, c) for a in range(8) for b in range(8) for c in range(8)), key=lambda x: hilbert_shards.hilbert_index(x, 3))
    assert [hilbert_shards.hilbert_index(c, 3) for c in cells] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_have_equal_counts_and_narrow_ranges(spark):
    rng = random.Random(16)
    rows = [(i, "t" * rng.randint(0, 400), rng.choice(["de", "en", None]), f"s{rng.randint(0, 9)}") for i in range(997)] + [(None, None, None, None)] * 4
    out = hilbert_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 40).toPandas()
    counts = out.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(out) == 1001 and len(counts) == 40 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["nunique"]).all()
    assert (out.groupby("shard")["size"].agg(lambda s: s.max() - s.min()) < 200).mean() > 0.5


def test_sources_with_one_prefix_get_narrow_shards(spark):
    rng = random.Random(17)
    # made-up addresses; one of them holds a third of the rows
    sources = ["https://www.example.org/" + "abcdefghijklmnopqrstuvwxyz"[i] for i in range(16)]
    rows = [(i, "same length", "en", sources[5] if i % 3 == 0 else rng.choice(sources)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    of = {r[0]: r[3] for r in rows}
    out = hilbert_shards.shard_documents(docs, 40).toPandas()
    assert out.groupby("shard")["doc_id"].agg(lambda ids: len({of[i] for i in ids})).mean() < 3
    assert hilbert_shards.shard_documents(docs.limit(0), 40).count() == 0


def test_urls_follow_rules_then_the_list(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://b.org/q", "http://www.bad.net/p/?utm_source=f#top", "http://bad.net/p?b=2&a=1", "http://bad.net/q", "nothing", None, "http://bad.net", "http://xorg/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1")]
    listed = spark.createDataFrame([("https://bad.net/p",), ("https://bad.net/p?a=1&b=2",), ("http://bad.net/p",), (None,)] + [(f"http://l{i}.net/",) for i in range(500)], "url string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("b.org", "/q", "org/", "allow"),
        ("www.bad.net", "/p/", None, "block"), ("bad.net", "/p", None, "block"), ("bad.net", "/q", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.net", "", None, "allow"), ("xorg", "/", None, "allow"),
    ]
    assert url_filter.judge_urls(pages, rules, listed.limit(0)).where("rule is null and verdict = 'block'").count() == 0
