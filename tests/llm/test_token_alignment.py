"""Token alignment against a comparison of all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import token_alignment

from tests.llm.test_scoring import prose


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = [None, "", " ", "a", "  two  spaces \n\n and\tmore ", "naïve Übergröße 漢字 😀", "<s> quoted </s> <|endoftext|>", "a▁b", "ﬁx ½", "x" * 3000]
    return odd + [prose(rng, rng.randint(1, 40)) for _ in range(60)] + [prose(rng, 3000)] + [odd[4]] * 3


def plain_rows(texts):
    aligner = token_alignment.Aligner(open(files()[0], encoding="utf-8").read(), open(files()[1], "rb").read())
    rows, linked = [], []
    for text in texts:
        if not text:
            rows.append((0, 0, 0, 0, "")), linked.append([])
            continue
        a = aligner.a.tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = aligner.b.encode(text)
        spans = []
        for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
            at, out = 0, []
            for i in ids:
                out.append((at, at + len(table[i])))
                at = out[-1][1]
            spans.append(out)
        if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes))):
            rows.append((0, 0, 0, 0, "")), linked.append([])
            continue
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, at = [], [0, 0]
        for high in shared:
            parts = []
            for k, ids in enumerate((a, b)):
                start = at[k]
                while at[k] < len(ids) and spans[k][at[k]][1] <= high:
                    at[k] += 1
                parts.append(",".join(map(str, ids[start : at[k]])))
            groups.append("|".join(parts))
        links, near = [], 0
        for i, (s, e) in zip(a, spans[0]):
            while spans[1][near][1] <= s:
                near += 1
            j = near
            while j < len(b) and spans[1][j][0] < e:
                links.append((i, b[j]))
                j += 1
        rows.append((len(a), len(b), len(shared), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append(links)
    counts = Counter(p for links in linked for p in set(links))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(*r[:4], sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), r[4]) for r, links in zip(rows, linked)]


@pytest.mark.parametrize("block_links", [1, 2_000_000])
def test_documents_align_as_in_the_plain_version(spark, texts, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(5)
    got = token_alignment.alignment_report(spark, docs, *files()).orderBy("doc_id").collect()
    want = plain_rows(texts)
    assert [tuple(r) for r in got] == [(i, *w) for i, w in enumerate(want)]
    assert got[7].n_a == 0 and got[5].n_a > 0


def test_galloping_finds_every_rank():
    rng = np.random.default_rng(1)
    for n, m in ((1, 1), (5, 4000), (3000, 3001), (2500, 90_000)):
        short, long = (np.unique(rng.integers(0, 200_000, k)) for k in (n, m))
        long = np.unique(np.r_[long, short[-1]])
        assert (token_alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def test_no_documents(spark):
    assert token_alignment.alignment_report(spark, spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
