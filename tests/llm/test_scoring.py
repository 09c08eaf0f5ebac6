"""Quality classifier, toxicity, quality rules and word-piece counts on small invented texts."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality_classifier, quality_rules, token_counts, toxicity

#: Invented words; none of the texts of these tests are real.
WORDS = ["ral", "meno", "tiva", "sor", "quen", "lato", "bir", "emsa", "dovu", "nal", "peri", "ost"]


def sentence(rng: random.Random, n: int = 12) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "a", "en", "is"]) for _ in range(n)).capitalize() + "."


def prose(rng: random.Random, sentences: int = 8) -> str:
    return " ".join(sentence(rng) for _ in range(sentences))


def test_prior_and_scores_without_bad_examples():
    rng = random.Random(3)
    good = [prose(rng) for _ in range(300)]
    bad = [prose(rng).upper().replace(" ", "!! ") if i % 2 else "ral " * 90 for i in range(80)]
    x = np.array([quality_classifier.text_features(t) for t in good + bad])
    model = quality_classifier.train(x[:150], x[150:])
    assert abs(model.prior - 150 / 230) < 0.12
    scores = model.score(x)
    assert (scores[:300] >= 0.3).mean() > 0.97 and (scores[300:] < 0.3).all()


def test_quality_scores_of_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng)) for i in range(60)] + [(60 + i, "#$% " * 70) for i in range(15)] + [(90, None), (91, ""), (None, "x"), (91, "word " * 40000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(3,), (None,)], "doc_id long")
    model = quality_classifier.fit(docs, trusted)
    out = docs.select("doc_id", quality_classifier.score(model, F.col("text")).alias("s")).collect()
    assert len(out) == len(rows) and all(0 <= r["s"] <= 1 for r in out)
    assert quality_classifier.fit(docs, trusted.limit(0)) is None
    assert docs.limit(1).select(quality_classifier.score(None, F.col("text"))).first()[0] == 0.5


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(5)
    insults = ["vostrum", "glibnak"]  # invented insults
    rows, labels, where = [], [], {}
    for i in range(240):
        parts = [sentence(rng) for _ in range(6)]
        if i % 4 == 0:
            where[i] = rng.randrange(6)
            parts[where[i]] = f"{parts[where[i]][:-1]} {rng.choice(insults)}."
        rows.append((i, " ".join(parts)))
        if i < 160:
            labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, prose(rng, 3000))], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels + [(1, None), (None, 1)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.score(model, F.col("text")).alias("s")).collect()}
    assert all((got[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(240))
    assert all(got[i]["sentences"] == [n] for i, n in where.items())
    assert got[900]["score"] == got[901]["score"] == 0 and got[902]["score"] < 0.3


def greedy(pieces: set[bytes], word: bytes) -> int:
    at = n = 0
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(6)
    for alphabet, singles in ((b"ab", True), (b"abc", False)):
        word = lambda n: bytes(rng.choice(alphabet) for _ in range(n))
        pieces = {word(rng.randint(1, 6)) for _ in range(40)} | ({bytes([c]) for c in alphabet} if singles else set())
        automaton = token_counts.build_automaton(sorted(pieces))
        for _ in range(2000):
            w = word(rng.randint(1, 30))
            assert token_counts.count_pieces(automaton, w) == greedy(pieces, w), (pieces, w)


def test_piece_counts_of_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_counts.byte_level_pieces(path)
    texts = ["The cat  sat.\n", "", None, "é" * 5000, "a b a b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = df.select("i", token_counts.count_tokens(spark, pieces, F.col("text")).alias("c")).orderBy("i").select("c.*").collect()
    known = set(pieces)
    for t, r in zip(texts, out):
        words = (t or "").encode().split()
        assert tuple(r) == (len(words), sum(greedy(known, b" " + w) for w in words) if len(t or "") < 100 else r["n_tokens"])


def expected_counts(text: str | None):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen, covered = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if seen[w] > 1 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_and_verdicts(spark):
    rng = random.Random(7)
    texts = [prose(rng) for _ in range(80)] + ["a b a b a b a", "x\nx\n \n x\nx", "", None, "\x0b  ü# |", "same words again " * 60, "w " * 30000]
    texts += [prose(rng).replace(" ", "## ")]
    df = spark.createDataFrame([(i, t, "aa" if i % 9 else None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    out = {r["doc_id"]: r["rules"] for r in quality_rules.judge(df, ["doc_id"]).collect()}
    assert len(out) == len(texts)
    for i, t in enumerate(texts):
        r, want = out[i], expected_counts(t)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, i
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(out[i]["kept"] for i in range(80)) and not any(out[i]["kept"] for i in range(80, len(texts)))
    assert quality_rules.judge(df.limit(0), ["doc_id"]).count() == 0


def test_junk_is_rejected_where_a_source_is_full_of_it(spark):
    rng = random.Random(8)
    # made-up junk: words with signs in one source, single letters in the other
    junk = {"signs": lambda: prose(rng).replace(" ", "## "), "letters": lambda: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(90))}
    rows = [(f"{s} {i}", make() if i < 40 else prose(rng), "aa", s) for s, make in junk.items() for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.judge(df, ["doc_id"], prior=100).where("rules.kept").collect()}
    assert kept == {f"{s} {i}" for s in junk for i in range(40, 100)}


def test_one_more_text_does_not_change_the_law(spark):
    rng = random.Random(9)
    # made-up texts with a sign after some words: usual in one source, rare in the language
    signed = lambda every: " ".join(w + "#" * (i % every == 0) for i, w in enumerate(prose(rng).split()))
    plain = [(prose(rng), "aa", "plain") for _ in range(600)]
    signs = [(signed(8), "aa", "signs") for _ in range(201)]
    probe = (signed(3), "aa", "signs")

    def verdict(n: int) -> bool:
        rows = [(i, *r) for i, r in enumerate([probe, *signs[: n - 1], *plain])]
        df = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
        return quality_rules.judge(df, ["doc_id"]).where("doc_id = 0").first()["rules"]["kept"]

    assert verdict(199) == verdict(201)


def test_prior_is_the_share_of_good_texts():
    rng = np.random.default_rng(1)
    good, mixed = rng.normal(3, 1, 4000), np.concatenate([rng.normal(3, 1, 2400), rng.normal(-3, 1, 1600)])
    assert abs(quality_classifier.estimate_prior(good, mixed) - 0.6) < 0.06
