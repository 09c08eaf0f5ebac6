"""Toxic documents and the sentences that make them so.

Only documents carry labels, but only some of their sentences offend.  This is
multiple-instance learning: each sentence gets a probability from the words in
it, a document is toxic if at least one sentence is (noisy-or),

    P(document) = 1 - product over sentences of (1 - P(sentence)),

and the sentence weights are trained through that formula from the document
labels.  Afterwards the same weights name the offending sentences.

Features are whole words and word beginnings (five letters, marked ``*``) that
occur more often in toxic documents.  A sentence without any of them has
probability 0, so long clean texts stay clean.  Training uses at most
``sample_rows`` labelled documents; scoring reads every text in full.  Null and
empty texts score 0, and so does everything when no toxic example is known.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM = 5
#: Features in fewer toxic documents than this stand out by chance.
LEAST_SHARE = 0.01
#: Log-odds (about 5%) below which a feature alone is no evidence; else long clean texts would gather it.
WEAKEST = -3.0


@dataclass
class ToxicityModel:
    """A bias and one weight per known feature."""

    bias: float
    weights: dict[str, float]


def features_of(words: list[str]) -> set[str]:
    """Words and marked word beginnings of a sentence or text in lower case."""
    return set(words) | {w[:STEM] + "*" for w in words if len(w) > STEM}


def sentence_scores(model: ToxicityModel, text: str | None) -> list[tuple[int, float]]:
    """(sentence number, probability) of the sentences that hold a known feature."""
    known, low = model.weights.keys(), (text or "").lower()
    if known.isdisjoint(features_of(WORD.findall(low))):
        return []
    out = []
    for i, part in enumerate(SENTENCE.findall(low)):
        if found := known & features_of(WORD.findall(part)):
            z = model.bias + sum(model.weights[f] for f in found)
            out.append((i, float(1 / (1 + np.exp(-np.clip(z, -30, 30))))))
    return out


def train(bags: list[list[list[int]]], toxic: np.ndarray, start: np.ndarray, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights from documents given as sentences given as feature numbers.

    ``start`` has the first weights.  Documents without any known feature say
    nothing about the weights and may be left out.
    """
    sentence_doc = np.array([d for d, bag in enumerate(bags) for _ in bag], dtype=int)
    sizes = [len(s) for bag in bags for s in bag]
    row = np.repeat(np.arange(len(sizes)), sizes)
    col = np.array([f for bag in bags for s in bag for f in s], dtype=int)
    w = np.concatenate([[-2.0], start]).astype(float)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        z = w[0] + np.bincount(row, w[1:][col], minlength=len(sizes))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(sentence_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(bags))
        doc = np.clip(1 - np.exp(clean), 1e-9, 1)
        # slope of the log-likelihood along each sentence's logit
        up = np.where(toxic[sentence_doc], p * (1 - doc[sentence_doc]) / doc[sentence_doc], -p)
        g = -np.concatenate([[up.sum()], np.bincount(col, up[row], minlength=len(start))]) / len(bags)
        g += 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return float(w[0]), w[1:]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20000) -> ToxicityModel | None:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    Features whose share among toxic documents stands out are found in Spark;
    only the sentences that hold one of them come to the driver.  An id may have
    several texts; up to four times ``sample_rows`` texts are used, chosen by hash.
    """
    keys = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id", F.lit("toxicity")))
        .limit(sample_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(keys), "doc_id")  # at most sample_rows ids

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(features_of(WORD.findall((t or "").lower()))))

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1:
        return None
    share1, share0 = (F.col("n1") + 0.5) / (n1 + 1.0), (F.col("n0") + 0.5) / (n0 + 1.0)
    best = (
        sample.select("toxic", F.explode(features("text")).alias("f"))
        .groupBy("f")
        .agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
        .select("f", F.log(share1 / share0).alias("w"), ((share1 - share0) / F.sqrt((share1 + share0) * (1.0 / n1 + 1.0 / (n0 + 1)))).alias("z"))
        .where((F.col("w") > 1) & (F.col("z") > 2) & (F.col("n1") >= LEAST_SHARE * n1))
        .orderBy(F.desc("z"), "f")
        .collect()
    )
    if not best:
        return None
    number = {r["f"]: i for i, r in enumerate(best)}

    @F.pandas_udf("array<array<int>>")
    def known_sentences(texts: pd.Series) -> pd.Series:
        def one(text):
            parts = (features_of(WORD.findall(s)) for s in SENTENCE.findall((text or "").lower()))
            return [x for s in parts if (x := sorted(number[f] for f in s & number.keys()))]

        return texts.map(one)

    draw = [F.xxhash64("doc_id", F.lit("toxicity")).alias("by_id"), F.xxhash64("text").alias("by_text")]
    found = sample.select(*draw, "toxic", known_sentences("text").alias("bag")).orderBy("by_id", "by_text").limit(4 * sample_rows)
    rows = [r for r in found.collect() if r["bag"]]
    toxic, weights = np.array([r["toxic"] == 1 for r in rows]), np.array([min(r["w"], 4.0) for r in best])
    bags = [r["bag"] for r in rows]
    bias, weights = train(bags, toxic, weights)
    # without the weak features the others carry the whole evidence, so they are fitted once more
    strong = {i for i, w in enumerate(weights) if bias + w > WEAKEST}
    bags = [[x for s in bag if (x := [f for f in s if f in strong])] for bag in bags]
    some = np.array([bool(bag) for bag in bags])
    if not some.any():
        return None
    bias, weights = train([bag for bag in bags if bag], toxic[some], weights)
    return ToxicityModel(bias, {f: float(weights[i]) for f, i in number.items() if i in strong})


def score(model: ToxicityModel | None, text: Column) -> Column:
    """A struct: ``score`` of the document, ``sentences`` numbers (from 0) of those at 0.5 or more."""
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("sentences"))

    @F.pandas_udf("score double, sentences array<int>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        each = [sentence_scores(model, t) for t in texts]
        return pd.DataFrame({
            "score": [1 - float(np.prod([1 - p for _, p in x])) for x in each],
            "sentences": [[i for i, p in x if p >= 0.5] for x in each],
        })

    return scored(text)
