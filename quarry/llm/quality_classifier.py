"""Document quality by positive-unlabelled learning.

A set of trusted good documents and the unlabelled text itself are enough: no
example of bad text is used.  The classifier is a logistic model over shape
features of the whole text (symbols, capitals, repeated words and lines) and
minimises the non-negative unbiased risk

    prior * E_good[loss(+1)] + max(0, E_all[loss(-1)] - prior * E_good[loss(-1)])

where ``prior``, the share of good documents in the unlabelled text, is
estimated from the data: a first model separates good from unlabelled text,
and the smallest ratio of their upper score tails bounds the share.

Both samples are bounded (``sample_rows``, lowest hashes of the document id);
scoring reads every text in full.  A null text counts as empty; without any
trusted document every score is 0.5.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_by_value

ship_by_value(sys.modules[__name__])

SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]=+~^\\@_/", dtype=np.uint8)
N_FEATURES = 12


@dataclass
class QualityModel:
    """Standardisation, weights and the estimated share of good documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)))


def text_features(text: str | None) -> list[float]:
    """Shape of one whole text; shares are on a log scale so that rare signs still count."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    n, size = max(len(words), 1), max(len(data), 1)
    letters = max(int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()), 1)
    shares = [
        counts[SYMBOLS].sum() / size,
        counts[124] / size,
        counts[33] / size,
        counts[65:91].sum() / letters,
        counts[48:58].sum() / size,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        max(len(set(words)) / n, 0.5 / n) if n > 1 else 1.0,
        (counts[44] + counts[46]) / size,
    ]
    return [float(np.log1p(100 * x)) for x in shares] + [
        float(np.log1p(len(words))),
        min(len(data) / n, 40.0) / 10,
        float(len(words) == 0),
    ]


def _descend(size: int, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam with a fixed number of steps."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(good_scores: np.ndarray, all_scores: np.ndarray) -> float:
    """Share of good documents among all, from scores that separate the two samples.

    Above any threshold the unlabelled tail holds at least the good share of
    the good tail, so every ratio of tails is an upper bound; the tightest one
    wins, with a margin for the noise of small tails.
    """
    cuts = np.quantile(good_scores, np.linspace(0, 0.9, 91))
    good = 1 - np.searchsorted(np.sort(good_scores), cuts) / len(good_scores)
    both = 1 - np.searchsorted(np.sort(all_scores), cuts) / len(all_scores)
    margin = 2 * (np.sqrt(1 / len(good_scores)) + np.sqrt(1 / len(all_scores)))
    best = int(np.argmin((both + margin) / good))
    return float(np.clip(both[best] / good[best], 0.05, 0.98))


def train(good: np.ndarray, unlabelled: np.ndarray, steps: int = 600, ridge: float = 1e-3) -> QualityModel:
    """Fit on feature rows of trusted good and of unlabelled documents."""
    draw = np.random.default_rng(0)
    good, unlabelled = draw.permutation(good), draw.permutation(unlabelled)
    mean, scale = good.mean(axis=0), np.maximum(good.std(axis=0), 0.05)
    p, u = (np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)]) for x in (good, unlabelled))

    def bound(learn: int) -> float:
        """Separate good from unlabelled on one half, both weighted alike; compare tails on the other."""
        a, b = p[learn::2], u[learn::2]
        first = _descend(p.shape[1], lambda w: (_sigmoid(b @ w) @ b) / len(b) - (_sigmoid(-(a @ w)) @ a) / len(a) + ridge * w, steps // 2)
        return estimate_prior(p[1 - learn :: 2] @ first, u[1 - learn :: 2] @ first)

    prior = (bound(0) + bound(1)) / 2 if min(len(p), len(u)) > 1 else 0.5

    def risk_gradient(w):
        good_p, good_u = _sigmoid(p @ w), _sigmoid(u @ w)
        negative = np.mean(np.logaddexp(0, u @ w)) - prior * np.mean(np.logaddexp(0, p @ w))
        pull = (good_u @ u) / len(u) - prior * (good_p @ p) / len(p)
        if negative < 0:  # the model has started to fit noise: undo that part
            return -pull + ridge * w
        return -prior * ((1 - good_p) @ p) / len(p) + pull + ridge * w

    return QualityModel(mean, scale, _descend(p.shape[1], risk_gradient, steps), prior)


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), N_FEATURES)


def fit(docs: DataFrame, trusted: DataFrame, sample_rows: int = 20000) -> QualityModel | None:
    """Train on ``docs`` (doc_id, text) with the good ids in ``trusted`` (doc_id).

    At most ``sample_rows`` trusted and as many unlabelled documents are used:
    those with the lowest hashes of their id.  An id may have several texts; up to
    four times ``sample_rows`` texts are used, chosen by hash.
    """
    draw = F.xxhash64("doc_id", F.lit("quality"))
    good = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(draw).limit(sample_rows)
    other = docs.select("doc_id").where("doc_id is not null").orderBy(draw).limit(sample_rows).distinct()
    keys = good.withColumn("good", F.lit(1)).unionByName(other.withColumn("good", F.lit(0)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts)))

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(keys), "doc_id")  # at most 2 * sample_rows ids
        .select(draw.alias("by_id"), F.xxhash64("text").alias("by_text"), "good", features("text").alias("x"))
        .orderBy("by_id", "by_text", "good")
        .limit(4 * sample_rows)
        .collect()
    )
    sides = [np.array([r["x"] for r in rows if r["good"] == k], dtype=float) for k in (1, 0)]
    return train(*sides) if len(sides[0]) and len(sides[1]) else None


def score(model: QualityModel | None, text: Column) -> Column:
    """Probability between 0 and 1 that a text is good."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features(texts)))

    return scored(text)
