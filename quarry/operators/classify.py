"""Classifiers.

Naive Bayes models are closed forms: one grouped aggregate gives the class
statistics, which are model-sized and become a prediction expression.
Logistic regression, trees, boosting and perceptrons are MLlib estimators on an
assembled feature vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _argmax(scores: dict, classes: Sequence) -> Column:
    """Class with the largest score; ties go to the earlier (smaller) class."""
    best_cls = F.lit(classes[0])
    best = scores[classes[0]]
    for c in classes[1:]:
        take = scores[c] > best
        best_cls = F.when(take, F.lit(c)).otherwise(best_cls)
        best = F.greatest(best, scores[c])
    return best_cls


def _posterior(scores: dict, positive) -> Column:
    """Probability of ``positive`` from joint log-likelihoods (log-sum-exp)."""
    top = F.greatest(*scores.values()) if len(scores) > 1 else list(scores.values())[0]
    total = sum((F.exp(s - top) for s in scores.values()), F.lit(0.0))
    return F.exp(scores[positive] - top) / total


class GaussianNB:
    """Priors, class means and population variances plus 1e-9 times the
    largest feature variance."""

    def __init__(self, features: Sequence[str], target: str, smoothing: float = 1e-9):
        self.features, self.target, self.smoothing = list(features), target, smoothing

    def fit(self, train: DataFrame) -> "GaussianNB":
        fs = self.features
        overall = train.agg(*[F.var_pop(c).alias(c) for c in fs]).collect()[0]
        eps = self.smoothing * max(overall[c] or 0.0 for c in fs)
        rows = train.groupBy(self.target).agg(
            F.count(F.lit(1)).alias("_n"),
            *[x for c in fs for x in (F.avg(c).alias(f"{c}__m"), F.var_pop(c).alias(f"{c}__v"))],
        ).collect()
        n = sum(r["_n"] for r in rows)
        self.classes = sorted(r[self.target] for r in rows)
        self.stats = {
            r[self.target]: {
                "prior": r["_n"] / n,
                "mean": [r[f"{c}__m"] for c in fs],
                "var": [r[f"{c}__v"] + eps for c in fs],
            }
            for r in rows
        }
        return self

    def joint_log_likelihood(self) -> dict:
        out = {}
        for k in self.classes:
            s = self.stats[k]
            const = math.log(s["prior"]) - 0.5 * sum(math.log(2 * math.pi * v) for v in s["var"])
            expr = F.lit(const)
            for c, m, v in zip(self.features, s["mean"], s["var"]):
                expr = expr - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v)
            out[k] = expr
        return out

    def transform(self, df: DataFrame, positive=1) -> DataFrame:
        jll = self.joint_log_likelihood()
        return df.withColumn("prediction", _argmax(jll, self.classes).cast("int")).withColumn(
            "score", _posterior(jll, positive).cast("double") if positive in jll else F.lit(0.0)
        )


class MultinomialNB:
    """Smoothed per-class feature shares; unsmoothed class priors.  Negative
    feature values are an error."""

    def __init__(self, features: Sequence[str], target: str, alpha: float = 1.0):
        self.features, self.target, self.alpha = list(features), target, alpha

    def fit(self, train: DataFrame) -> "MultinomialNB":
        fs = self.features
        lowest = train.agg(F.least(*[F.min(c) for c in fs]).alias("m")).collect()[0]["m"]
        if lowest is not None and lowest < 0:
            raise ValueError("multinomial naive Bayes needs non-negative features")
        rows = train.groupBy(self.target).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in fs]).collect()
        n = sum(r["_n"] for r in rows)
        self.classes = sorted(r[self.target] for r in rows)
        self.stats = {}
        for r in rows:
            total = sum(r[c] for c in fs) + self.alpha * len(fs)
            self.stats[r[self.target]] = {
                "prior": math.log(r["_n"] / n),
                "logp": [math.log((r[c] + self.alpha) / total) for c in fs],
            }
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        jll = {}
        for k in self.classes:
            expr = F.lit(self.stats[k]["prior"])
            for c, lp in zip(self.features, self.stats[k]["logp"]):
                expr = expr + F.col(c) * F.lit(lp)
            jll[k] = expr
        negative = F.least(*[F.col(c) for c in self.features]) < 0
        failed = F.raise_error(F.lit("multinomial naive Bayes needs non-negative features")).cast("int")
        return df.withColumn("prediction", F.when(negative, failed).otherwise(_argmax(jll, self.classes).cast("int")))


class BernoulliNB:
    """Features binarised at > 0; smoothed feature probabilities per class."""

    def __init__(self, features: Sequence[str], target: str, alpha: float = 1.0, threshold: float = 0.0):
        self.features, self.target, self.alpha, self.threshold = list(features), target, alpha, threshold

    def fit(self, train: DataFrame) -> "BernoulliNB":
        fs = self.features
        rows = train.groupBy(self.target).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c) > self.threshold).alias(c) for c in fs]
        ).collect()
        n = sum(r["_n"] for r in rows)
        self.classes = sorted(r[self.target] for r in rows)
        self.stats = {
            r[self.target]: {
                "prior": math.log(r["_n"] / n),
                "p": [(r[c] + self.alpha) / (r["_n"] + 2 * self.alpha) for c in fs],
            }
            for r in rows
        }
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        jll = {}
        for k in self.classes:
            expr = F.lit(self.stats[k]["prior"])
            for c, p in zip(self.features, self.stats[k]["p"]):
                b = (F.col(c) > self.threshold).cast("double")
                expr = expr + b * F.lit(math.log(p)) + (F.lit(1.0) - b) * F.lit(math.log(1 - p))
            jll[k] = expr
        return df.withColumn("prediction", _argmax(jll, self.classes).cast("int"))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def probability_of(col: str = "probability", index: int = 1) -> Column:
    return vector_to_array(F.col(col))[index]


def logistic_regression(train: DataFrame, features: Sequence[str], target: str, penalty: str = "l2", C: float = 1.0, max_iter: int = 500):
    """Logistic regression with inverse strength C: regParam = 1 / (C n) turns
    MLlib's averaged loss into the summed loss that C scales."""
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features", labelCol=target, maxIter=max_iter, regParam=1.0 / (C * n),
        elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False, tol=1e-8,
    )
    return lr.fit(assemble(train, features).withColumn(target, F.col(target).cast("double")))


def decision_tree(train: DataFrame, features: Sequence[str], target: str, criterion: str = "gini", depth: int = 5, seed: int = 42):
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=target, impurity=criterion, maxDepth=depth, maxBins=64, seed=seed)
    return dt.fit(assemble(train, features).withColumn(target, F.col(target).cast("double")))


def gradient_boosting(train: DataFrame, features: Sequence[str], target: str, trees: int = 50, depth: int = 3, seed: int = 42):
    gbt = GBTClassifier(featuresCol="features", labelCol=target, maxIter=trees, maxDepth=depth, lossType="logistic", seed=seed)
    return gbt.fit(assemble(train, features).withColumn(target, F.col(target).cast("double")))


def mlp(train: DataFrame, features: Sequence[str], target: str, hidden: Sequence[int] = (16,), rate: float = 0.5, max_iter: int = 500, seed: int = 42):
    """Sigmoid hidden layers trained by gradient descent at a constant rate."""
    n_classes = 2
    layers = [len(features), *hidden, n_classes]
    est = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol=target, layers=layers, solver="gd", stepSize=rate, maxIter=max_iter, seed=seed, tol=1e-9
    )
    return est.fit(assemble(train, features).withColumn(target, F.col(target).cast("double")))


def predict(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply an MLlib model; returns the input columns plus prediction (int)
    and probability of class 1."""
    out = model.transform(assemble(df, features))
    return out.select(
        *df.columns, F.col("prediction").cast("int").alias("prediction"), probability_of().alias("probability")
    )
