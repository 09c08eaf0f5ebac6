"""Severity scoring: who is scored, what chances depend on, and how well they order crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import severity
from quarry.plans.crashes import crashes


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return severity.dated_crashes(crashes(spark, sf001)).cache()


@pytest.fixture(scope="module")
def model(rows):
    return severity.learn(rows.where("split = 'train'"))


def test_later_crashes_are_scored_once(spark, sf001, rows):
    out = severity.crash_severity_scoring(spark, sf001).toPandas()
    n = rows.count()
    assert len(out) == n - int(0.7 * n) and out.crash_record_id.is_unique
    chances = out[list(severity.CLASSES.values())]
    assert chances.min().min() >= 0 and (chances.sum(axis=1) - 1).abs().max() < 1e-6
    assert (out.predicted == chances.idxmax(axis=1).map({v: k for k, v in severity.CLASSES.items()})).all()
    assert rows.where("split = 'train'").agg(F.max("at")).first()[0] <= rows.where("split = 'test'").agg(F.min("at")).first()[0]


def test_hurt_crashes_tend_to_score_lower_chances_of_none(rows, model):
    out = severity.score(model, rows.where("split = 'test'")).toPandas()
    none = out.severity == "NO INDICATION OF INJURY"
    ranks = out.p_none.rank()
    below = (ranks[none].sum() - none.sum() * (none.sum() + 1) / 2) / (none.sum() * (~none).sum())
    assert below > 0.55


def test_recorded_injuries_do_not_matter(spark, sf001, rows, model):
    raw = crashes(spark, sf001)
    later = [r[0] for r in rows.where("split = 'test'").select("crash_record_id").limit(50).collect()]
    changed = raw.where(F.col("crash_record_id").isin(later)).withColumns({"most_severe_injury": F.lit(" fatal "), "injuries_total": F.lit(9.0), "crash_type": F.lit("x")})
    score = lambda df: {r.crash_record_id: r for r in severity.score(model, df).collect()}
    before, after = score(rows.where("split = 'test'")), score(severity.dated_crashes(changed))
    assert set(after) == set(later) and all(r.severity == "FATAL" and r.p_none == pytest.approx(before[k].p_none) for k, r in after.items())


def test_a_class_without_earlier_crashes_gets_no_chance(rows):
    model = severity.learn(rows.where("split = 'train' and label in (0, 2)"))
    out = severity.score(model, rows.where("split = 'test'"))
    assert out.where("p_major > 0 or p_fatal > 0 or p_not_evident > 0.05").count() == 0
    matrix = severity.confusion(out).toPandas()
    assert len(matrix) == 5 and matrix.drop(columns="severity").to_numpy().sum() == out.count()
