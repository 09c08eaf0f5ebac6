"""Searches over tree depths grow one tree for each criterion and set of rows."""

from __future__ import annotations

import pytest
from pyspark.ml import Estimator

from quarry.plans import studies


@pytest.fixture
def fits(monkeypatch):
    grown, fit = [], Estimator.fit
    monkeypatch.setattr(Estimator, "fit", lambda self, *a: grown.append(type(self).__name__) or fit(self, *a))
    return grown


def test_cross_validation_fits_once_per_fold_and_criterion(spark, sf0001, fits):
    out = studies.cross_validate(spark, sf0001).collect()
    assert len(out) == 20 and sum(r["is_best"] for r in out) == 1
    assert fits == ["DecisionTreeClassifier"] * 10
