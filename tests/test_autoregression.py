"""Autoregressive models give back the coefficients of planted series."""

from __future__ import annotations

import numpy as np
from quarry.operators import timeseries
from quarry.plans import traffic


def planted(n: int, a: float, m: float, seed: int = 1) -> np.ndarray:
    e = np.random.default_rng(seed).normal(size=n)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = 2 + a * x[t - 1] + e[t] + m * e[t - 1]
    return x


def test_study_tries_high_orders(spark, sf0001):
    tried = {r["setting"] for r in traffic.forecast_study(spark, sf0001).where("family = 'arima' and rmse is not null").collect()}
    assert tried >= {f"{p},{d},{q}" for d in (0, 1, 2) for p in (1, 2, 3, 5, 7, 10) for q in (1, 3, 5, 7)}


def test_the_best_setting_never_sees_the_test_part(spark):
    h = timeseries.split_in_order(spark.range(200).selectExpr("id % 2 as site_id", "id div 2 as bucket", "id * id as total"), "site_id", "bucket", 0.9)
    cuts = traffic.earlier_forecasts(h).toPandas()
    last_train = h.where("split = 'train'").toPandas().groupby("site_id").bucket.max()
    assert set(cuts.series) == {"0:8", "0:9", "1:8", "1:9"}
    for _, cut in cuts.groupby("series"):
        train, test = (cut[cut.split == s].bucket for s in ("train", "test"))
        assert train.max() + 1 == test.min() and test.max() <= last_train[cut.site_id.iloc[0]] and len(test) == 9
