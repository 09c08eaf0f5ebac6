"""Column statistics with exact quartiles on built rows."""

import numpy as np
import pytest

from quarry.operators import profile


def test_quartiles_interpolate_over_present_values(spark):
    rng = np.random.default_rng(5)
    hot = np.where(rng.random(3001) < 0.4, 0.0, rng.integers(-50, 50, 3001)).tolist()
    rows = [(float(rng.lognormal()), v, 7 if i == 0 else None, None, float("nan") if i % 3 else v) for i, v in enumerate(hot)]
    df = spark.createDataFrame(rows, "wide double, hot double, one int, none double, gaps double").repartition(7)
    got = {r["column_name"]: r for r in profile.summary_stats(df).collect()}
    assert list(got) == df.columns
    for i, c in enumerate(df.columns):
        x = np.array([r[i] for r in rows if r[i] is not None and not np.isnan(r[i])], dtype=float)
        assert got[c]["cnt"] == len(x)
        if len(x):
            want = [x.mean(), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max()]
            assert [got[c][k] for k in ("mean", "min", "q1", "median", "q3", "max")] == pytest.approx(want)
        else:
            assert got[c]["median"] is None and got[c]["min"] is None
    assert [r["cnt"] for r in profile.summary_stats(df.limit(0)).collect()] == [0] * 5
