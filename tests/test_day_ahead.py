"""Day-ahead traffic forecasts: their laws on small series, and their error on the given ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import traffic

START = dt.datetime(2024, 1, 1)


def series(spark, readings):
    return spark.createDataFrame([(s, START + dt.timedelta(hours=h), v) for s, h, v in readings], "site_id long, t timestamp_ntz, Total long")


def test_weekdays_repeat_and_gaps_are_filled(spark):
    # three weeks with one reading at noon: ten times the weekday's number; a site with a single reading
    rows = [(1, 24 * d + 12, 10 * (d % 7)) for d in range(21)] + [(2, 5, 7)]
    out = traffic.day_ahead_forecasts(series(spark, rows)).collect()
    noon = {r.t.date(): r for r in out if r.site_id == 1 and r.t.hour == 12 and r.t.minute == 0}
    assert len(noon) == 8 and all(abs(r.forecast - 10 * r.t.weekday()) < 1e-3 for r in noon.values())
    assert [noon[d].actual for d in sorted(noon)] == [0, 10, 20, 30, 40, 50, 60, None]
    alone = [r for r in out if r.site_id == 2]
    assert len(alone) == 48 and {r.t.date() for r in alone} == {dt.date(2024, 1, 2)} and {r.forecast for r in alone} == {7.0}
    assert len(out) == 9 * 48 and all(r.forecast is not None and r.forecast >= 0 for r in out)


def test_later_readings_change_no_forecast(spark):
    rows = [(1, h, (h * 37) % 101) for h in range(24 * 20)]
    changed = [(s, h, v if h < 24 * 16 else 5000) for s, h, v in rows]
    first, second = ({r.t: r.forecast for r in traffic.day_ahead_forecasts(series(spark, x)).collect()} for x in (rows, changed))
    midnight = START + dt.timedelta(days=16)
    assert all(second[t] == f for t, f in first.items() if t <= midnight + dt.timedelta(hours=23, minutes=30))
    assert first != second


def test_error_is_below_that_of_last_week(spark, sf001):
    out = traffic.traffic_day_ahead(spark, sf001)
    half_hours = traffic.traffic_series(spark, sf001).groupBy("site_id", F.window("t", "30 minutes").start.alias("u")).agg(F.avg("Total").alias("before"))
    pairs = out.where("actual is not null").withColumn("u", F.expr("t - interval 7 days")).join(half_hours, ["site_id", "u"])
    error = pairs.agg(F.count("*").alias("n"), F.avg(F.expr("power(actual - forecast, 2)")).alias("own"), F.avg(F.expr("power(actual - before, 2)")).alias("last_week")).first()
    assert error.n >= 300 and error.own < error.last_week
    assert out.groupBy("site_id", "t").count().where("count > 1").count() == 0
