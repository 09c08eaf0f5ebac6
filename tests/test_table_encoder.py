"""Table encoder: what each role gives, saving, streams; and scoring of arriving flights."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from quarry.operators import table_encoder
from quarry.operators.table_encoder import TableEncoder, TableEncoderModel
from quarry.plans import crashes, traffic
from quarry.plans.flights import cancelled_flag, flights
from quarry.streaming import cancellation_scoring


@pytest.fixture(scope="module")
def frame(spark):
    rows = [("b", 1, "2-b", 6.0), ("a", 0, None, 1.0), ("a", 1, "2-b", None), (None, 0, "1-a", 3.0)] * 25
    return spark.createDataFrame(rows, "x string, hit int, y string, month double")


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_roles_give_their_columns(spark, frame, tmp_path, monkeypatch, most):
    steps = [("code", "x"), ("odds", "x"), ("code", "y"), ("rank", "y", ["2-b", "1-a"]), ("cycle", "month", 12), ("missing", "month")]
    TableEncoder(steps=steps, target="hit", strength=50.0).write().save(str(tmp_path / "encoder"))
    model = Pipeline(stages=[TableEncoder.load(str(tmp_path / "encoder"))]).fit(frame)
    model.write().save(str(tmp_path / "model"))
    monkeypatch.setattr(table_encoder, "BROADCAST_VALUES", most)
    model = PipelineModel.load(str(tmp_path / "model"))
    assert isinstance(model.stages[0], TableEncoderModel)
    new = spark.createDataFrame([("a", "1-a", 3.0), ("new", "zz", None), (None, None, 12.0)], "x string, y string, month double")
    got = {r.x: r for r in model.transform(new).collect()}
    assert [(got[k].x_code, got[k].y_code, got[k].y_rank, got[k].month_missing) for k in ("a", "new", None)] == [(0, 0, 1, 0), (-1, -1, None, 1), (-1, -1, None, 0)]
    odds = lambda share: pytest.approx(math.log(share / (1 - share)))
    assert got["a"].x_odds == odds(0.5) and got["new"].x_odds == odds(0.5) and got[None].x_odds == odds(25 / 75)
    assert got["a"].month_sin == pytest.approx(1) and got["new"].month_sin is None
    with pytest.raises(ValueError):
        TableEncoder(steps=[("guess", "x")]).fit(frame)


def test_one_list_encodes_flights_and_another_crashes(spark, sf0001):
    past = flights(spark, sf0001, True).withColumn("target", cancelled_flag())
    coded = TableEncoder(steps=[("code", "Tail_Number"), ("odds", "Origin"), ("clock", "DepTime"), ("day", "FlightDate"), ("flag", "Diverted")]).fit(past).transform(past)
    tails = sorted(r[0] for r in past.select("Tail_Number").distinct().collect() if r[0] is not None)
    assert all(r.Tail_Number_code == (tails.index(r.Tail_Number) if r.Tail_Number else -1) for r in coded.collect()) and coded.count() == past.count()
    reports = crashes.crashes(spark, sf0001).withColumn("target", crashes.injury_flag())
    coded = TableEncoder(steps=[("odds", "weather_condition"), ("rank", "damage", ["$500 OR LESS", "OVER $1,500"]), ("cycle", "crash_hour", 24)]).fit(reports).transform(reports)
    assert coded.count() == reports.count() and coded.where("weather_condition_odds is null").count() == 0


def test_scoring_resumes_and_ignores_later_flights(spark, sf0001, tmp_path):
    table, late = tmp_path / "flights.parquet", tmp_path / "late"
    raw = spark.read.parquet(f"{sf0001}/flights.parquet")
    raw.repartition(3).write.parquet(str(table))
    late.mkdir()
    last = sorted(table.glob("part-*"))[-1]
    model = cancellation_scoring.learn(flights(spark, sf0001, True).where("Month <= 4"))
    model.write().save(str(tmp_path / "model"))
    later = shutil.move(last, late / last.name)
    for _ in range(3):
        paths = [str(tmp_path / name) for name in ("model", "flights.parquet", "scored", "progress")]
        cancellation_scoring.start_scoring(spark, *paths, 1).awaitTermination()
        if (late / last.name).exists():
            shutil.move(later, last)
    new = raw.where("Month > 4")
    want = sorted(map(str, cancellation_scoring.score(model, new).select(*cancellation_scoring.COPIED, "cancelled", F.round("probability", 9)).collect()))
    scored = spark.read.parquet(str(tmp_path / "scored"))
    assert sorted(map(str, scored.select(*cancellation_scoring.COPIED, "cancelled", F.round("probability", 9)).collect())) == want
    assert len(want) == new.count() and scored.where("probability is null or probability < 0 or probability > 1").count() == 0


def test_prepared_series_of_flat_short_and_gappy_sites(spark):
    rows = [(1, 30 * i, 5) for i in range(40)] + [(2, 30 * i, i) for i in range(14)] + [(3, 90 * i, i) for i in range(15)] + [(4, 45 * i, i * i) for i in range(60)]
    frame = spark.createDataFrame(rows, "site_id long, minute int, Total long").withColumn("t", F.timestamp_seconds(F.lit(1_700_000_000 // 1800 * 1800) + F.col("minute") * 60))
    got = traffic.prepared_series(frame).orderBy("t").collect()
    flat, single, rising = ([r for r in got if r.site_id == s] for s in (1, 3, 4))
    assert len(flat) == 26 and {r.scaled for r in flat} == {0.0} and sum(r.split == "train" for r in flat) == 23
    assert [(r.smoothed, r.scaled, r.split) for r in single] == [(7.0, None, "test")] and not [r for r in got if r.site_id == 2]
    train = [r.scaled for r in rising if r.split == "train"]
    assert sum(train) == pytest.approx(0, abs=1e-9) and sum(x * x for x in train) / len(train) == pytest.approx(1)
