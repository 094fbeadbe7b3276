"""Walk-forward tests and choice of settings, on made-up series and the packaged tables."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dockcast.operators import evaluation
from dockcast.operators.boosting import BoostParams
from dockcast.plans import evaluation_reports
from dockcast.plans.series_reports import gold

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
SCHEMA = "station_id bigint, ts timestamp, bikes bigint, hour int, minute int, day_of_week int, month int, is_holiday int"


def hours(station, first, last, bikes):
    times = [START + timedelta(hours=h) for h in range(first, last)]
    return [(station, t, bikes(t), t.hour, 0, t.weekday(), 3, 0) for t in times]


@pytest.fixture(scope="module")
def series(spark):
    """One regular station, one that starts late, one that ends early."""
    rows = hours(1, 0, 240, lambda t: 20 if t.hour < 8 else 5) + hours(2, 170, 240, lambda t: 3) + hours(3, 0, 100, lambda t: 4)
    return spark.createDataFrame(rows, SCHEMA)


def test_later_rows_never_influence_a_forecast(series):
    origins = [START + timedelta(days=d) for d in (7, 8, 9)]
    changed = series.withColumn("bikes", F.when(F.col("ts") > F.lit(origins[1]), 999).otherwise(F.col("bikes")))
    models = [{(r["station_id"], r["origin"]): bytes(r["model"]) for r in evaluation.models_by_origin(s, origins).collect()} for s in (series, changed)]
    early = [k for k in models[0] if k[1] <= origins[1].replace(tzinfo=None)]
    assert len(early) == 5 and all(models[0][k] == models[1][k] for k in early)
    assert any(models[0][k] != models[1][k] for k in models[0])


def test_walk_forward_rows_and_laws(series):
    origins = [START + timedelta(days=d) for d in (7, 8, 9)]
    found = {(r["station_id"], r["origin"].day): r for r in evaluation.walk_forward(series, origins).collect()}
    assert set(found) == {(1, 11), (1, 12), (1, 13), (2, 12), (2, 13)}
    assert found[1, 11]["fresh_mae"] == found[1, 11]["frozen_mae"]
    assert found[1, 12]["n_test"] == 24 and found[1, 12]["n_train"] == 193
    assert found[1, 12]["fresh_mae"] < 1 < found[1, 12]["mean_mae"]
    assert found[2, 12]["frozen_mae"] is None


def test_choice_of_settings_ignores_test_rows(series):
    hour = F.floor((F.unix_seconds("ts") - int(START.timestamp())) / 3600)
    parted = series.withColumn("part", F.when(hour < 120, "fit").when(hour < 170, "valid").otherwise("test"))
    untuned = BoostParams(max_depth=1, learning_rate=0.1, n_trees=2)
    candidates = [BoostParams(max_depth=1, learning_rate=0.1, n_trees=1), BoostParams(max_depth=3, learning_rate=0.3, n_trees=40), untuned]
    changed = parted.withColumn("bikes", F.when(F.col("part") == "test", 0).otherwise(F.col("bikes")))
    first, second = ({r["station_id"]: r for r in evaluation.tuned(p, candidates, untuned).collect()} for p in (parted, changed))
    assert set(first) == {1, 3}
    assert (first[1]["depth"], first[1]["trees"]) == (3, 40) and first[1]["valid_mae"] < first[1]["untuned_valid_mae"]
    assert first[1]["test_mae"] < 1 < second[1]["test_mae"]
    for c in ("depth", "learning_rate", "trees", "valid_mae", "model"):
        assert first[1][c] == second[1][c]
    alone = first[3]
    assert (alone["depth"], alone["trees"], alone["valid_mae"], alone["untuned_valid_mae"], alone["test_mae"]) == (1, 2, None, None, None)
    assert (alone["n_fit"], alone["n_valid"], alone["n_test"]) == (100, 0, 0)


def test_quality_on_the_packaged_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    rows = evaluation_reports.walk_forward_backtest(spark, data_dir, evaluation_reports.ORIGINS[::5]).collect()
    assert sum(r["fresh_mae"] * r["n_test"] for r in rows) < 0.6 * sum(r["mean_mae"] * r["n_test"] for r in rows)

    cutoff = datetime(2024, 3, 17, tzinfo=timezone.utc)
    series = gold(spark, data_dir)
    means = series.where(F.col("ts") <= F.lit(cutoff)).groupBy("station_id").agg(F.avg("bikes").alias("mean"))
    errors = {r[0]: r[1] for r in series.where(F.col("ts") > F.lit(cutoff)).join(means, "station_id")
              .groupBy("station_id").agg(F.avg(F.abs(F.col("bikes") - F.col("mean")))).collect()}
    tuned = evaluation_reports.tune_boosted_models(spark, data_dir, work_dir=scratch).where("n_fit >= 500").collect()
    assert tuned and sum(r["test_mae"] < errors[r["station_id"]] for r in tuned) >= 0.8 * len(tuned)
    assert all(r["valid_mae"] <= r["untuned_valid_mae"] for r in tuned)
    recorded = spark.read.parquet(f"{scratch}/registry/model_runs").where("artifact like '%depth=%'")
    assert recorded.join(spark.read.parquet(f"{scratch}/models"), "run_id").count() >= len(tuned)
    with_neighbours = evaluation_reports.neighbour_boosted_models(spark, data_dir).where("n_train >= 500").collect()
    for kind in ("calendar", "neighbour"):
        assert sum(r[f"{kind}_test_mae"] < errors[r["station_id"]] for r in with_neighbours) >= 0.8 * len(with_neighbours)
