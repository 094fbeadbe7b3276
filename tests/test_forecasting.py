"""Forecasters on planted daily and weekly patterns."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.operators import forecast
from dockcast.operators.boosting import Booster, BoostParams, fit, fit_each
from dockcast.operators.seasonal import fit_predict


def _planted(n_days=28, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(0, n_days * 86400, 600, dtype=np.float64) + 1_706_745_600
    hour = (t % 86400) / 3600
    dow = ((t // 86400) + 3) % 7
    y = 10 + 6 * np.sin(2 * np.pi * hour / 24) + 4 * (dow >= 5) + rng.normal(0, 1, len(t))
    return t, y, hour, dow


def test_booster_recovers_a_planted_pattern_and_beats_the_mean():
    t, y, hour, dow = _planted()
    x = np.column_stack([np.floor(hour), (t % 3600) // 60, dow, np.full(len(t), 2), np.zeros(len(t))])
    split = int(len(t) * 0.75)
    model = fit(x[:split], y[:split])
    mae = np.abs(model.predict(x[split:]) - y[split:]).mean()
    base = np.abs(y[:split].mean() - y[split:]).mean()
    assert mae < 0.5 * base
    again = Booster.from_bytes(model.to_bytes()).predict(x[split:])
    assert np.array_equal(again, model.predict(x[split:]))
    assert np.array_equal(fit(x[:split], y[:split]).predict(x[split:]), model.predict(x[split:]))


def test_seasonal_interval_contains_about_eighty_percent():
    t, y, _, _ = _planted(n_days=35, seed=1)
    split = len(t) - 7 * 144
    yhat, lo, hi = fit_predict(t[:split], y[:split], t[split:])
    assert np.all(lo <= yhat) and np.all(yhat <= hi)
    inside = np.mean((y[split:] >= lo) & (y[split:] <= hi))
    assert 0.7 <= inside <= 0.9
    assert np.abs(yhat - y[split:]).mean() < 0.5 * np.abs(y[:split].mean() - y[split:]).mean()


def test_grouped_forecast_per_station(spark):
    t, y, _, _ = _planted(n_days=14)
    rows = [(1, datetime.fromtimestamp(a, tz=timezone.utc).replace(tzinfo=None), int(round(b)))
            for a, b in zip(t, y)]
    rows += [(2, datetime(2024, 2, 1), 3)]
    gold = spark.createDataFrame(rows, "station_id bigint, ts timestamp, bikes bigint")
    target = datetime(2024, 2, 20, 12, tzinfo=timezone.utc)
    out = forecast.seasonal_forecast(gold, [target, target + timedelta(hours=6)]).collect()
    assert sorted((r["station_id"], r["ds"]) for r in out) == [
        (1, datetime(2024, 2, 20, 12)), (1, datetime(2024, 2, 20, 18))]
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in out)


def test_boosted_per_station_training_and_scoring(spark):
    t, y, hour, dow = _planted(n_days=21)
    ts = [datetime.fromtimestamp(a, tz=timezone.utc).replace(tzinfo=None) for a in t]
    rows = [(s, d, float(b + 5 * s), int(h), int(d.minute), int(w), 2, 0, i < len(t) * 0.75)
            for s in (1, 2) for i, (d, b, h, w) in enumerate(zip(ts, y, hour, dow))]
    featured = spark.createDataFrame(rows, "station_id bigint, ts timestamp, bikes double, hour int, minute int, "
                                           "day_of_week int, month int, is_holiday int, is_train boolean")
    trained = forecast.train_boosted(featured).cache()
    metrics = {r["station_id"]: r for r in trained.collect()}
    assert set(metrics) == {1, 2}
    assert all(m["test_mae"] < 1.5 for m in metrics.values())
    scored = forecast.score_boosted(featured.where(~F.col("is_train")), trained)
    assert scored.count() == featured.where(~F.col("is_train")).count()
    checked = {r["station_id"]: r["can_predict"] for r in forecast.prediction_check(featured, trained).collect()}
    assert checked == {1: True, 2: True}


def test_interval_coverage_on_held_out_days_of_the_packaged_data(spark, data_root):
    from datetime import timedelta as td

    from dockcast.plans.series_reports import gold

    g = gold(spark, f"{data_root}/sf0.01")
    for day in (12, 20):
        cut = datetime(2024, 3, day, tzinfo=timezone.utc)
        targets = [cut + td(minutes=10 * i) for i in range(288)]
        fc = forecast.seasonal_forecast(g.where(F.col("ts") < F.lit(cut)), targets)
        joined = fc.join(g.withColumnRenamed("ts", "ds"), ["station_id", "ds"])
        inside = (F.col("bikes") >= F.col("yhat_lower")) & (F.col("bikes") <= F.col("yhat_upper"))
        row = joined.agg(F.avg(inside.cast("double")).alias("coverage"), F.count(F.lit(1)).alias("n")).first()
        assert row["n"] > 500
        assert 0.72 <= row["coverage"] <= 0.9


def test_training_then_scoring_with_stored_models(spark, data_root, scratch):
    from dockcast.plans import model_jobs

    data_dir = f"{data_root}/sf0.001"
    now = datetime(2024, 3, 31, tzinfo=timezone.utc)
    aliases = model_jobs.training_job(spark, data_dir, now, work_dir=f"{scratch}/job")
    champions = {r["station_id"]: r["version"] for r in aliases.where(F.col("alias") == "Champion").collect()}
    scored = model_jobs.score_champions(spark, data_dir, now, table_dir=f"{scratch}/predictions",
                                        models_path=f"{scratch}/job/models", registry_dir=f"{scratch}/job/registry")
    rows = scored.collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r["station_id"], []).append(r)
    assert by_station, "the job promotes at least one Champion with a stored model"
    for sid, rs in by_station.items():
        assert len(rs) == 144 and {r["model_version"] for r in rs} == {champions[sid]}
        assert all(np.isfinite(r["bikes"]) for r in rs)


def test_rescoring_puts_contenders_on_one_period(spark):
    t, y, hour, dow = _planted(n_days=21)
    ts = [datetime.fromtimestamp(a, tz=timezone.utc).replace(tzinfo=None) for a in t]
    rows = [(1, d, float(b), int(h), int(d.minute), int(w), 2, 0) for d, b, h, w in zip(ts, y, hour, dow)]
    featured = spark.createDataFrame(rows, "station_id bigint, ts timestamp, bikes double, hour int, minute int, "
                                           "day_of_week int, month int, is_holiday int")
    common = datetime(2024, 2, 15, tzinfo=timezone.utc)
    contenders = spark.createDataFrame(
        [(1, "Baseline", "1", "baseline", datetime(2024, 2, 10), 9.0),
         (1, "Challenger", "2", "gbt", datetime(2024, 2, 20), 1.0),
         (1, "Champion", "3", "seasonal", None, 2.0)],
        "station_id bigint, alias string, version string, kind string, cutoff timestamp, stored_test_mae double")
    out = {r["alias"]: r for r in forecast.rescore(featured, contenders, common).collect()}
    assert {r["n_test"] for r in out.values()} == {sum(d > datetime(2024, 2, 15) for d in ts)}
    assert out["Baseline"]["train_end"] == datetime(2024, 2, 10)
    assert out["Challenger"]["train_end"] == datetime(2024, 2, 15)
    assert out["Champion"]["train_end"] == datetime(2024, 2, 15)
    assert out["Challenger"]["test_mae"] < out["Baseline"]["test_mae"]
    assert out["Champion"]["test_mae"] < out["Baseline"]["test_mae"]


def test_ensembles_fitted_side_by_side_equal_single_ones():
    rng = np.random.default_rng(3)
    x = np.stack([rng.integers(0, 24, 3000), rng.integers(0, 7, 3000)], axis=1).astype(float)
    y = np.round(x[:, 0] + 3 * (x[:, 1] > 4) + rng.normal(0, 1, 3000))
    chosen = np.arange(3000) < np.array([[40], [900], [3000]])
    models = fit_each(x, y, chosen)
    assert [m.to_bytes() for m in models] == [fit(x[rows], y[rows]).to_bytes() for rows in chosen]
    short = fit(x, y, BoostParams(n_trees=30))
    assert np.array_equal(models[2].first_trees(30).predict(x), short.predict(x))


@pytest.mark.parametrize("depth", [0, 1, 4, 6, 7])
def test_rows_get_the_leaf_that_each_tree_leads_them_to(depth):
    rng = np.random.default_rng(depth)
    x = np.column_stack((rng.integers(0, 24, 600), rng.integers(0, 2, 600), rng.normal(size=600))).astype(float)
    model = fit(x, 3 * x[:, 0] + rng.normal(size=600), BoostParams(n_trees=5, max_depth=depth))
    asked = np.concatenate((x[:50], [[np.nan, 1, 0], [99, np.nan, np.inf], [-99, 5, -np.inf]]))

    def walked(row):
        total = model.base
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            node = 0
            while feature[node] >= 0:
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node]
        return total

    assert np.array_equal(model.predict(asked), [walked(row) for row in asked])
