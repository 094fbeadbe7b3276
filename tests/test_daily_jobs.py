"""The daily jobs on shared tables, over successive days of made-up readings."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dockcast.operators import forecast
from dockcast.plans import daily_jobs

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
READINGS = "station_id bigint, observed_at timestamp, bikes bigint, spot boolean, ingestion_time timestamp"


@pytest.fixture(scope="module")
def feed(spark):
    """Three stations, one of them too new to be trained; every reading arrives an hour late."""
    rows = []
    for station, first in ((1, 0), (2, 0), (3, 19)):
        for hour in range(first * 24, 23 * 24):
            seen = START + timedelta(hours=hour)
            rows.append((station, seen, 10 * station + (5 if seen.hour < 12 else 0), True, seen + timedelta(hours=1)))
    calendar = spark.createDataFrame([("HU", START.date(), "day")], "country string, holiday_date date, holiday_name string")
    return spark.createDataFrame(rows, READINGS), calendar


def registry_rows(spark, tables, name):
    return spark.read.parquet(tables.path(f"registry/{name}")).collect()


def test_three_days_continue_from_each_other(spark, feed, scratch):
    readings, calendar = feed
    tables = daily_jobs.JobTables(scratch)
    for day in (20, 21, 22):
        now = START + timedelta(days=day)
        monitored = daily_jobs.run_day(spark, readings, calendar, tables, now, target="development", force_promotion=True)
        assert monitored.agg(F.max("ts")).first()[0] < now.replace(tzinfo=None)
    runs = registry_rows(spark, tables, "model_runs")
    assert sorted((r["station_id"], r["kind"]) for r in runs) == sorted([(s, "baseline") for s in (1, 2)] + [(s, "gbt") for s in (1, 2)] * 3)
    versions = registry_rows(spark, tables, "model_versions")
    assert sorted((v["station_id"], v["version"]) for v in versions) == [(s, str(v)) for s in (1, 2) for v in range(1, 5)]
    assert all(v["can_predict"] for v in versions if v["version"] != "1")
    aliases = {(a["station_id"], a["alias"]): a["version"] for a in registry_rows(spark, tables, "model_aliases")}
    assert aliases == {(s, a): v for s in (1, 2) for a, v in (("Baseline", "1"), ("Challenger", "4"), ("Champion", "4"))}

    daily_jobs.ingest_readings(spark, readings, tables)
    final = daily_jobs.monitor(spark, tables)
    assert final.count() == readings.count()
    scored = final.where("prediction is not null")
    by_version = {r["model_version"]: r["day"] for r in scored.groupBy("model_version").agg(F.min("prediction_date").alias("day")).collect()}
    assert by_version == {v: (START + timedelta(days=18 + int(v))).replace(tzinfo=None) for v in "234"}
    assert scored.where(F.abs(F.col("prediction") - F.col("bikes")) > 1).isEmpty()
    assert spark.read.parquet(tables.path("monitoring/changes_v3_v4")).where("change_type = 'insert'").count() > 0
    assert spark.read.parquet(tables.path("monitoring/quality")).count() > 0


def test_repeated_run_records_nothing_twice_and_parameters_count(spark, feed, scratch):
    readings, calendar = feed
    tables = daily_jobs.JobTables(scratch)
    now = START + timedelta(days=20)
    daily_jobs.ingest_readings(spark, readings, tables, now)
    for _ in range(2):
        daily_jobs.train(spark, calendar, tables, now, "2024-03-10", [1], "development", True)
    runs = registry_rows(spark, tables, "model_runs")
    assert [(r["station_id"], r["kind"]) for r in sorted(runs, key=lambda r: r["kind"])] == [(1, "baseline"), (1, "gbt")]
    assert {r["cutoff"] for r in runs} == {datetime(2024, 3, 10)}
    assert len(registry_rows(spark, tables, "model_versions")) == 2
    daily_jobs.train(spark, calendar, tables, now + timedelta(hours=1), "2024-03-10", [1], "development", True, force_baseline=True)
    assert sum(r["kind"] == "baseline" for r in registry_rows(spark, tables, "model_runs")) == 2


def test_champions_without_a_stored_model_are_reported(spark, feed, scratch):
    readings, calendar = feed
    tables = daily_jobs.JobTables(scratch)
    now = START + timedelta(days=20)
    daily_jobs.ingest_readings(spark, readings, tables, now)
    daily_jobs.train(spark, calendar, tables, now, target="development", force_promotion=True)
    reg = tables.registry(spark)
    reg.upsert_aliases(spark, spark.createDataFrame([(9, "Champion", "1", now)], "station_id bigint, alias string, version string, set_at timestamp"))
    assert [tuple(r) for r in daily_jobs.score(spark, calendar, tables, now).collect()] == [(9, "1")]
    assert {r[0] for r in tables.predictions(spark).select("station_id").distinct().collect()} == {1, 2}


def test_gates_compare_errors_of_one_period(spark, feed, scratch):
    """The recorded error of the older model is better, but on today's test rows it is worse."""
    readings, calendar = feed
    tables = daily_jobs.JobTables(scratch)
    now = START + timedelta(days=20)
    daily_jobs.ingest_readings(spark, readings, tables, now)
    daily_jobs.train(spark, calendar, tables, now, stations=[1])
    reg = tables.registry(spark)
    runs = spark.read.parquet(reg.runs)
    flattered = runs.withColumn("test_mae", F.when(F.col("kind") == "baseline", F.lit(0.0)).otherwise(F.lit(1.0)))
    reg.replace(spark, reg.runs, flattered)
    decided = daily_jobs.train(spark, calendar, tables, now + timedelta(hours=1), stations=[1]).collect()
    assert [d["challenger_version"] for d in decided] == ["3"]


def test_broken_models_cannot_predict(spark):
    features = "hour int, minute int, day_of_week int, month int, is_holiday int"
    rows = spark.createDataFrame([(s, 1.0, 1, 0, 1, 3, 0) for s in (1, 2, 3, 4)], f"station_id bigint, bikes double, {features}")
    means = spark.createDataFrame([("a", 1, 2.0), ("b", 2, float("nan"))], "run_id string, station_id bigint, train_mean double")
    broken = spark.createDataFrame([("c", 3, bytearray(b"no model"))], "run_id string, station_id bigint, model binary")
    models = forecast.constant_models(means).unionByName(broken)
    assert {r["station_id"]: r["can_predict"] for r in forecast.prediction_check(rows, models).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert {r["run_id"]: r["test_mae"] for r in forecast.stored_errors(rows, models).collect()} == {"a": 1.0, "b": None, "c": None}


def test_one_pass_measures_held_out_rows_and_checks_all(spark):
    """The second model is loaded but gives no number; the third has no rows to be measured on."""
    features = "hour int, minute int, day_of_week int, month int, is_holiday int"
    rows = spark.createDataFrame([(s, b, t, 1, 0, 1, 3, 0) for s, b, t in ((1, 9.0, True), (1, 4.0, False), (2, 1.0, False), (3, 1.0, True))],
                                 f"station_id bigint, bikes double, is_train boolean, {features}")
    means = spark.createDataFrame([("a", 1, 2.0), ("b", 2, float("nan")), ("c", 3, 2.0)], "run_id string, station_id bigint, train_mean double")
    found = forecast.stored_errors(rows, forecast.constant_models(means), ~F.col("is_train")).collect()
    assert {r["run_id"]: (r["test_mae"], r["can_predict"]) for r in found} == {"a": (2.0, True), "b": (None, False), "c": (None, True)}
