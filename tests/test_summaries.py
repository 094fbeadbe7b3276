"""Stored summaries, changes by day, outages and the live gold table."""

import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.operators import summaries
from dockcast.operators.tables import daily_changes, day_fingerprints, overwrite_table, snapshot_changes
from dockcast.plans import monitoring_reports, sql, station_reports
from dockcast.sources.snapshots import snapshot_schema
from dockcast.streaming import live
from tests.frames import assert_same, duck


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_quality_added_day_by_day_equals_all_at_once(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    whole = monitoring_reports.rolling_quality(spark, data_dir, (1, 7))
    gold, log = monitoring_reports.gold(spark, data_dir), monitoring_reports.forecast_log(spark, data_dir)
    cut = datetime(2024, 3, 30, tzinfo=timezone.utc)
    monitoring_reports.refresh_error_sums(spark, gold, log.where(F.col("prediction_date") < F.lit(cut)), scratch)
    before = files(scratch)
    added = monitoring_reports.rolling_quality(spark, data_dir, (1, 7), scratch, cut)
    assert sorted(map(str, added.collect())) == sorted(map(str, whole.collect()))
    assert {f: t for f, t in files(scratch).items() if f.split("slot_date=")[1] < "2024-03-30"} == {
        f: t for f, t in before.items() if f.split("slot_date=")[1] < "2024-03-30"}
    daily = {(r["last_day"], r["model_version"]): r for r in whole.where("days = 1").collect()}
    windows = monitoring_reports.monitor_quality(spark, data_dir).where("granularity = '1 day'").collect()
    assert len(daily) == len(windows)
    for window in windows:
        row = daily[window["window_start"].date(), window["model_version"]]
        for c in ("n", "scored", "mae", "rmse", "mean_error", "r2"):
            assert row[c] == pytest.approx(window[c], abs=1e-9)


def test_sketches_are_within_their_bounds(spark):
    dice = np.random.default_rng(5)
    values = {"base": dice.integers(0, 20, 6000).astype(float), "day": np.concatenate([dice.normal(8, 3, 5000), np.repeat(7.0, 2500)])}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("day", None), ("day", float("nan"))], "part string, bikes double")
    day = summaries.value_sketches(rows.where("part = 'day'").withColumn("day", F.lit(date(2024, 3, 6))), ["bikes"], "day")
    found = summaries.drift(day, summaries.value_sketches(rows.where("part = 'base'"), ["bikes"])).collect()
    ordered = {k: np.sort(v) for k, v in values.items()}
    points = np.concatenate(list(ordered.values()))
    exact = max(abs(np.searchsorted(ordered["base"], x, "right") / 6000 - np.searchsorted(ordered["day"], x, "right") / 7500) for x in points)
    assert {(r["granularity"], r["window_start"], r["n"]) for r in found} == {("1 day", datetime(2024, 3, 6), 7500), ("1 week", datetime(2024, 3, 4), 7500)}
    for r in found:
        assert abs(r["ks"] - exact) <= 0.02
        for share in (10, 50, 90):
            below, up_to = (np.searchsorted(ordered["day"], r[f"p{share}"], side) / 7500 for side in ("left", "right"))
            assert below <= share / 100 + 0.01 and up_to >= share / 100 - 0.01
    itself = summaries.drift(day, day.drop("day")).collect()
    assert all(r["ks"] <= 0.02 for r in itself)
    assert all(r["ks"] is None for r in summaries.drift(day, day.drop("day").limit(0)).collect())


def test_changes_by_day_read_only_days_that_differ(spark, scratch):
    def table(name, rows):
        frame = spark.createDataFrame(rows, "k int, day date, v double, s string")
        return overwrite_table(frame, f"{scratch}/{name}", ["day"])

    days = [date(2024, 3, d) for d in range(1, 5)]
    before = table("a", [(1, days[0], 1.0, None), (2, days[0], 2.0, "x"), (3, days[1], 1.0, "x"), (4, days[2], None, "x")])
    after = table("b", [(2, days[0], 2.0, "x"), (1, days[0], 1.0, None), (3, days[1], 2.0, "x"), (5, days[3], 1.0, "x")])
    changes = daily_changes(before, after, day_fingerprints(before, "day"), day_fingerprints(after, "day"), ["k"], "day")
    assert sorted(map(tuple, changes.collect())) == sorted(map(tuple, snapshot_changes(before.drop("day"), after.drop("day"), ["k"]).collect()))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-03-02" in plan and "2024-03-01" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outages_equal_their_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(station_reports.station_outages(spark, data_dir), duck(sql.load("outages"), data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_gold_equals_its_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(live.live_gold(spark, data_dir), duck(sql.load("live_gold"), data_dir))


def test_live_gold_keeps_the_earliest_document_that_was_not_late(spark, scratch):
    start = datetime(2024, 3, 5, 12)

    def land(run, *documents):
        rows = [([{"cities": [{"places": [{"number": s, "spot": True, "bikes": b} for s, b in places.items()]}]}],
                 f"{start + timedelta(minutes=minute):%Y-%m-%dT%H-%M-%SZ}.json", start + timedelta(hours=run)) for minute, places in documents]
        frame = spark.createDataFrame(rows, snapshot_schema().add("filename", "string").add("ingestion_time", "timestamp"))
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def gold():
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/landing").schema).parquet(f"{scratch}/landing")
        return sorted((r["station_id"], (r["ts"] - start).total_seconds() // 60, r["bikes"]) for r in live.keep_gold(spark, stream, f"{scratch}/live").collect())

    land(1, (5, {1: 7, 2: None}), (60, {1: 3}), (-1440, {1: 9}))
    assert gold() == [(1, -1440, 9), (1, 0, 7), (1, 60, 3)]
    yesterday = files(f"{scratch}/live/gold/day=2024-03-04")
    land(2, (61, {1: 5}), (40, {1: 2}), (30, {1: 1}))
    land(3, (90, {1: 1}), (60, {1: 2}), (59, {1: 4}))
    found = gold()
    assert found == [(1, -1440, 9), (1, 0, 7), (1, 40, 2), (1, 50, 4), (1, 60, 2), (1, 90, 1)]
    assert gold() == found and files(f"{scratch}/live/gold/day=2024-03-04") == yesterday
    runs = {r["run"].hour - 12: (r["station_rows"], r["late_rows"]) for r in spark.read.parquet(f"{scratch}/live/runs").collect()}
    assert runs == {1: (3, 0), 2: (3, 1), 3: (3, 0)}
    batch = spark.read.parquet(f"{scratch}/landing").where(F.col("ingestion_time") > F.lit(start + timedelta(hours=1)))
    live.merge_batch(batch, 1, f"{scratch}/live/gold", f"{scratch}/live/runs")
    assert gold() == found
