"""The live ingestion over several runs on one checkpoint, and its batch replay."""

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from dockcast.streaming.ingest import (
    IngestionPaths,
    append_available,
    bronze_schema,
    ingestion_run,
    refine_snapshots,
    stream_readings_silver,
)
from dockcast.streaming import ingest, replay

UTC = timezone.utc


def _doc(station_id: int, bikes: int) -> str:
    # A made-up snapshot document: one country, one city, one docked station, plus a foreign city.
    place = {"number": station_id, "bikes": bikes, "spot": True, "bike": False, "maintenance": False,
             "name": f"01{station_id:02d}-Test", "lat": 47.0, "lng": 19.0}
    foreign = {"number": 999, "bikes": 1, "spot": True}
    return json.dumps({"countries": [{"cities": [{"places": [place]}, {"places": [foreign]}]}]})


def _land(root: str, run: int, docs: list[tuple[str, str]]) -> None:
    for i, (name, text) in enumerate(docs):
        folder = os.path.join(root, f"load-{run}", f"doc-{i}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def _paths(scratch: str) -> IngestionPaths:
    return IngestionPaths(landing=f"{scratch}/landing/*/*/", bronze=f"{scratch}/bronze", silver=f"{scratch}/silver",
                          gold=f"{scratch}/gold", quarantine=f"{scratch}/quarantine",
                          checkpoints=f"{scratch}/checkpoints")


def _keys(spark, path):
    return sorted((r["station_id"], r["ts"]) for r in spark.read.parquet(path).collect())


def test_watermark_boundary_restart_and_duplicates(spark, scratch):
    paths = _paths(scratch)
    landing = f"{scratch}/landing"
    _land(landing, 0, [("2024-03-13T10-01-00Z.json", _doc(1, 5)), ("2024-03-13T12:05:00Z.json", _doc(1, 6)),
                       ("2024-03-13T08-00-00Z.json", _doc(1, 7)), ("latest.json", _doc(1, 8))])
    first = ingestion_run(spark, paths, datetime(2024, 3, 14, tzinfo=UTC))
    assert first["bronze"].input_rows == 4
    assert first["silver"].written_rows == 3 and first["silver"].set_aside == 1
    assert _keys(spark, paths.silver) == [(1, datetime(2024, 3, 13, 8, 0)), (1, datetime(2024, 3, 13, 10, 0)),
                                          (1, datetime(2024, 3, 13, 12, 0))]
    again = ingestion_run(spark, paths, datetime(2024, 3, 14, 1, tzinfo=UTC))
    assert again["bronze"].input_rows == 0
    assert len(_keys(spark, paths.silver)) == 3
    _land(landing, 1, [("2024-03-13T11-25-00Z.json", _doc(2, 1)), ("2024-03-13T11-35-00Z.json", _doc(2, 2)),
                       ("2024-03-13T11-40-00Z.json", _doc(2, 3)), ("2024-03-13T12-07-00Z.json", _doc(1, 9))])
    second = ingestion_run(spark, paths, datetime(2024, 3, 15, tzinfo=UTC))
    assert second["silver"].late_rows == 2
    assert second["silver"].written_rows == 1
    keys = _keys(spark, paths.silver)
    assert (2, datetime(2024, 3, 13, 11, 40)) in keys
    assert (2, datetime(2024, 3, 13, 11, 20)) not in keys and (2, datetime(2024, 3, 13, 11, 30)) not in keys
    assert len(keys) == 4 and len(set(keys)) == 4
    assert _keys(spark, paths.gold) == keys
    assert spark.read.parquet(paths.quarantine).count() == 1
    bronze = spark.read.parquet(paths.bronze)
    assert bronze.where(F.col("filename") == "2024-03-13T11-25-00Z.json").count() == 1


def test_many_small_files_do_not_take_a_task_each(spark, scratch, monkeypatch):
    _land(f"{scratch}/landing", 0, [(f"2024-03-13T10-{i:02d}-00Z.json", _doc(1, i)) for i in range(40)])
    groups, progress = [], ingest._progress
    monkeypatch.setattr(ingest, "_progress", lambda query: groups.append(str(query.runId)) or progress(query))
    reports = ingestion_run(spark, _paths(scratch), datetime(2024, 3, 14, tzinfo=UTC))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for group in groups for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert reports["bronze"].input_rows == 40 and reports["silver"].written_rows == 4
    assert tasks and max(tasks) < 40


def test_required_locations(spark, scratch):
    paths = _paths(scratch)
    paths.silver = ""
    try:
        ingestion_run(spark, paths)
    except ValueError as err:
        assert "silver" in str(err)
    else:
        raise AssertionError("an empty location must fail")


def test_readings_stream_matches_replay(spark, scratch):
    schema = ("station_id bigint, observed_at timestamp, bikes bigint, maintenance boolean, station_name string, "
              "lat double, lng double, spot boolean, run bigint")
    runs = {
        0: [(1, datetime(2024, 3, 13, 10, 1), 5), (1, datetime(2024, 3, 13, 12, 5), 6), (2, datetime(2024, 3, 13, 8), 7)],
        1: [(2, datetime(2024, 3, 13, 11, 25), 1), (2, datetime(2024, 3, 13, 11, 35), 2),
            (2, datetime(2024, 3, 13, 11, 40), 3), (1, datetime(2024, 3, 13, 12, 1), 9)],
        2: [(3, datetime(2024, 3, 13, 11, 25), 4), (3, datetime(2024, 3, 14, 0, 0), 4)],
    }
    rows = [(s, t, b, False, "0101-Test", 47.0, 19.0, True, run) for run, rs in runs.items() for s, t, b in rs]
    frame = spark.createDataFrame(rows, schema)
    for run in runs:
        frame.where(F.col("run") == run).drop("run").coalesce(1).write.mode("overwrite").parquet(
            f"{scratch}/source/run={run}")
        stream_readings_silver(spark, f"{scratch}/source/*", frame.drop("run").schema, f"{scratch}/silver",
                               f"{scratch}/ck")
    streamed = _keys(spark, f"{scratch}/silver")
    kept = frame.withColumn("ts", F.timestamp_micros(
        F.unix_micros("observed_at") - F.pmod(F.unix_micros("observed_at"), F.lit(600_000_000))))
    labelled = replay.label_late(kept, "run")
    replayed = sorted((r["station_id"], r["ts"]) for r in replay.first_writes(labelled, ["bikes"], "run").collect())
    assert streamed == replayed
    assert (3, datetime(2024, 3, 13, 11, 20)) not in streamed
    assert (3, datetime(2024, 3, 14, 0, 0)) in streamed


def test_counts_cover_more_micro_batches_than_a_query_remembers(spark, scratch):
    spark.range(24).repartition(24).write.parquet(f"{scratch}/many")
    files = sum(name.endswith(".parquet") for name in os.listdir(f"{scratch}/many"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "8")
    try:
        stream = (spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/many")
                  .observe("written", F.count(F.lit(1)).alias("rows")))
        report = append_available(stream, f"{scratch}/copy", f"{scratch}/copy-checkpoint", "copy", "written")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert files > 8
    assert report.input_rows == report.written_rows == 24


def test_silver_reads_only_the_fields_it_needs(spark, tmp_path, capsys):
    spark.createDataFrame([], bronze_schema()).write.parquet(f"{tmp_path}/bronze")
    refine_snapshots(spark.read.parquet(f"{tmp_path}/bronze")).explain("formatted")
    plan = capsys.readouterr().out
    assert "maintenance:boolean" in plan and "address" not in plan
