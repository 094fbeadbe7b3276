"""The daily jobs end to end, twice on fresh folders, with the same result."""

from datetime import datetime, timezone

from dockcast.plans import model_jobs, monitoring_reports, series_reports


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pipeline_is_repeatable(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    now = datetime(2024, 3, 31, tzinfo=timezone.utc)
    results = []
    for attempt in range(2):
        base = f"{scratch}/attempt-{attempt}"
        gold = _rows(series_reports.rebuild_gold(spark, data_dir, f"{base}/gold"))
        aliases = _rows(model_jobs.training_job(spark, data_dir, now, work_dir=f"{base}/job"))
        scored = _rows(model_jobs.score_champions(spark, data_dir, now, table_dir=f"{base}/predictions",
                                                  models_path=f"{base}/job/models",
                                                  registry_dir=f"{base}/job/registry"))
        monitored = _rows(monitoring_reports.monitoring_job(spark, data_dir, f"{base}/monitoring"))
        results.append((gold, aliases, scored, monitored))
    assert results[0] == results[1]
    gold, aliases, scored, monitored = results[0]
    assert len(monitored) == len(gold)
    assert {a[1] for a in aliases} <= {"Baseline", "Challenger", "Champion"}
    assert len(scored) % 144 == 0


def test_the_second_day_continues_the_first(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    days = [datetime(2024, 3, day, tzinfo=timezone.utc) for day in (30, 31)]
    runs, baselines = [], []
    for now in days:
        model_jobs.training_job(spark, data_dir, now, work_dir=f"{scratch}/job")
        monitoring_reports.monitoring_job(spark, data_dir, f"{scratch}/monitoring")
        table = spark.read.parquet(f"{scratch}/job/registry/model_runs")
        runs.append({r["run_id"] for r in table.collect()})
        baselines.append(table.where("kind = 'baseline'").count())
    assert runs[0] < runs[1]
    assert baselines[0] == baselines[1]
    assert spark.read.parquet(f"{scratch}/monitoring/changes_v1_v2").isEmpty()
