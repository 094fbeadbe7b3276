"""Reports compared with SQL statements of their results on the packaged tables."""

import pytest

from dockcast.plans import monitoring_reports, registry_jobs, series_reports, snapshot_reports, station_reports, stream_reports
from dockcast.plans.sql import load

CASES = [
    (series_reports.rebuild_gold, "gold_series"),
    (series_reports.incremental_gold_refresh, "gold_series"),
    (series_reports.readings_silver_batch, "readings_silver"),
    (series_reports.temporal_split_counts, "split_counts"),
    (series_reports.mean_baseline_mae, "mean_baseline_errors"),
    (series_reports.gold_slot_coverage, "slot_coverage"),
    (series_reports.trim_warmup, "warmup_trimmed_readings"),
    (series_reports.calendar_features, "calendar_features"),
    (series_reports.baseline_drift, "daily_drift"),
    (series_reports.station_weekly_profile, "weekly_profile"),
    (snapshot_reports.filename_timestamps, "filename_times"),
    (snapshot_reports.flatten, "snapshot_station_rows"),
    (snapshot_reports.flatten_docked_only, "docked_station_rows"),
    (snapshot_reports.quarantine_bad_snapshots, "quarantined_documents"),
    (snapshot_reports.backfill_silver_batch, "snapshot_silver"),
    (snapshot_reports.backfill_gold_from_snapshots, "snapshot_gold"),
    (registry_jobs.latest_run, "latest_runs"),
    (registry_jobs.latest_model_version, "latest_versions"),
    (registry_jobs.baselines_to_train, "stations_without_baseline"),
    (registry_jobs.challenger_gate, "challenger_decisions"),
    (registry_jobs.champion_gate, "champion_decisions"),
    (registry_jobs.alias_state_after_gates, "aliases_after_champion_gate"),
    (registry_jobs.promote_challengers, "challenger_registrations"),
    (registry_jobs.train_baseline_models, "baseline_registrations"),
    (registry_jobs.forecast_grid, "champion_grid"),
    (monitoring_reports.upsert_forecasts, "latest_predictions"),
    (monitoring_reports.monitoring_job, "monitoring_rows"),
    (monitoring_reports.monitor_quality, "quality_by_window"),
    (monitoring_reports.monitor_quality_by_station, "quality_by_station_day"),
    (monitoring_reports.monitoring_changes, "monitoring_changes"),
    (monitoring_reports.forecast_horizon_error, "horizon_error"),
    (monitoring_reports.station_forecast_accuracy, "station_horizon_error"),
    (monitoring_reports.monitor_quality_slices, "quality_by_slice"),
    (snapshot_reports.bike_movements, "bike_moves"),
    (station_reports.station_dimension, "station_attributes"),
    (station_reports.station_attribute_changes, "station_attribute_versions"),
    (station_reports.station_pair_distances, "station_pairs"),
    (station_reports.nearest_station_ranks, "nearest_ranks"),
    (station_reports.closest_stations, "closest_lists"),
    (station_reports.neighbour_readings, "neighbour_rows"),
    (station_reports.neighbour_features, "neighbour_columns"),
    (stream_reports.readings_stream_dedup, "stream_silver_replay"),
    (stream_reports.watermark_dropped_rows, "stream_late_rows"),
    (stream_reports.ingest_row_counts, "stream_run_counts"),
]


def test_lag_percentiles_within_rank_tolerance(spark, data_root):
    import math

    import duckdb

    data_dir = f"{data_root}/sf0.001"
    got = {r["day"]: r for r in series_reports.ingest_lag_profile(spark, data_dir).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lags = con.execute(
        f"SELECT CAST(make_timestamp(epoch_us(ingestion_time)) AS DATE) AS day, "
        f"(epoch_us(ingestion_time) - epoch_us(observed_at)) / 1e6 AS lag "
        f"FROM read_parquet('{data_dir}/readings.parquet')").fetchall()
    by_day = {}
    for day, lag in lags:
        by_day.setdefault(day, []).append(lag)
    assert set(by_day) == set(got)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["n"] == n and row["max_lag"] == values[-1]
        assert row["late_30m"] == sum(v > 1800 for v in values)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[name]) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)
