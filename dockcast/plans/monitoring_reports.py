"""Predictions table and monitoring reports.

The predictions table is the log of scoring runs upserted on
(station_id, ts); the monitoring table joins the actual series to it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import monitor, summaries
from dockcast.operators.tables import (daily_changes, day_fingerprints, overwrite_table, replace_partitions, snapshot_changes,
                                       table_exists, upsert)
from dockcast.plans.series_reports import gold, report_cutoff
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import read_table

log = logging.getLogger(__name__)

# Scoring time that separates the previous monitoring run from the current one in the change report.
PREVIOUS_RUN_BEFORE = datetime(2024, 3, 25, tzinfo=timezone.utc)

PREDICTION_COLUMNS = ["station_id", "ts", "bikes", "model_version", "prediction_date"]


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of stored predictions, one row per station, slot and scoring run."""
    use_utc(spark)
    return read_table(spark, data_dir, "forecasts").select(*PREDICTION_COLUMNS)


def check_runs(log_df: DataFrame) -> None:
    """Rejects a log where one scoring run has two different rows for one slot."""
    bad = (log_df.distinct().groupBy("station_id", "prediction_date", "ts").count()
           .where(F.col("count") > 1).limit(1).count())
    if bad:
        raise ValueError("a scoring run has two different predictions for one slot")


def upsert_predictions(spark: SparkSession, updates: DataFrame, table_dir: str) -> DataFrame:
    """Upsert scored rows into the predictions table, partitioned by the slot's date."""
    out = upsert(spark, updates.select(*PREDICTION_COLUMNS), table_dir, ["station_id", "ts"],
                 "slot_date", F.to_date("ts"))
    return out.select(*PREDICTION_COLUMNS)


def upsert_forecasts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply every logged scoring run to a new predictions table.

    Runs apply in scoring-time order, so the latest run of each slot wins;
    the runs are reduced to that one batch first, which gives the same table
    as applying them one by one.
    """
    log_df = forecast_log(spark, data_dir)
    check_runs(log_df)
    return upsert_predictions(spark, monitor.latest_predictions(log_df), table_dir or new_work_dir(spark, "predictions"))


def predictions(spark: SparkSession, data_dir: str, scored_before: datetime | None = None) -> DataFrame:
    """The predictions table the log leaves behind, optionally as of a scoring time."""
    log_df = forecast_log(spark, data_dir)
    if scored_before is not None:
        log_df = log_df.where(F.col("prediction_date") < F.lit(scored_before))
    return monitor.latest_predictions(log_df)


def monitoring_table(spark: SparkSession, data_dir: str, scored_before: datetime | None = None) -> DataFrame:
    """Every gold row with its slot's latest prediction; unscored rows keep nulls."""
    return monitor.monitoring_rows(gold(spark, data_dir), predictions(spark, data_dir, scored_before))


def write_monitoring(spark: SparkSession, gold_df: DataFrame, predictions_df: DataFrame, base: str) -> DataFrame:
    """Write the next version of the monitoring table under ``base`` and compute its quality metrics.

    Versions are kept in folders v1, v2, ...; from the second run on, the
    changes against the version before are written too, for which only days
    that differ are read. Daily and weekly quality is computed from the written
    table.
    """
    last = 0
    while table_exists(spark, f"{base}/v{last + 1}/_SUCCESS"):
        last += 1
    rows = monitor.monitoring_rows(gold_df, predictions_df).withColumn("slot_date", F.to_date("ts"))
    current = overwrite_table(rows, f"{base}/v{last + 1}", ["slot_date"])
    prints = overwrite_table(day_fingerprints(current, "slot_date"), f"{base}/days_v{last + 1}")
    if last:
        previous, prints_before = (spark.read.parquet(f"{base}/{name}{last}") for name in ("v", "days_v"))
        overwrite_table(daily_changes(previous, current, prints_before, prints, ["station_id", "ts"], "slot_date"),
                        f"{base}/changes_v{last}_v{last + 1}")
    current = current.drop("slot_date")
    overwrite_table(monitor.quality_by_window(current.where(F.col("prediction").isNotNull())), f"{base}/quality")
    return current


def monitoring_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The monitoring job over the packaged tables: a new version of the monitoring table, its changes and quality."""
    return write_monitoring(spark, gold(spark, data_dir), predictions(spark, data_dir), table_dir or new_work_dir(spark, "monitoring"))


def monitor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per model version over daily and weekly windows of scoring time."""
    rows = monitor.monitoring_rows(gold(spark, data_dir), predictions(spark, data_dir))
    return monitor.quality_by_window(rows.where(F.col("model_version").isNotNull())).select(
        "granularity", "window_start", "model_version", "n", "scored", "mae", "mse", "rmse", "mean_error",
        "mape", "r2")


def monitor_quality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per station and day of the slot, with unscored slots counted."""
    return monitor.quality_by_station_day(monitoring_table(spark, data_dir))


def monitoring_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted between the previous and the current monitoring table."""
    before = monitoring_table(spark, data_dir, PREVIOUS_RUN_BEFORE)
    after = monitoring_table(spark, data_dir)
    return snapshot_changes(before, after, ["station_id", "ts"]).select(
        "station_id", "ts", "change_type", "bikes", "prediction", "model_version", "prediction_date")


def forecast_horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecast error grows with the hours ahead, per model version, over every logged run."""
    return monitor.horizon_error(forecast_log(spark, data_dir), gold(spark, data_dir))


def station_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per station and hours ahead, with how fast each station's forecasts decay."""
    return monitor.station_horizon_error(forecast_log(spark, data_dir), gold(spark, data_dir))


def monitor_quality_slices(spark: SparkSession, data_dir: str, granularities: tuple[str, ...] = ("1 day", "1 week"),
                           slices: dict[str, Column] | None = None) -> DataFrame:
    """Quality within slices of the scored series, by default each station and each hour of the day."""
    slices = slices or {"station_id": F.col("station_id"), "hour": F.hour("ts")}
    rows = monitor.monitoring_rows(gold(spark, data_dir), predictions(spark, data_dir))
    return monitor.quality_by_slice(rows.where(F.col("model_version").isNotNull()), list(granularities), slices)


def refresh_error_sums(spark: SparkSession, gold_df: DataFrame, log_df: DataFrame, path: str,
                       dates: DataFrame | None = None) -> DataFrame:
    """Recompute the stored error sums of the slot ``dates`` (slot_date) that changed, of all without it.

    A slot's latest forecast depends on the rows of its own date only, so
    other dates are neither read nor written, and a repeated run writes the
    same sums again.
    """
    if dates is not None:
        gold_df, log_df = (df.join(dates, F.to_date("ts") == dates["slot_date"], "left_semi") for df in (gold_df, log_df))
    joined = monitor.monitoring_rows(gold_df, monitor.latest_predictions(log_df)).where(F.col("model_version").isNotNull())
    return replace_partitions(spark, summaries.error_sums(joined), path, "slot_date")


def rolling_quality(spark: SparkSession, data_dir: str, lengths: Sequence[int] = (7, 28), table_dir: str | None = None,
                    scored_from: datetime | None = None) -> DataFrame:
    """Forecast quality per model version over trailing periods, from error sums stored by day.

    With ``scored_from``, only the dates forecast by runs since then are
    recomputed in the table at ``table_dir``; the report covers all stored days.
    """
    log_df = forecast_log(spark, data_dir)
    dates = None
    if scored_from is not None:
        dates = log_df.where(F.col("prediction_date") >= F.lit(scored_from)).select(F.to_date("ts").alias("slot_date")).distinct()
    sums = refresh_error_sums(spark, gold(spark, data_dir), log_df, table_dir or new_work_dir(spark, "error_sums"), dates)
    return summaries.trailing_quality(sums, lengths)


def monitoring_drift(spark: SparkSession, data_dir: str, baseline: DataFrame | None = None,
                     now: datetime = settings.REPORT_NOW, table_dir: str | None = None, day: date | None = None) -> DataFrame:
    """Distribution of actual and predicted bikes in each day and week, against a baseline table.

    ``baseline`` has the columns bikes and prediction; by default it is the
    monitoring table up to the training cutoff. Sketches are kept per day at
    ``table_dir``; with ``day``, only the rows of that day are read anew.
    """
    columns = ["bikes", "prediction"]
    cutoff = report_cutoff(now)
    rows = monitoring_table(spark, data_dir)
    if baseline is None:
        baseline = rows.where(F.col("ts") <= F.lit(cutoff))
    later = rows.where(F.col("ts") > F.lit(cutoff))
    if day is not None:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        later = later.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + timedelta(days=1))))
    daily = summaries.value_sketches(later, columns, F.to_date("ts").alias("day"))
    stored = replace_partitions(spark, daily, table_dir or new_work_dir(spark, "value_sketches"), "day")
    return summaries.drift(stored, summaries.value_sketches(baseline, columns))
