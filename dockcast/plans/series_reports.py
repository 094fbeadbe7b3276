"""Reports over the readings feed and its gold series.

Each function reads the tables it needs from ``data_dir`` and returns a
DataFrame; functions that maintain a table write it under the session's
shared folder and return it as read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.time import parse_train_cutoff
from dockcast.operators import series
from dockcast.operators.monitor import daily_drift
from dockcast.operators.features import with_calendar_features
from dockcast.operators.tables import overwrite_table, replace_partitions
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import read_table

# Warm-up period of the older ingestion: readings before this are dropped.
WARMUP_END = datetime(2024, 2, 8, tzinfo=timezone.utc)
# Arrival time that separates the stored gold from newly arrived readings in the refresh report.
REFRESH_FROM = datetime(2024, 3, 20, tzinfo=timezone.utc)

READING_COLUMNS = ["station_id", "observed_at", "bikes", "spot"]


def report_cutoff(now: datetime = settings.REPORT_NOW) -> datetime:
    """The default cutoff: ``now`` minus the held-out period."""
    return parse_train_cutoff("", now=now)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold series of the readings feed (UTC session)."""
    use_utc(spark)
    return series.gold_from_readings(read_table(spark, data_dir, "readings").select(*READING_COLUMNS))


def write_gold(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the gold table at ``path``, partitioned by UTC day so that refreshes rewrite single days."""
    table = overwrite_table(df.withColumn("day", F.to_date("ts")), path, partition_by=["day"])
    return table.select("station_id", "ts", "bikes")


def rebuild_gold(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Overwrite the gold table from every reading and return it."""
    path = table_dir or new_work_dir(spark, "gold")
    return write_gold(gold(spark, data_dir), path)


def readings_silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver in batch: the earliest reading per station and slot, with its time."""
    use_utc(spark)
    return series.readings_silver(read_table(spark, data_dir, "readings"))


def temporal_split_counts(spark: SparkSession, data_dir: str, cutoff_text: str = "",
                          now: datetime = settings.REPORT_NOW, test_end: datetime | None = None) -> DataFrame:
    """Rows per station on each side of the training cutoff (an ISO time, or ``now`` minus 14 days)."""
    cutoff = parse_train_cutoff(cutoff_text, now=now)
    return series.split_counts(gold(spark, data_dir), cutoff, test_end)


def mean_baseline_mae(spark: SparkSession, data_dir: str, cutoff_text: str = "",
                      now: datetime = settings.REPORT_NOW, test_end: datetime | None = None) -> DataFrame:
    """The training-mean forecast per station and its errors on the training and held-out periods.

    ``test_end`` closes the held-out period, so repeated evaluations compare like with like.
    """
    cutoff = parse_train_cutoff(cutoff_text, now=now)
    return series.mean_baseline_errors(gold(spark, data_dir), cutoff, test_end).select(
        "station_id", "n_train", "n_test", "train_mean", "train_mae", "test_mae")


def gold_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each station's day is: filled slots out of 144."""
    return series.slot_coverage(gold(spark, data_dir))


def trim_warmup(spark: SparkSession, data_dir: str, start: datetime = WARMUP_END) -> DataFrame:
    """Readings after the warm-up, docked and not bikes, at minute precision."""
    use_utc(spark)
    return series.trim_warmup(read_table(spark, data_dir, "readings"), start)


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay percentiles per day of arrival, to size the allowed lateness."""
    use_utc(spark)
    return series.arrival_lag_profile(read_table(spark, data_dir, "readings"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with the forecasters' calendar features and the holiday flag."""
    cal = read_table(spark, data_dir, "holiday_calendar")
    return with_calendar_features(gold(spark, data_dir), cal).select(
        "station_id", "ts", "bikes", "hour", "minute", "day_of_week", "month", "is_holiday")


def incremental_gold_refresh(spark: SparkSession, data_dir: str,
                             arrived_from: datetime = REFRESH_FROM, table_dir: str | None = None) -> DataFrame:
    """Refresh gold for the UTC dates that newly arrived readings touch.

    The stored gold is built from readings that arrived before
    ``arrived_from``; the refresh recomputes each touched date from all its
    readings, old and new, and rewrites only those date partitions.
    """
    use_utc(spark)
    readings = read_table(spark, data_dir, "readings").select(*READING_COLUMNS, "ingestion_time")
    path = table_dir or new_work_dir(spark, "gold_by_date")
    old = readings.where(F.col("ingestion_time") < F.lit(arrived_from))
    write_gold(series.gold_from_readings(old), path)
    return refresh_gold_dates(spark, readings, readings.where(F.col("ingestion_time") >= F.lit(arrived_from)), path)


def refresh_gold_dates(spark: SparkSession, all_readings: DataFrame, new_readings: DataFrame,
                       path: str) -> DataFrame:
    """Rewrite the day partitions of the gold table at ``path`` that ``new_readings`` touch.

    The touched dates (one row per day) semi-join all readings, and adaptive
    execution broadcasts them when their measured size allows; their gold is
    recomputed from every reading of those dates.
    """
    observed = series.station_rows(all_readings).where(F.col("bikes").isNotNull())
    touched = (series.with_slot(series.station_rows(new_readings).where(F.col("bikes").isNotNull()))
               .select(F.to_date("ts").alias("day")).distinct())
    rows = (series.with_slot(observed).withColumn("day", F.to_date("ts")).join(touched, "day", "left_semi")
            .select("station_id", "observed_at", "bikes"))
    fresh = series.gold_series(rows).withColumn("day", F.to_date("ts"))
    replace_partitions(spark, fresh.select("station_id", "ts", "bikes", "day"), path, "day")
    return spark.read.parquet(path).select("station_id", "ts", "bikes")


def baseline_drift(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW) -> DataFrame:
    """Each held-out day's drift from the training period: mean difference and PSI."""
    return daily_drift(gold(spark, data_dir), report_cutoff(now))



def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's typical week: bikes by weekday and hour, the pattern the forecasters learn."""
    return series.weekly_profile(gold(spark, data_dir))
