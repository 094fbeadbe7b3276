"""Reports on the live silver stream, computed by replaying its runs in batch.

The readings feed arrives in hourly loads; each load is one run of the
silver stream. ``dockcast.streaming.replay`` reproduces the stream's
decisions (watermark per run, late rows, first writer of each key) in one
batch job, which makes the whole history auditable: the silver table it
would hold, the rows it dropped as late and the counts of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.time import floor_to_slot
from dockcast.operators import series
from dockcast.operators.snapshots import flatten_snapshots
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import read_table
from dockcast.streaming import replay
from dockcast.streaming.ingest import SILVER_COLUMNS


def hourly_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All readings with their run hour, and the station rows among them labelled late or not."""
    use_utc(spark)
    readings = read_table(spark, data_dir, "readings").withColumn(
        "run_hour", F.date_trunc("hour", F.col("ingestion_time")))
    kept = series.station_rows(readings).withColumn("ts", floor_to_slot(F.col("observed_at")))
    return readings, replay.label_late(kept, "run_hour")


def readings_stream_dedup(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The silver table the live stream holds after every hourly run, appended to a silver table."""
    _, labelled = hourly_runs(spark, data_dir)
    silver = replay.first_writes(labelled, [*SILVER_COLUMNS, "observed_at"], "run_hour", order=["observed_at"])
    out = silver.select(*SILVER_COLUMNS, "observed_at")
    path = table_dir or new_work_dir(spark, "silver")
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def watermark_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station row the stream drops as late, with its run and the watermark that dropped it."""
    _, labelled = hourly_runs(spark, data_dir)
    return labelled.where("late").select("run_hour", "watermark", "station_id", "observed_at", "ts", "bikes",
                                         "ingestion_time")


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly run: rows read, station rows, rows dropped as late and keys written."""
    readings, labelled = hourly_runs(spark, data_dir)
    written = replay.first_writes(labelled, [], "run_hour")
    return replay.run_counts(readings, labelled, written, "run_hour").select(
        "run_hour", "input_rows", "station_rows", "late_rows", "written_rows")


def snapshot_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table the snapshot stream holds after every daily load, computed in one batch.

    Each distinct ingestion_time is one load; flattened station rows are
    labelled late against the load's watermark and each key is kept from the
    first load with a row for it that is not late.
    """
    use_utc(spark)
    bronze = read_table(spark, data_dir, "snapshots")
    rows = flatten_snapshots(bronze, keep=["ingestion_time"]).withColumn("ts", floor_to_slot(F.col("ts")))
    labelled = replay.label_late(rows, "ingestion_time")
    return replay.first_writes(labelled, SILVER_COLUMNS, "ingestion_time").select(*SILVER_COLUMNS)
