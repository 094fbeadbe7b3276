"""Batch reports over the landed snapshot documents (the bronze table)."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.time import filename_form, filename_timestamp
from dockcast.operators import series, snapshots
from dockcast.operators.tables import overwrite_table
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import read_table

log = logging.getLogger(__name__)

# Warm-up end used by the older flattening.
DOCKED_WARMUP_END = datetime(2024, 2, 8, tzinfo=timezone.utc)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents (UTC session)."""
    use_utc(spark)
    return read_table(spark, data_dir, "snapshots")


def filename_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landing file name with its event time and form, or nulls when it has none."""
    names = bronze(spark, data_dir).select("filename").distinct()
    return names.select("filename", filename_timestamp(F.col("filename")).alias("ts"),
                        filename_form(F.col("filename")).alias("form"))


def flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows of every document, before slotting and deduplication."""
    return snapshots.flatten_snapshots(bronze(spark, data_dir))


def flatten_docked_only(spark: SparkSession, data_dir: str, warmup_end: datetime = DOCKED_WARMUP_END) -> DataFrame:
    """The older flattening: docked non-bike places, dash-form names, after warm-up."""
    return snapshots.flatten_docked_only(bronze(spark, data_dir), warmup_end)


def quarantine_bad_snapshots(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the documents that cannot yield station rows, with reasons, and log the count per reason."""
    path = table_dir or new_work_dir(spark, "quarantine")
    table = overwrite_table(snapshots.quarantine(bronze(spark, data_dir)), path)
    for row in table.groupBy("reason").count().collect():
        log.info("quarantined %d documents: %s", row["count"], row["reason"])
    return table


def backfill_silver_batch(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Silver rebuilt from every document: the earliest observation per station and slot."""
    obs = snapshots.snapshot_observations(bronze(spark, data_dir)).drop("ts")
    silver = series.silver_batch(obs)
    return overwrite_table(silver, table_dir or new_work_dir(spark, "silver"))


def backfill_gold_from_snapshots(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Gold rebuilt from every document: each slot's bikes from the earliest document."""
    obs = snapshots.snapshot_observations(bronze(spark, data_dir)).drop("ts")
    return overwrite_table(series.gold_series(obs), table_dir or new_work_dir(spark, "gold"))


def bike_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes moved between each pair of stations, from the bike numbers in the documents."""
    return snapshots.bike_movements(snapshots.bike_sightings(bronze(spark, data_dir)))
