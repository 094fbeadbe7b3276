"""Batch access to the Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "snapshots",
    "readings",
    "forecasts",
    "model_runs",
    "model_versions",
    "model_aliases",
    "holiday_calendar",
)


def table_path(data_dir: str, name: str) -> str:
    """The Parquet location of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
