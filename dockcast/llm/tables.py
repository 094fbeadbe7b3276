"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir, ship_package


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and go on from the written table.

    Later steps then read files instead of repeating the work, also after an
    executor was lost.
    """
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, name)}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers."""
    ship_package(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
