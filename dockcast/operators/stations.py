"""Station attributes: positions, names and their history."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from dockcast.functions.geo import district_from_name
from dockcast.operators.series import station_rows
from dockcast.session import ship_package


def latest_positions(readings: DataFrame) -> DataFrame:
    """Each station's position from its latest reading with both coordinates (ties: smallest lat, lng)."""
    rows = station_rows(readings).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = F.min(F.struct((-F.unix_micros("observed_at")).alias("k"), "lat", "lng")).alias("_p")
    return rows.groupBy("station_id").agg(best).select("station_id", F.col("_p.lat").alias("lat"),
                                                       F.col("_p.lng").alias("lng"))


def station_dimension(readings: DataFrame) -> DataFrame:
    """One row per station: latest complete name and position, district, first and last seen."""
    rows = station_rows(readings)
    complete = F.col("station_name").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    latest = F.min(F.when(complete, F.struct((-F.unix_micros("observed_at")).alias("k"), "station_name",
                                              "lat", "lng"))).alias("_d")
    return (rows.groupBy("station_id")
            .agg(latest, F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"))
            .select("station_id", F.col("_d.station_name").alias("station_name"), F.col("_d.lat").alias("lat"),
                    F.col("_d.lng").alias("lng"), district_from_name(F.col("_d.station_name")).alias("district"),
                    "first_seen", "last_seen"))


@F.pandas_udf(StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Unicode NFC with surrounding white space removed; case is kept."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def attribute_versions(readings: DataFrame) -> DataFrame:
    """Each distinct (normalised name, lat, lng) of every station with when it was seen.

    Readings are first reduced by their raw values (a hash aggregate with a
    map-side step), so the name normalisation runs once per distinct raw
    name and position rather than once per reading.
    """
    ship_package(readings.sparkSession)
    rows = station_rows(readings).where(
        F.col("station_name").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    raw = rows.groupBy("station_id", "station_name", "lat", "lng").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n"))
    norm = raw.withColumn("station_name", normalise_name(F.col("station_name")))
    out = norm.groupBy("station_id", "station_name", "lat", "lng").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n").alias("n"))
    return out.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
