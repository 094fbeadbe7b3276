"""Station attributes and spatial context from the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import outages, spatial, stations
from dockcast.operators.tables import overwrite_table
from dockcast.plans.series_reports import gold
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import read_table

POSITION_COLUMNS = ["station_id", "observed_at", "spot", "lat", "lng"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "readings")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest position."""
    return stations.latest_positions(_readings(spark, data_dir).select(*POSITION_COLUMNS))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station: latest name and position, district, first and last seen."""
    return stations.station_dimension(_readings(spark, data_dir))


def station_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name-and-position version of every station, exposing renames and moves."""
    return stations.attribute_versions(_readings(spark, data_dir)).select(
        "station_id", "station_name", "lat", "lng", "first_seen", "last_seen", "n", "versions")


def station_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle metres between every ordered pair of stations."""
    return spatial.pair_distances(positions(spark, data_dir))


def nearest_station_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's neighbours dense-ranked by distance, ranks one to five."""
    return spatial.nearest_ranked(positions(spark, data_dir))


def closest_stations(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the five nearest other stations of every station as a table."""
    lists = spatial.closest_lists(spatial.nearest_ranked(positions(spark, data_dir)))
    return overwrite_table(lists, table_dir or new_work_dir(spark, "closest_stations"))


def neighbour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold row with its five nearest neighbours' same-slot bikes."""
    lists = closest_stations(spark, data_dir)
    return spatial.neighbour_readings(gold(spark, data_dir), lists)


def neighbour_features(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the neighbour feature table: five neighbour counts per station and slot."""
    lists = closest_stations(spark, data_dir)
    features = spatial.neighbour_features(spatial.neighbour_readings(gold(spark, data_dir), lists))
    return overwrite_table(features, table_dir or new_work_dir(spark, "neighbour_features"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a station had no bike or no free dock, and for how long."""
    return outages.station_outages(_readings(spark, data_dir))
