"""Flattening nested station snapshots.

A snapshot document holds countries -> cities -> places. The jobs read only
the places of the first city of the first country; later countries and
cities are foreign and ignored. ``get`` indexes safely, so an empty or null
array gives no rows instead of an error. The seven place fields needed are
zipped from their own arrays, which lets the Parquet reader prune the
other nested fields.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.time import dash_prefix_timestamp, filename_timestamp, floor_to_slot

SIGHTINGS_PER_TASK = 1_000_000

PLACE_FIELDS = {
    "number": "station_id",
    "bikes": "bikes",
    "maintenance": "maintenance",
    "name": "station_name",
    "lat": "lat",
    "lng": "lng",
    "spot": "spot",
    "bike": "bike",
}


def first_city_places(countries: Column) -> Column:
    """places of the first city of the first country; null when any level is null or empty."""
    return F.get(F.get(countries, 0).getField("cities"), 0).getField("places")


def _zipped(countries: Column) -> Column:
    places = first_city_places(countries)
    return F.arrays_zip(*[places.getField(src).alias(dst) for src, dst in PLACE_FIELDS.items()])


def document_places(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document: ts from the file name (null if it has none) and the needed fields of its places."""
    return bronze.select(filename_timestamp(F.col("filename")).alias("ts"), *(keep or []),
                         _zipped(F.col("countries")).alias("places"))


def station_rows(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Places with spot true of the documents that have a time, one row each."""
    keep = keep or []
    rows = documents.select("ts", *keep, F.inline("places"))
    return (rows.where(F.col("spot") & F.col("ts").isNotNull())
            .select("ts", "station_id", "bikes", "maintenance", "station_name", "lat", "lng", *keep))


def flatten_snapshots(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Station rows of each document: places with spot true, ts from the file name (not floored).

    Documents whose name parses in neither form give no rows. Nothing is
    deduplicated; repeated documents repeat their rows.
    """
    return station_rows(document_places(bronze, keep), keep)


def flatten_docked_only(bronze: DataFrame, warmup_end: datetime) -> DataFrame:
    """The older flattening: stations that are not bikes, dash-form names only, minute precision.

    The time is the first 19 characters of the name in dash form, truncated to
    the minute; rows before ``warmup_end`` are dropped.
    """
    ts = F.date_trunc("minute", dash_prefix_timestamp(F.col("filename")))
    rows = bronze.select(ts.alias("ts"), F.inline(_zipped(F.col("countries"))))
    return (rows.where(F.col("spot") & ~F.col("bike") & (F.col("ts") >= F.lit(warmup_end)))
            .select("ts", "station_id", "bikes", "maintenance", "station_name", "lat", "lng"))


def bike_sightings(bronze: DataFrame) -> DataFrame:
    """Which bike stood at which station at each file time: bike, ts, station_id.

    A bike listed at several stations at one time counts at the smallest id.
    The bikes are dealt over more tasks as sightings grow, which bounds what
    one task sorts.
    """
    places = first_city_places(F.col("countries"))
    docked = F.arrays_zip(*[places.getField(c).alias(c) for c in ("number", "spot", "bike_numbers")])
    rows = bronze.select(filename_timestamp(F.col("filename")).alias("ts"), F.inline(docked))
    seen = (rows.where(F.col("spot") & F.col("number").isNotNull() & F.col("ts").isNotNull())
            .select("ts", F.col("number").alias("station_id"), F.explode("bike_numbers").alias("bike")).where(F.col("bike").isNotNull()))
    tasks = max(bronze.sparkSession.sparkContext.defaultParallelism, -(-seen.count() // SIGHTINGS_PER_TASK))
    return (seen.repartition(tasks, "bike")
            .withColumn("before", F.lag("ts").over(Window.partitionBy("bike").orderBy("ts", "station_id")))
            .where(~F.col("before").eqNullSafe(F.col("ts"))).select("bike", "ts", "station_id"))


def bike_movements(sightings: DataFrame) -> DataFrame:
    """Moves between stations: bikes seen at one station and next at another one."""
    before = F.lag("station_id").over(Window.partitionBy("bike").orderBy("ts"))
    moves = sightings.withColumn("from_station_id", before).where(F.col("from_station_id") != F.col("station_id"))
    by_bike = moves.groupBy("from_station_id", F.col("station_id").alias("to_station_id"), "bike").agg(F.count("*").alias("moves"))
    return by_bike.groupBy("from_station_id", "to_station_id").agg(F.sum("moves").alias("moves"), F.count("*").alias("bikes"))


def snapshot_observations(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Station rows with a known station id, observed_at = file time and ts = its slot."""
    rows = flatten_snapshots(bronze, keep).where(F.col("station_id").isNotNull())
    return rows.withColumnRenamed("ts", "observed_at").withColumn("ts", floor_to_slot(F.col("observed_at")))


QUARANTINE_REASONS = ("bad_filename", "null_document", "no_country", "no_city", "no_places", "no_stations")


def quarantine_reason(countries: Column, filename: Column) -> Column:
    """The first failed check of a document, or null when it can yield station rows."""
    first_country = F.get(countries, 0)
    cities = first_country.getField("cities")
    places = F.get(cities, 0).getField("places")
    has_station = F.exists(places, lambda p: F.coalesce(p.getField("spot"), F.lit(False)))
    return (F.when(filename_timestamp(filename).isNull(), F.lit("bad_filename"))
            .when(countries.isNull(), F.lit("null_document"))
            .when(F.size(countries) == 0, F.lit("no_country"))
            .when(cities.isNull() | (F.size(cities) == 0), F.lit("no_city"))
            .when(places.isNull() | (F.size(places) == 0), F.lit("no_places"))
            .when(~has_station, F.lit("no_stations")))


def quarantine(bronze: DataFrame) -> DataFrame:
    """Documents that cannot yield station rows, each with the first reason that applies."""
    reason = quarantine_reason(F.col("countries"), F.col("filename"))
    return (bronze.select("filename", "ingestion_time", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
