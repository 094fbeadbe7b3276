"""Snapshot JSON documents as landed: batch and streaming readers.

Event time lives in the file name, so readers add the name from the file
metadata. Names with colons are legal on object stores but not in Hadoop's
checksummed local file system, so local reads use the raw local file system.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW_LOCAL = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


# Fields of the feed's documents. Counts by bike type are maps, since operators add types.
BIKE = """struct<number: string, bike_type: bigint, state: string, active: boolean, electric_lock: boolean,
    lock_types: array<string>, boardcomputer: bigint, battery_pack: string, pedelec_battery: string>"""
PLACE = f"""struct<uid: bigint, number: bigint, name: string, address: string, lat: double, lng: double,
    spot: boolean, bike: boolean, maintenance: boolean, place_type: string, terminal_type: string,
    bikes: bigint, bikes_available_to_rent: bigint, booked_bikes: bigint,
    bike_racks: bigint, free_racks: bigint, special_racks: bigint, free_special_racks: bigint, rack_locks: boolean,
    bike_numbers: array<string>, bike_types: map<string, bigint>, bike_list: array<{BIKE}>>"""
POINT = "struct<lat: double, lng: double>"
CITY = f"""struct<uid: bigint, name: string, alias: string, lat: double, lng: double, zoom: bigint,
    bounds: struct<north_east: {POINT}, south_west: {POINT}>, maps_icon: string, website: string,
    num_places: bigint, available_bikes: bigint, booked_bikes: bigint, set_point_bikes: bigint,
    bike_types: map<string, bigint>, refresh_rate: string, return_to_official_only: boolean, `break`: boolean,
    places: array<{PLACE}>>"""
COUNTRY = f"""struct<country: string, country_name: string, name: string, timezone: string, language: string,
    currency: string, vat: string, lat: double, lng: double, zoom: bigint,
    available_bikes: bigint, booked_bikes: bigint, set_point_bikes: bigint, capped_available_bikes: boolean,
    show_bike_types: boolean, show_bike_type_groups: boolean, show_free_racks: boolean, no_registration: boolean,
    domain: string, website: string, email: string, hotline: string, country_calling_code: string,
    system_operator_address: string, terms: string, policy: string, pricing: string, faq_url: string,
    store_uri_android: string, store_uri_ios: string, cities: array<{CITY}>>"""


def snapshot_schema() -> StructType:
    """The document schema; every field is nullable and unknown fields are ignored."""
    return StructType.fromDDL(f"countries array<{COUNTRY}>")


def _reader(spark: SparkSession, local_names: bool):
    reader = spark.read
    if local_names:
        for k, v in RAW_LOCAL.items():
            reader = reader.option(k, v)
    return reader


def read_json_inferred(spark: SparkSession, folder: str, local_names: bool = True) -> DataFrame:
    """A folder of snapshot JSON files with a schema inferred from the data, plus the file name."""
    df = _reader(spark, local_names).json(folder)
    return df.withColumn("filename", F.col("_metadata.file_name"))


def read_json_documents(spark: SparkSession, folder: str, ingestion_time: datetime | None = None,
                        local_names: bool = True) -> DataFrame:
    """A folder of snapshot JSON files with the fixed schema, file name and ingestion time."""
    df = _reader(spark, local_names).schema(snapshot_schema()).json(folder)
    stamp = F.lit(ingestion_time) if ingestion_time else F.current_timestamp()
    return df.select("countries", F.col("_metadata.file_name").alias("filename"), stamp.alias("ingestion_time"))


def stream_json_documents(spark: SparkSession, folder: str, ingestion_time: datetime | None = None,
                          local_names: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON files of a landing folder as a stream, with file name and ingestion time."""
    reader = spark.readStream.schema(snapshot_schema())
    if local_names:
        for k, v in RAW_LOCAL.items():
            reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(folder)
    stamp = F.lit(ingestion_time) if ingestion_time else F.current_timestamp()
    return df.select("countries", F.col("_metadata.file_name").alias("filename"), stamp.alias("ingestion_time"))
