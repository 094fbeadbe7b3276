"""The live ingestion: landed JSON files -> bronze -> silver, run after run.

Each run processes what has arrived and stops (``availableNow``); the next
run resumes from the checkpoint. Bronze and silver are separate queries with
separate checkpoints, and bronze finishes before silver starts. Silver
floors the file-name time to 10-minute slots, drops rows at or below a
30-minute watermark on that slot and writes each (station_id, ts) once; the
key contains the watermark column, so the deduplication state is evicted
as the watermark passes and stays bounded.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockcast import settings
from dockcast.functions.time import filename_timestamp, floor_to_slot
from dockcast.operators import series, snapshots
from dockcast.sources.snapshots import snapshot_schema, stream_json_documents

log = logging.getLogger(__name__)

SILVER_COLUMNS = ["ts", "station_id", "bikes", "maintenance", "station_name", "lat", "lng"]


@dataclass
class RunReport:
    """Row counts of one run of a streaming query, summed over its micro-batches."""

    input_rows: int = 0
    late_rows: int = 0
    written_rows: int = 0
    set_aside: int = 0
    batches: int = 0
    extra: dict = field(default_factory=dict)


def bronze_schema() -> StructType:
    """Schema of the bronze table: the document plus file name and ingestion time."""
    return snapshot_schema().add("filename", "string").add("ingestion_time", "timestamp")


def slot_dedup(stream: DataFrame, lateness: str = settings.LATENESS) -> DataFrame:
    """Drop rows whose slot is at or below the watermark, then keep one row per station and slot."""
    return stream.withWatermark("ts", lateness).dropDuplicates(["station_id", "ts"])


def refine_snapshots(bronze_stream: DataFrame, lateness: str = settings.LATENESS) -> DataFrame:
    """Bronze documents to silver rows: flatten, floor to slots, watermark, deduplicate.

    Documents are counted after the needed fields are chosen; counted before,
    all fields of all places would be read.
    """
    documents = snapshots.document_places(bronze_stream).observe(
        "documents", F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ts").isNull()).alias("set_aside"))
    rows = snapshots.station_rows(documents)
    rows = rows.withColumn("ts", floor_to_slot(F.col("ts"))).observe(
        "station_rows", F.count(F.lit(1)).alias("rows"))
    return slot_dedup(rows, lateness).select(*SILVER_COLUMNS)


def refine_readings(readings_stream: DataFrame, lateness: str = settings.LATENESS) -> DataFrame:
    """The flat readings feed to silver rows: station rows, slot, watermark, deduplicate."""
    rows = series.station_rows(readings_stream).withColumn("ts", floor_to_slot(F.col("observed_at")))
    return slot_dedup(rows, lateness).select(*SILVER_COLUMNS, "observed_at")


def _progress(query: StreamingQuery) -> list:
    """Wait for the run to end and return the progress of all its micro-batches.

    A query remembers only its newest updates, so they are gathered while it
    runs; a gap in the batch numbers is an error, not a lower count.
    """
    found, ended = {}, False
    while not ended:
        ended = query.awaitTermination(0.2)
        found |= {(p.batchId, p.timestamp): p for p in query.recentProgress}
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")
    batches = {batch for batch, _ in found}
    if batches and max(batches) - min(batches) + 1 != len(batches):
        raise RuntimeError(f"stream {query.name}: progress of some micro-batches is missing")
    return [found[key] for key in sorted(found)]


def _report(progress: list, observed: str | None = None) -> RunReport:
    report = RunReport()
    for p in progress:
        report.batches += 1
        report.input_rows += int(p.numInputRows or 0)
        for op in p.stateOperators or []:
            report.late_rows += int(op.numRowsDroppedByWatermark or 0)
        if observed and p.observedMetrics and observed in p.observedMetrics:
            row = p.observedMetrics[observed]
            report.written_rows += int(row["rows"] or 0)
            if "set_aside" in row:
                report.set_aside += int(row["set_aside"] or 0)
    return report


def append_available(df: DataFrame, path: str, checkpoint: str, name: str,
                     observed: str | None = None) -> RunReport:
    """Append everything available to the Parquet table at ``path`` and stop."""
    query = (df.writeStream.format("parquet").outputMode("append").queryName(name)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
    return _report(_progress(query), observed)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _session_settings(spark: SparkSession, settings_by_key: dict[str, str]) -> Iterator[None]:
    """Set these session settings for a while; a query started meanwhile copies them."""
    previous = {k: spark.conf.get(k, None) for k in settings_by_key}
    for k, v in settings_by_key.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _start_stateful(spark: SparkSession, writer, path: str, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with its state in RocksDB (off-heap, spills to disk, scales to many keys).

    Both settings only matter on a query's first run, after which the
    checkpoint keeps them.
    """
    keys = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    if state_partitions:
        keys["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _session_settings(spark, keys):
        return writer.start(path)


def _require(**locations: str) -> None:
    missing = [k for k, v in locations.items() if not v]
    if missing:
        raise ValueError(f"empty location argument: {', '.join(missing)}")


def ingest_bronze(spark: SparkSession, landing_glob: str, bronze_path: str, checkpoint: str,
                  ingestion_time: datetime | None = None, local_names: bool = True) -> RunReport:
    """New landed JSON files to the bronze table, with file name and this load's ingestion time."""
    _require(landing=landing_glob, bronze=bronze_path, checkpoint=checkpoint)
    docs = stream_json_documents(spark, landing_glob, ingestion_time, local_names)
    return append_available(docs, bronze_path, checkpoint, "bronze")


def refine_bronze(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                  lateness: str = settings.LATENESS, state_partitions: int | None = None) -> RunReport:
    """New bronze rows to silver. Counts: documents read, rows late, rows written, names set aside.

    ``state_partitions`` sets the number of deduplication state partitions
    on the first run; later runs keep the number stored in the checkpoint.
    """
    _require(bronze=bronze_path, silver=silver_path, checkpoint=checkpoint)
    bronze = spark.readStream.schema(bronze_schema()).parquet(bronze_path)
    silver = refine_snapshots(bronze, lateness).observe("silver", F.count(F.lit(1)).alias("rows"))
    query = _start_stateful(spark, silver.writeStream.format("parquet").outputMode("append").queryName("silver")
                            .option("checkpointLocation", checkpoint).trigger(availableNow=True),
                            silver_path, state_partitions)
    progress = _progress(query)
    report = _report(progress, "silver")
    report.extra["station_rows"] = 0
    for p in progress:
        if p.observedMetrics and "documents" in p.observedMetrics:
            report.set_aside += int(p.observedMetrics["documents"]["set_aside"] or 0)
        if p.observedMetrics and "station_rows" in p.observedMetrics:
            report.extra["station_rows"] += int(p.observedMetrics["station_rows"]["rows"] or 0)
    return report


def set_aside_names(spark: SparkSession, bronze_path: str, table_path: str, checkpoint: str) -> RunReport:
    """Documents whose file name carries no event time, appended to a quarantine table."""
    bronze = spark.readStream.schema(bronze_schema()).parquet(bronze_path)
    bad = (bronze.where(filename_timestamp(F.col("filename")).isNull())
           .select("filename", "ingestion_time", F.lit("bad_filename").alias("reason"))
           .observe("set_aside", F.count(F.lit(1)).alias("rows")))
    return append_available(bad, table_path, checkpoint, "set_aside", "set_aside")


def stream_readings_silver(spark: SparkSession, source_path: str, schema: StructType, silver_path: str,
                           checkpoint: str, lateness: str = settings.LATENESS,
                           max_files_per_trigger: int | None = None) -> RunReport:
    """New files of a readings landing folder (Parquet) to the silver table."""
    _require(source=source_path, silver=silver_path, checkpoint=checkpoint)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    silver = refine_readings(reader.parquet(source_path), lateness).observe(
        "silver", F.count(F.lit(1)).alias("rows"))
    query = _start_stateful(spark, silver.writeStream.format("parquet").outputMode("append")
                            .queryName("readings_silver").option("checkpointLocation", checkpoint)
                            .trigger(availableNow=True), silver_path)
    return _report(_progress(query), "silver")


@dataclass
class IngestionPaths:
    """Locations used by the ingestion job; every one is required."""

    landing: str
    bronze: str
    silver: str
    gold: str
    quarantine: str
    checkpoints: str

    def check(self) -> None:
        _require(**self.__dict__)


def ingestion_run(spark: SparkSession, paths: IngestionPaths, ingestion_time: datetime | None = None,
                  local_names: bool = True, state_partitions: int | None = None) -> dict[str, RunReport]:
    """One daily run: bronze, then silver and set-aside names side by side, then gold rebuilt from all silver.

    Spark looks up new files in a job of its own, by default with a task for
    each file. A load has many small files, so each core gets one task instead.
    """
    paths.check()
    lookup = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}
    with _session_settings(spark, lookup):
        return _ingest(spark, paths, ingestion_time, local_names, state_partitions)


def _ingest(spark: SparkSession, paths: IngestionPaths, ingestion_time: datetime | None, local_names: bool,
            state_partitions: int | None) -> dict[str, RunReport]:
    reports = {"bronze": ingest_bronze(spark, paths.landing, paths.bronze, f"{paths.checkpoints}/bronze",
                                       ingestion_time, local_names)}
    if not _has_files(spark, paths.bronze):
        return reports
    with ThreadPoolExecutor(1) as beside:
        set_aside = beside.submit(set_aside_names, spark, paths.bronze, paths.quarantine, f"{paths.checkpoints}/set_aside")
        reports["silver"] = refine_bronze(spark, paths.bronze, paths.silver, f"{paths.checkpoints}/silver",
                                          state_partitions=state_partitions)
        reports["set_aside"] = set_aside.result()
    if _has_files(spark, paths.silver):
        # silver holds one row per key, so gold is its projection, rebuilt whole on every run
        spark.read.parquet(paths.silver).select("station_id", "ts", "bikes").write.mode("overwrite").parquet(
            paths.gold)
    s = reports["silver"]
    log.info("ingestion run: %d documents read, %d rows late, %d silver rows written, %d names set aside",
             s.input_rows, s.late_rows, s.written_rows, s.set_aside)
    return reports


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
