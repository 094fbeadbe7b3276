"""The gold table kept current from the snapshot stream, run by run.

A run is one load of documents, known by its ingestion time. Rows at or before
the latest slot of earlier runs less the allowed lateness are late and dropped.
The rest is merged into the gold rows of the days they touch: the earliest
document of each slot wins. That choice is the same however often a row is
seen, and lateness is measured against earlier micro-batches only, so a batch
that is replayed after a failure leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import snapshots
from dockcast.operators.tables import create_if_absent, replace_partitions
from dockcast.session import new_work_dir, use_utc
from dockcast.sources.tables import table_path

GOLD = "station_id bigint, ts timestamp, bikes bigint, observed_at timestamp, day date"
RUNS = "run timestamp, station_rows bigint, late_rows bigint, last_slot timestamp, batch bigint"


def earliest(rows: DataFrame) -> DataFrame:
    """One row per station and slot: the earliest document, ties to the fewest bikes."""
    return (rows.groupBy("station_id", "ts", "day").agg(F.min(F.struct("observed_at", "bikes")).alias("first"))
            .select("station_id", "ts", "first.bikes", "first.observed_at", "day"))


def merge_batch(documents: DataFrame, batch: int, gold_path: str, runs_path: str, lateness: int = settings.LATENESS_SECONDS) -> None:
    """Merge the runs of one micro-batch, oldest first, into gold, and count the rows of each run."""
    spark = documents.sparkSession
    rows = (snapshots.snapshot_observations(documents, keep=["ingestion_time"]).where(F.col("bikes").isNotNull())
            .select("station_id", "ts", "bikes", "observed_at", F.to_date("ts").alias("day"), F.col("ingestion_time").alias("run")))
    earlier = spark.read.schema(RUNS).parquet(runs_path).where(F.col("batch") < batch).agg(F.max("last_slot")).first()[0]
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # One row per load of the batch meets in this window.
    marks = rows.groupBy("run").agg(F.max("ts").alias("last_slot")).withColumn(
        "mark", F.greatest(F.max("last_slot").over(before), F.lit(earlier).cast("timestamp")) - F.make_interval(secs=F.lit(lateness)))
    judged = rows.join(marks, "run").withColumn("late", F.coalesce(F.col("ts") <= F.col("mark"), F.lit(False))).checkpoint(eager=True)
    fresh = judged.where(~F.col("late"))
    stored = spark.read.schema(GOLD).parquet(gold_path).join(fresh.select("day").distinct(), "day", "left_semi")
    columns = ["station_id", "ts", "bikes", "observed_at", "day"]
    replace_partitions(spark, earliest(stored.select(*columns).unionByName(fresh.select(*columns))), gold_path, "day")
    counts = judged.groupBy("run").agg(F.count("*").alias("station_rows"), F.count_if("late").alias("late_rows"),
                                       F.max("last_slot").alias("last_slot")).withColumn("batch", F.lit(batch).cast("long"))
    replace_partitions(spark, counts, runs_path, "batch")


def keep_gold(spark: SparkSession, documents: DataFrame, root: str, lateness: int = settings.LATENESS_SECONDS) -> DataFrame:
    """Merge everything new in the stream ``documents`` into the gold table under ``root`` and return the table.

    The next call goes on where this one stopped.
    """
    gold_path, runs_path = f"{root}/gold", f"{root}/runs"
    for path, schema, part in ((gold_path, GOLD, "day"), (runs_path, RUNS, "batch")):
        create_if_absent(spark, spark.createDataFrame([], schema), path, [part])
    query = (documents.writeStream.foreachBatch(lambda rows, batch: merge_batch(rows, batch, gold_path, runs_path, lateness))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(GOLD).parquet(gold_path).select("station_id", "ts", "bikes")


def live_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold after the last run of the snapshot table, read as a stream."""
    use_utc(spark)
    path = table_path(data_dir, "snapshots")
    schema = spark.read.parquet(path).schema
    # A stream takes a table that is one file only by a pattern, not by its plain path.
    documents = spark.readStream.schema(schema).parquet(path.replace(".parquet", "[.]parquet"))
    return keep_gold(spark, documents, root or new_work_dir(spark, "live"))
