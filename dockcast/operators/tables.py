"""Table writes on plain Parquet folders: overwrite, create-if-absent, upsert, change lists.

Tables are folders of Parquet files. The upsert partitions the table by a
date derived from its key, rewrites only the partitions an update touches
(dynamic partition overwrite) and leaves every other partition's files as
they are. The merged partitions are checkpointed to the shared folder
before they replace the old ones, so the write never reads the files it is
replacing and a lost executor only recomputes its own tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.session import ensure_checkpoint_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back.

    A partitioned table is first clustered by its partition columns, so a small
    partition is one file, while a large one is still split between tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def create_if_absent(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> bool:
    """Create an empty table with ``df``'s schema unless one exists; True when created."""
    if table_exists(spark, path):
        return False
    writer = df.limit(0).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
           partition_col: str, partition_expr: Column) -> DataFrame:
    """Update every column of rows whose key matches, insert the rest, keep all other rows.

    ``partition_expr`` derives the partition from the key, so a key always
    lives in one partition. Exact repeated update rows count once; two
    different rows for one key reject the batch. Returns the table.
    """
    ensure_checkpoint_dir(spark)
    staged = updates.distinct().withColumn(partition_col, partition_expr).checkpoint(eager=True)
    if not staged.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        raise ValueError(f"update batch has two different rows for one key of {keys}")
    columns = staged.columns
    if not table_exists(spark, path):
        staged.hint("rebalance", F.col(partition_col)).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return spark.read.parquet(path)
    touched = staged.select(partition_col).distinct()
    target = spark.read.schema(staged.schema).parquet(path).join(touched, partition_col, "left_semi").select(*columns)
    kept = target.join(staged.select(*keys), keys, "left_anti")
    merged = kept.unionByName(staged).hint("rebalance", F.col(partition_col)).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return spark.read.schema(staged.schema).parquet(path)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df``; others stay as stored."""
    ensure_checkpoint_dir(spark)
    staged = df.hint("rebalance", F.col(partition_col)).checkpoint(eager=True)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return spark.read.parquet(path)


def snapshot_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows inserted, updated and deleted between two versions of a table.

    Values compare null-safely, and NaN equals NaN as everywhere in Spark SQL.
    Updated and inserted rows carry the new values, deleted rows the old ones.
    """
    values = [c for c in after.columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in values], F.lit(True).alias("_in_a"))
    joined = b.join(a, keys, "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    change = (F.when(F.col("_in_b").isNull(), F.lit("insert"))
              .when(F.col("_in_a").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    out = [F.when(F.col("_in_a").isNull(), F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c)
           for c in values]
    return (joined.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select(*keys, "change_type", *out))


def day_fingerprints(df: DataFrame, day: str) -> DataFrame:
    """One row per day that tells its rows from any others, in whatever order they are: day, rows, total, mixed."""
    columns = sorted(c for c in df.columns if c != day)
    row = df.select(day, F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("hash"))
    return row.groupBy(day).agg(F.count("*").alias("rows"), F.sum(F.col("hash").cast("decimal(20,0)")).alias("total"),
                                F.bit_xor(F.xxhash64("hash")).alias("mixed"))


def daily_changes(before: DataFrame, after: DataFrame, prints_before: DataFrame, prints_after: DataFrame,
                  keys: list[str], day: str) -> DataFrame:
    """The same as :func:`snapshot_changes` for tables partitioned by ``day``, reading only days that differ.

    ``day`` derives from the keys. The fingerprints say which days differ; there
    is one per day, so that the list of days is short.
    """
    unequal = prints_before.join(prints_after.select(day, *[F.col(c).alias(f"_{c}") for c in ("rows", "total", "mixed")]), day, "full")
    same = F.lit(True)
    for c in ("rows", "total", "mixed"):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    days = [r[0] for r in unequal.where(~same).select(day).collect()]
    old, new = (df.where(F.col(day).isin(days)).drop(day) for df in (before, after))
    return snapshot_changes(old, new, keys)


def preview_rows(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order, a stable sample for logs and signatures."""
    return df.orderBy(*keys).limit(n)
