"""A cheap first look before a join that would otherwise move every text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 16


def likely_among(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose long ``column`` may be among the same column of ``keys``.

    The keys set bits in a table of fixed size (64 bits in each of ``WORDS``
    numbers), whatever their number. No row with a key is lost, some others
    pass, and a join with ``keys`` has to follow; it then moves only the rows
    that pass.
    """
    spark = frame.sparkSession
    slot = f"pmod(xxhash64(`{column}`), {WORDS * 64})"
    words = keys.selectExpr(f"int({slot}) as slot").groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
    table = (spark.range(WORDS).withColumnRenamed("id", "word").join(words, "word", "left")
             .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
             .selectExpr("all.bits as bits"))
    name = f"key_bits_{uuid.uuid4().hex}"
    table.createOrReplaceTempView(name)
    kept = frame.filter(F.expr(
        f"(shiftright(get((select bits from {name}), int({slot} div 64)), int({slot} % 64)) & 1L) = 1L"))
    kept.schema
    spark.catalog.dropTempView(name)
    return kept
