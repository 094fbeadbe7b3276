"""Exact duplicates found by comparing recipes of content-defined chunks.

Each text is cut where its content says so (after sentence ends), so equal
passages give equal chunks. A chunk is named by a 64-bit identifier that is
checked against a second digest over the whole corpus; a document is then the
ordered list of its identifiers, and only these short lists are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import read_table, stored

# At least 256 characters, then on to the next sentence end if one comes within 1,024.
CHUNK = r"(?s).{1,256}(?:.{0,1024}?[.!?] )?"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def recipes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_sha256 and the ordered identifiers of its chunks."""
    norm = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    chunks = norm.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                         F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    digest = lambda chunk: F.conv(F.substring(F.sha2(chunk, 256), 1, 15), 16, 10).cast("long")
    named = stored(chunks.select("doc_id", "text_sha256", F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
                                 F.transform("chunks", digest).alias("checks")), "recipes")
    pairs = named.select(F.explode(F.arrays_zip("recipe", "checks")).alias("chunk"))
    clashes = (pairs.groupBy("chunk.recipe").agg(F.min("chunk.checks").alias("low"), F.max("chunk.checks").alias("high"))
               .filter("low <> high"))
    if clashes.isEmpty():
        return named.drop("checks")
    return named.withColumn("recipe", F.concat("recipe", "checks")).drop("checks")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white space is normalised; the
    smallest doc_id of a group stays. Of repeated rows with that doc_id one is
    kept. A null doc_id is kept only in a group that has no other. Columns other
    than doc_id and text are not read.
    """
    same = recipes(docs).groupBy("recipe", "text_sha256", "doc_id").agg(F.count("*").alias("rows"))
    same = stored(same, "recipe-rows")
    groups = same.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    return (same.join(groups, "recipe")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Which of all documents are copies, and which row of each group stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
