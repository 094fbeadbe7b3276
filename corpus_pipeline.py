"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes the documents its predecessor kept, as a written table, and
returns those it keeps with the same columns; the last one returns the places
of all tokens in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import decontaminate, language, line_dedup, near_dedup, packing
from dockcast.llm.tables import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters.

    The language found is written where a document has none.
    """
    model = language.fit(*language.labelled_sample(docs))
    found = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    return (language.identify(docs.select(COLUMNS), model).filter(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", found)).select(COLUMNS))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated lines; documents of which nothing is left go."""
    cut = line_dedup.without_repeats(docs.select(COLUMNS))
    changed = F.col("n_removed") > 0
    return (cut.filter(~changed | (F.length(F.trim("text")) > 0))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(COLUMNS))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.one_of_each_class(docs.select(COLUMNS))


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, sf_dir, "benchmark")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark texts", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
