"""Removal of repeated runs of lines with a distributed suffix array over lines.

Every line of the corpus is a symbol and every document a string of symbols.
Prefix doubling ranks all positions by their next 1, 2, 4, ... lines: the rank
of a run of twice the length is the order of the pair of ranks of its halves.
Positions of equal rank form an interval of suffixes with that many lines in
common. Positions whose rank is unique have their final order and leave the
work, so each round handles only what still repeats. The earliest place of an
interval keeps its lines; the runs at all later places are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import read_table, stored

MIN_CHARS = 20
DOC = ["_doc", "_body"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents are told apart by doc_id and text; a null doc_id comes first in order."""
    return (docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
            .withColumn("_body", F.xxhash64("text")))


def _ranked(positions: DataFrame, symbols: list[str]) -> DataFrame:
    """Positions that share their symbols with others, with the order of the symbols as ``rank``."""
    place = F.struct(*DOC, "line")
    intervals = (positions.groupBy(*symbols).agg(F.count("*").alias("members"), F.min(place).alias("first"))
                 .filter("members > 1").drop("members"))
    ordered = stored(intervals.orderBy(*symbols).withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return stored(positions.join(ordered, symbols).withColumn("later", F.col("first") < place)
                  .drop("first", *symbols), "suffixes")


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Maximal runs of lines to remove: _doc, _body, start (line from 0) and end (exclusive).

    A run is removed where the same lines also start at an earlier place: a
    smaller doc_id, or an earlier line of the same document. A line that
    repeats on its own needs ``min_chars`` characters; two or more lines in a
    row need none. Blank lines don't count as lines.
    """
    lines = _keyed(docs.select("doc_id", "text")).select(*DOC, F.posexplode(F.split("text", "\n")).alias("at", "content"))
    lines = lines.filter(F.length(F.trim("content")) > 0)
    symbols = stored(lines.select(*DOC, "at", F.unhex(F.substring(F.sha2("content", 256), 1, 32)).alias("symbol"),
                                  (F.length("content") >= min_chars).alias("long")).distinct(), "lines")
    line = F.row_number().over(Window.partitionBy(*DOC).orderBy("at")) - 1
    suffixes = _ranked(symbols.withColumn("line", line), ["symbol"])
    runs = [suffixes.filter("later and long").select(*DOC, "line", F.lit(1).alias("lines"))]
    places = suffixes.select(*DOC, "line", "at")
    length = 1
    while not suffixes.isEmpty():
        after = suffixes.select(*DOC, (F.col("line") - length).alias("line"), F.col("rank").alias("next"))
        pairs = suffixes.select(*DOC, "line", "rank").join(after, [*DOC, "line"]).withColumnRenamed("rank", "own")
        suffixes = _ranked(pairs, ["own", "next"])
        length *= 2
        runs.append(suffixes.filter("later").select(*DOC, "line", F.lit(length).alias("lines")))
    by_line = Window.partitionBy(*DOC).orderBy("line", "lines")
    reach = F.max(F.col("line") + F.col("lines")).over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    found = reduce(DataFrame.unionByName, runs).withColumn("begins", F.coalesce(F.col("line") > reach, F.lit(True)))
    found = found.withColumn("run", F.sum(F.col("begins").cast("int")).over(by_line))
    merged = found.groupBy(*DOC, "run").agg(F.min("line").alias("line"), F.max(F.col("line") + F.col("lines")).alias("end"))
    last = places.select(*DOC, (F.col("line") + 1).alias("end"), (F.col("at") + 1).alias("end_at"))
    return (merged.join(places, [*DOC, "line"]).join(last, [*DOC, "end"])
            .select(*DOC, F.col("at").alias("start"), F.col("end_at").alias("end")))


def without_repeats(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows and columns of ``docs``, the text without its repeated runs, plus n_lines and n_removed.

    A null text stays null with no lines; a document of which nothing is left
    has the empty text. Repeated rows (same doc_id and text) share their places
    and are treated alike. Columns named n_lines or n_removed are replaced.
    """
    runs = repeated_runs(docs, min_chars)
    removed = runs.groupBy(*DOC).agg(F.flatten(F.collect_list(F.expr("sequence(start, end - 1)"))).alias("_removed"))
    lines = F.split("text", "\n")
    rows = docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))
    joined = _keyed(rows).join(removed, DOC, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    own = [F.col("_row")[c].alias(c) if c != "text" else text.alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*own, F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"))


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """All documents with later copies of repeated lines removed."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
