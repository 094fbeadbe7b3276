"""Ranked lexical search: the best documents for each of a set of queries.

Documents are scored term at a time, the rarest term first. A document gets an
accumulator when a term first scores it. Once all remaining terms together
could not lift a new document to the k-th best score so far, no accumulators
are created any more; those that exist are brought up to their exact scores.

Documents stay where they are read. One pass counts terms over the whole table,
and writes each document's occurrences of query terms, the only ones that
count. Each task then ranks its own documents, and the best of all tasks are
merged. Queries are taken in blocks of bounded size, so their number may grow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import read_table, stored, with_workers
from .words import slices, word_hashes

BEST = 10
# Terms of all queries of a block, with repeats between queries.
BLOCK_TERMS = 200_000
# Weight of a document's length against its average, in hundredths.
LENGTH_SHARE = 90
SCALE = 1_000_000_000

Query = tuple[int, np.ndarray]


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query, as hashes: item (its number), item_id, terms."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = word_hashes(batch["text"])
            terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    found = rows.mapInArrow(hashed, "item_id long, terms array<long>").filter(F.size("terms") > 0)
    return stored(found.withColumn("item", F.monotonically_increasing_id()), "queries")


def blocks(queries: DataFrame, most: int = BLOCK_TERMS) -> Iterator[list[Query]]:
    """Queries in blocks of about ``most`` terms; a query of more terms is a block of its own."""
    block: list[Query] = []
    size = 0
    for row in queries.select("item", "terms").toLocalIterator():
        if block and size + len(row["terms"]) > most:
            yield block
            block, size = [], 0
        block.append((row["item"], np.array(row["terms"], np.int64).view(np.uint64)))
        size += len(row["terms"])
    if block:
        yield block


def occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document with terms: doc_id, length (all its terms), terms (places in ``vocabulary``), times."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            words = word_hashes(batch["text"])
            lengths = np.diff(words.bounds)
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            wanted = known[place] == words.hashes
            owner = np.repeat(np.arange(len(lengths)), lengths)[wanted]
            pairs, times = np.unique(owner * len(known) + place[wanted], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(known)), pa.int32())
            terms = pa.ListArray.from_arrays(bounds, pa.array((pairs % len(known)).astype(np.int32)))
            counts = pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int64)))
            full = pa.array(lengths > 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths), terms, counts],
                                             ["doc_id", "length", "terms", "times"]).filter(full)

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>"), "occurrences")


def best_of(items: list[tuple[int, np.ndarray]], weights: np.ndarray, terms: np.ndarray, rows: np.ndarray,
            impacts: np.ndarray, ids: np.ndarray, count: int, least: dict[int, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``count`` best documents of one batch for each query: item, doc_ids, scores.

    Postings (``terms``, ``rows``, ``impacts``) are sorted by term. ``least``
    holds each query's ``count``-th best score in batches before this one and
    is raised here.
    """
    starts = np.searchsorted(terms, np.arange(len(weights) + 1))
    filled = np.flatnonzero(np.diff(starts))
    bounds = np.zeros(len(weights), np.int64)
    if len(filled):
        bounds[filled] = weights[filled] * np.maximum.reduceat(impacts, starts[filled])
    for item, own in items:
        own = own[bounds[own] > 0]
        own = own[np.lexsort((own, -weights[own]))]
        remaining = np.cumsum(bounds[own][::-1])[::-1]
        scores = np.zeros(len(ids), np.int64)
        bar, creating = least.get(item, 0), True
        for term, rest in zip(own, remaining):
            if creating and len(ids) >= count:
                bar = max(bar, int(np.partition(scores, len(scores) - count)[len(scores) - count]))
            creating = creating and rest >= bar
            found = slice(starts[term], starts[term + 1])
            places, gains = rows[found], weights[term] * impacts[found]
            if not creating:
                known = scores[places] > 0
                places, gains = places[known], gains[known]
            scores[places] += gains
        hits = np.flatnonzero(scores >= max(bar, 1))
        hits = hits[np.lexsort((ids[hits], -scores[hits]))][:count]
        if len(hits) == count:
            least[item] = max(least.get(item, 0), int(scores[hits[-1]]))
        if len(hits):
            yield item, ids[hits], scores[hits]


def ranked_block(docs: DataFrame, block: list[Query], count: int) -> DataFrame:
    """The ``count`` best documents of each task for every query of a block: item, doc_id, score."""
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    found = occurrences(docs, vocabulary)
    totals = found.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    documents, all_terms = totals["documents"], totals["terms"] or 1
    holding = np.zeros(len(vocabulary), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    items = [(item, np.searchsorted(vocabulary, terms)) for item, terms in block]
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        least: dict[int, int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch["length"].to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
            terms, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("terms", "times"))
            damping = 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // all_terms)
            impacts = SCALE * times // (1000 * times + damping[rows])
            order = np.argsort(terms, kind="stable")
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for item, found_ids, scores in best_of(items, weights, terms[order], rows[order], impacts[order], ids, count, least):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), item)), pa.array(found_ids), pa.array(scores)],
                                                 ["item", "doc_id", "score"])

    return found.mapInArrow(rank, "item long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` highest-scoring documents of each query: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case, known by 64-bit hashes. Rare terms weigh more, long documents
    score lower. Equal scores are ranked by doc_id. Documents without terms
    (null and empty texts) are not counted; rows without a doc_id are left out.
    Repeated rows of ``queries`` are one query; rows that share an item_id but
    not their text are ranked each on its own. A query that matches nothing has
    no rows.
    """
    with_workers(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    known = query_terms(queries)
    parts = [stored(ranked_block(docs, block, count), "ranked") for block in blocks(known)]
    schema = "item long, doc_id long, score long"
    best = parts[0] if parts else docs.sparkSession.createDataFrame([], schema)
    for part in parts[1:]:
        best = best.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    placed = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return placed.join(known.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten best-matching documents of all for every benchmark item."""
    return ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
