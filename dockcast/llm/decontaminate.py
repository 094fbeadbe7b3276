"""Search for benchmark items inside documents by MinHash containment.

A short item inside a long document hardly shows in a signature of the whole
document. So items are partitioned by size, and for each size class documents
are read in overlapping windows of about that size: an item then makes up a
good part of some window and shares one of ``HASHES`` minima with it almost
surely. Shared minima only propose pairs; the share of the item's five-word
shingles that the document really contains decides. Items too short for one
shingle are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import read_table, stored, with_workers
from .words import Words, mix, shingles, slices, word_hashes

SHINGLE = 5
CONTAINMENT = 0.8
HASHES = 32
SMALLEST = 8
FILTER_BITS = 1 << 22
SLICE_BYTES = 500_000


def size_class(shingle_count: np.ndarray) -> np.ndarray:
    """0 for up to ``SMALLEST`` shingles, then one class for each doubling."""
    return np.ceil(np.log2(np.maximum(shingle_count, SMALLEST) / SMALLEST)).astype(np.int64)


def minima(hashes: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
    """The smallest value of hash function ``number`` in each stretch that begins at ``starts``."""
    factor = np.uint64((0x9E3779B97F4A7C15 * (2 * number + 1)) & 0xFFFFFFFFFFFFFFFF)
    return np.minimum.reduceat((hashes ^ (hashes >> np.uint64(29 + number % 5))) * factor, starts)


def named(values: np.ndarray, number: int, size: int) -> np.ndarray:
    """Search keys of minima: hash function and size class are part of the key."""
    return mix(values + np.uint64(number * 64 + size)).view(np.int64)


def item_keys(items: DataFrame, shingle: int, hashes: int) -> DataFrame:
    """Search keys of every item: item_id, size (its class), key."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = shingles(word_hashes(batch["text"]), shingle)
            counts = np.diff(words.bounds)
            filled = np.flatnonzero(counts)
            if not len(filled):
                continue
            sizes = size_class(counts[filled])
            for number in range(hashes):
                least = minima(words.hashes, words.bounds[filled], number)
                keys = np.array([named(least[i:i + 1], number, int(s))[0] for i, s in enumerate(sizes)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(filled)), pa.array(sizes), pa.array(keys)], ["item_id", "size", "key"])

    return stored(items.select("item_id", "text").mapInArrow(sign, "item_id long, size long, key long"), "item-keys")


def window_keys(words: Words, sizes: list[int], hashes: int, passes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and keys of all windows, of the size classes in use, that pass the filter.

    Texts are cut into blocks of ``SMALLEST`` shingles. A window of class s has
    2**(s + 1) blocks and begins at every 2**s-th block, so any item of the
    class lies whole in one.
    """
    counts = np.diff(words.bounds)
    blocks = -(-counts // SMALLEST)
    owner = np.repeat(np.arange(len(counts)), blocks)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    if not len(owner):
        return owner, np.zeros(0, np.int64)
    starts = words.bounds[owner] + inner * SMALLEST
    texts, keys = [], []
    for number in range(hashes):
        least = minima(words.hashes, starts, number)
        row, place = owner, inner
        for size in range(max(sizes) + 1):
            following = np.append(row[1:] == row[:-1], False)
            window = np.where(following, np.minimum(least, np.append(least[1:], least[-1:])), least)
            if size in sizes:
                found = named(window, number, size)
                kept = passes[found & (len(passes) - 1)]
                texts.append(row[kept])
                keys.append(found[kept])
            half = place % 2 == 0
            least, row, place = window[half], row[half], place[half] // 2
    return np.concatenate(texts), np.concatenate(keys)


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Which of ``bits`` slots hold a key: of fixed size however many keys there are."""
    slots = keys.selectExpr(f"int(key & {bits - 1}) as slot")
    words = slots.groupBy(F.expr("slot div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, slot % 32))").alias("set"))
    passes = np.zeros(bits // 32, "<u4")
    for row in words.collect():
        passes[row["word"]] = row["set"]
    return np.unpackbits(passes.view(np.uint8), bitorder="little").astype(bool)


def short_items(docs: DataFrame, items: DataFrame, shingle: int) -> DataFrame | None:
    """Documents with all words of an item of fewer than ``shingle`` words in a row; None without such items."""

    def keys_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and keys of all runs of ``size`` words."""
        runs = shingles(words, size)
        texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(runs.bounds))
        whole = np.diff(words.bounds)[texts] >= size
        return texts[whole], named(runs.hashes[whole], 0, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = word_hashes(batch["text"])
            for size in range(1, shingle):
                texts, keys = keys_of(words, size)
                own = np.diff(words.bounds)[texts] == size
                yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(texts[own])), pa.array(keys[own])], ["item_id", "key"])

    wanted = stored(items.select("item_id", "text").mapInArrow(sign, "item_id long, key long").distinct(), "short-items")
    if wanted.isEmpty():
        return None
    passes = docs.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            words = word_hashes(batch["text"])
            for size in range(1, shingle):
                texts, keys = keys_of(words, size)
                kept = passes.value[keys & (FILTER_BITS - 1)]
                pairs = np.unique(np.stack([texts[kept], keys[kept]]), axis=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(pairs[0])), pa.array(pairs[1])], ["doc_id", "key"])

    found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, key long")
    return found.join(wanted, "key").select("doc_id", "item_id", F.lit(1.0).alias("share"))


def contained(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle: int = SHINGLE,
              hashes: int = HASHES) -> DataFrame:
    """Items found in documents: doc_id, item_id, share (of the item's shingles that the document contains).

    Items and documents without words match nothing, nor do rows with a null
    item_id or doc_id. An item of fewer than ``shingle`` words is found where
    all its words stand in a row. Repeated rows give one row per pair.
    """
    with_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null")
    keys = item_keys(items, shingle, hashes)
    sizes = [r["size"] for r in keys.select("size").distinct().collect()]
    schema = "doc_id long, item_id long, share double"
    if not sizes:
        return docs.sparkSession.createDataFrame([], schema)
    passes = docs.sparkSession.sparkContext.broadcast(key_filter(keys))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            texts, found = window_keys(shingles(word_hashes(batch["text"]), shingle), sizes, hashes, passes.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(texts)), pa.array(found)], ["doc_id", "key"])

    windows = docs.mapInArrow(search, "doc_id long, key long")
    pairs = stored(windows.join(keys, "key").select("doc_id", "item_id").distinct(), "proposed")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            inside = shingles(word_hashes(batch["text"]), shingle)
            wanted = shingles(word_hashes(batch["item"]), shingle)
            share = [float(np.isin(w := np.unique(wanted.hashes[a:b]), inside.hashes[c:d]).sum() / max(len(w), 1))
                     for a, b, c, d in zip(wanted.bounds, wanted.bounds[1:], inside.bounds, inside.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(share, pa.float64())],
                                             ["doc_id", "item_id", "share"])

    both = docs.join(pairs, "doc_id").join(items.withColumnRenamed("text", "item"), "item_id")
    shares = both.select("doc_id", "item_id", "text", "item").mapInArrow(verify, schema)
    short = short_items(docs, items, shingle)
    if short is not None:
        shares = shares.unionByName(short)
    return shares.groupBy("doc_id", "item_id").agg(F.max("share").alias("share")).filter(F.col("share") >= containment)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, with all their columns.

    Texts are told apart by a hash, so a doc_id may be null or repeated. Other
    columns may have any names.
    """
    keyed = docs.select(F.xxhash64("text").alias("body"), F.struct("*").alias("row"))
    found = contained(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items, containment)
    return keyed.join(found.select(F.col("doc_id").alias("body")).distinct(), "body", "left_anti").select("row.*")


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, over all documents and items."""
    return contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
