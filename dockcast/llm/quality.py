"""Text quality as the perplexity under a language model of trusted text.

The model is an interpolated n-gram model over bytes with modified Kneser-Ney
discounts: case, marks and the make-up of words all tell prose from junk. It
stays in Spark tables that grow with the trusted text, and texts are scored by
joining their n-grams with it.

For that, the log probability of a text is written as a sum over its n-grams
alone. A byte costs as much as an unknown one. Each n-gram that the model has
adds what it gains over the next lower order, and the weight that the model
gives to lower orders where the n-gram is a context. So one number per n-gram
is enough, and an n-gram that is missing adds nothing.

The key of an n-gram is made of its symbols, ``BITS`` bits each, the newest one
last. Its ending and its context are read from the key, so only the key travels.

N-grams that make up at least a share of ``FREQUENT`` of trusted text are also
sent to all executors. There are at most ``1 / FREQUENT`` of each order, however
large the corpus, and far fewer in natural text; only the others have to be joined. A bit table of fixed
size shows for most n-grams that the model lacks them; these are not sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import read_table, stored, with_workers
from .words import mix, slices, text_bytes

ORDER = 5
BITS = 9
FREQUENT = 1e-7
QUANTILE = 0.995
START, END = np.uint64(1), np.uint64(2)
SLOTS = 1 << 22
FILTER_WORDS = 1 << 21
IDS_AT_ONCE = 4_000_000


class Model(NamedTuple):
    """Log probability of an unknown symbol, what each n-gram adds (key, value, times in the text), and the text's symbols."""

    unknown: float
    grams: DataFrame
    symbols: int


def gram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each place, one array per order, and where each text's places begin.

    A text has a place for its start, each byte and its end; an empty one has
    none. Before the start there are more starts.
    """
    data, offsets = text_bytes(texts)
    count = np.diff(offsets)
    bounds = np.concatenate(([0], np.cumsum(np.where(count > 0, count + 2, 0))))
    starts, ends = bounds[:-1][count > 0], bounds[1:][count > 0] - 1
    symbols = np.zeros(bounds[-1], np.uint64)
    inside = np.ones(len(symbols), bool)
    inside[starts] = inside[ends] = False
    symbols[starts], symbols[ends], symbols[inside] = START, END, data + np.uint64(3)
    keys = [symbols]
    for _ in range(order - 1):
        before = np.roll(keys[-1], 1)
        before[starts] = keys[-1][starts]
        keys.append(before << np.uint64(BITS) | symbols)
    return keys, bounds


def ending(size: int) -> Column:
    """Key of the last ``size`` symbols of the n-gram in the column ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))


def counted(texts: DataFrame, order: int) -> DataFrame:
    """N-grams of the highest order that end after a text's start: gram (key) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, bounds = gram_keys(batch["text"], order)
            predicted = np.ones(len(keys[0]), bool)
            predicted[bounds[:-1][np.diff(bounds) > 0]] = False
            grams, n = np.unique(keys[-1][predicted], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discount(table: DataFrame) -> Column:
    """What an n-gram seen once, twice or more often gives to others, from how many n-grams are seen 1 to 4 times."""
    seen = {r["n"]: r["grams"] for r in table.filter("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    ones, twos = seen.get(1, 0), seen.get(2, 0)
    base = ones / (ones + 2 * twos) if ones and twos else 0.5
    steps = [min(max(k - (k + 1) * base * seen.get(k + 1, 0) / seen[k], 0.1), k - 0.1) if seen.get(k) and seen.get(k + 1) else k * 0.5
             for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])


def kneser_ney(texts: DataFrame, order: int = ORDER) -> Model:
    """The interpolated model of ``texts``.

    Below the highest order an n-gram counts once for each symbol it follows.
    """
    tables = [stored(counted(texts, order).withColumn("times", F.col("n")), "grams")]
    for k in range(order - 1, 0, -1):
        tables.append(stored(tables[-1].groupBy(ending(k).alias("gram")).agg(F.count("*").alias("n"), F.sum("times").alias("times")), "grams"))
    single = tables[-1].withColumn("off", discount(tables[-1]))
    sums = single.agg(F.sum("n").alias("n"), F.sum("off").alias("off"), F.count("*").alias("kinds"), F.sum("times").alias("times")).first()
    if not sums["n"]:
        return Model(0.0, single.selectExpr("gram as key", "off as value", "times"), 0)
    unknown = sums["off"] / sums["n"] / (sums["kinds"] + 1)
    lower = single.select("gram", ((F.col("n") - F.col("off")) / sums["n"] + unknown).alias("chance"), "times")
    parts = [lower.select(F.col("gram").alias("key"), F.log(F.col("chance") / unknown).alias("value"), "times")]
    for k, table in enumerate(reversed(tables[:-1]), 2):
        table = table.withColumn("off", discount(table)).withColumn("context", F.shiftright("gram", BITS)).withColumn("ending", ending(k - 1))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"),
                                                F.sum("times").alias("context_times"))
        below = F.col("weight") * F.col("below")
        lower = stored(table.join(contexts, "context").join(lower.select(F.col("gram").alias("ending"), F.col("chance").alias("below")), "ending")
                       .select("gram", ((F.col("n") - F.col("off")) / F.col("total") + below).alias("chance"),
                               below.alias("otherwise"), "times"), "chances")
        parts += [lower.select(F.col("gram").alias("key"), F.log(F.col("chance") / F.col("otherwise")).alias("value"), "times"),
                  contexts.select(F.col("context").alias("key"), F.log("weight").alias("value"), F.col("context_times").alias("times"))]
    grams = reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.sum("value").alias("value"), F.max("times").alias("times"))
    return Model(math.log(unknown), stored(grams, "model"), sums["times"])


def places(known: np.ndarray, slots: np.ndarray, keys: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted ``known``, or -1; ``slots`` has a place to try first for the last bits of its hash ``spread``."""
    at = slots[spread & (SLOTS - 1)]
    missed = np.flatnonzero(known[at] != keys)
    at[missed] = np.minimum(np.searchsorted(known, keys[missed]), len(known) - 1)
    missed = missed[known[at[missed]] != keys[missed]]
    at[missed] = -1
    return at


def hashed(keys: np.ndarray) -> np.ndarray:
    """Keys with their bits spread, as signed numbers."""
    return mix(keys.view(np.uint64)).view(np.int64)


def key_bits(grams: DataFrame) -> np.ndarray:
    """A table of ``FILTER_WORDS`` numbers in which the hash of every key has its bit set."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = hashed(batch["key"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(spread >> 6 & FILTER_WORDS - 1), pa.array(np.left_shift(1, spread & 63))], ["word", "bit"])

    words = grams.select("key").mapInArrow(bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def perplexities(docs: DataFrame, model: Model, order: int = ORDER, frequent: float = FREQUENT) -> DataFrame:
    """Perplexity per byte of each different text: _text (its hash) and perplexity; empty texts are missing.

    The sum over a text's frequent n-grams travels as a row of its own, with
    the text's hash as key. Copies of a text within a slice are read once;
    those in other slices add to sum and count alike, which leaves the mean.
    """
    common = model.grams.filter(F.col("times") >= frequent * model.symbols).orderBy("key").select("key", "value").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((*(common[c].to_numpy() for c in ("key", "value")), key_bits(model.grams)))
    unknown = model.unknown

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, bits = shared.value
        slots = np.zeros(SLOTS, np.int32)
        slots[hashed(known) & (SLOTS - 1)] = np.arange(len(known))
        for batch in slices(batches):
            names, first = np.unique(batch["_text"].to_numpy(), return_index=True)
            keys, bounds = gram_keys(batch["text"].take(pa.array(first)), order)
            owner = np.repeat(np.arange(len(names)), np.diff(bounds))
            symbols = np.maximum(np.diff(bounds) - 1, 0)
            sums = symbols * unknown
            for grams in keys:
                grams, spread = grams.view(np.int64), hashed(grams)
                at = places(known, slots, grams, spread) if len(known) else np.full(len(grams), -1)
                found = at >= 0
                sums += np.bincount(owner[found], values[at[found]], len(names))
                rare = np.flatnonzero(~found)
                rare = rare[bits[spread[rare] >> 6 & FILTER_WORDS - 1] >> (spread[rare] & 63) & 1 == 1]
                empty = pa.nulls(len(rare), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(names[owner[rare]]), pa.array(grams[rare]), empty.cast(pa.float64()), empty], columns)
            some = symbols > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (names, names, sums, symbols)], columns)

    columns = ["_text", "key", "own", "symbols"]
    asked = docs.select("_text", "text").mapInArrow(look_up, "_text long, key long, own double, symbols long")
    value = F.coalesce("own", "value", F.lit(0.0))
    return (asked.join(model.grams.select("key", "value"), "key", "left").groupBy("_text")
            .agg(F.exp(-F.sum(value) / F.sum("symbols")).alias("perplexity")))


def listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is among the distinct ``ids``.

    The ids are sent to the texts, at most about ``IDS_AT_ONCE`` in one pass, so texts are not shuffled.
    """
    passes = ids.count() // IDS_AT_ONCE + 1
    parts = [ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == k) for k in range(passes)]
    return reduce(DataFrame.unionByName, [docs.join(F.broadcast(part), "doc_id", "left_semi") for part in parts])


def judged(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, threshold, kept.

    ``trusted`` lists the doc_ids of trusted text. The model learns from all of
    them but a fifth, chosen by a hash; a language's threshold is the
    ``quantile`` of perplexity in that fifth, so it holds for unseen text.
    Languages without any take the quantile over all languages.
    Null and empty texts have no perplexity and are not kept.
    Without trusted text all others are. Repeated rows get a result each, equal
    texts the same perplexity. Other columns are not read.
    """
    with_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text",
                       F.xxhash64("text").alias("_text"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    trusted = trusted.select("doc_id").distinct()
    model = kneser_ney(listed(docs, trusted.filter(~unseen)))
    texts = perplexities(docs.filter("text is not null"), model)
    scored = stored(docs.drop("text").join(texts, "_text", "left").drop("_text"), "perplexities")
    known = scored.join(trusted.filter(unseen), "doc_id", "left_semi").filter("perplexity is not null")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    by_language = known.groupBy("lang").agg(limit.alias("own")).withColumnRenamed("lang", "_lang")
    overall = known.agg(limit.alias("all")).first()["all"]
    joined = scored.join(by_language, scored["lang"].eqNullSafe(by_language["_lang"]), "left")
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    return joined.select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                         (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"))


def judged_documents(spark, data_dir: str) -> DataFrame:
    """Quality of all documents against those labelled as good and not toxic."""
    labels = read_table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0")
    return judged(read_table(spark, data_dir, "documents"), labels)
