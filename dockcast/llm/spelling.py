"""Spelling variants: words one letter apart, and the form each of them goes back to.

Near words are found through grams of variable length. A gram grows while it is
common among the words, up to half a word, so lists of words that share a gram
stay short. A word keeps the grams that no other gram of it contains. One edit
can only change grams that end within a short stretch behind it; a word's near
words therefore share all its other grams. Counting the most grams that one
edit can affect gives each word a bound, and only that many lists plus one, the
shortest of the word, have to be merged. Pairs found are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, with_workers
from .words import mix, slices

# Runs of ASCII letters and letters of Western European languages.
WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, RATIO = 6, 5, 5
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
# A gram that more words share than this grows by a letter.
COMMON = 8
# Grams are counted in a table of fixed size; grams that share a slot count together.
SLOTS = 1 << 22
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of every text, repeats included, with A-Z in lower case: doc_id, word. Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def longest_gram(length: int) -> int:
    """The greatest gram length for words of ``length`` letters: half of them with their marked ends."""
    return min((length + 2) // 2, LONGEST_GRAM)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places, and a row of letters for each with a mark at both ends."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.take(pa.array(places)).to_pylist()).encode("utf-32-le"), np.uint32)
        yield places, np.pad(letters.reshape(len(places), length), ((0, 0), (1, 1)), constant_values=1).astype(np.uint64)


def gram_hashes(letters: np.ndarray, span: int) -> np.ndarray:
    """A hash of the ``span`` letters from each place on, one row per word."""
    starts = letters.shape[1] - span + 1
    total = np.zeros((len(letters), starts), np.uint64)
    for k in range(span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + letters[:, k:k + starts]
    return mix(total)


def gram_counts(words: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """How many grams of all ``words`` fall in each slot, as a power of two (0: up to one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            grams = [(gram_hashes(letters, span) % np.uint64(slots)).ravel() for _, letters in by_length(batch["word"])
                     for span in range(SHORTEST_GRAM, longest_gram(letters.shape[1] - 2) + 1)]
            found, times = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(times)], ["slot", "times"])

    sums = words.select("word").mapInArrow(count, "slot int, times long").groupBy("slot").agg(
        F.ceil(F.log2(F.sum("times"))).cast("byte").alias("size")).filter("size > 0").toArrow()
    sizes = np.zeros(slots, np.uint8)
    sizes[sums["slot"].to_numpy()] = sums["size"].to_numpy()
    return sizes


def kept_grams(letters: np.ndarray, limit: int, sizes: np.ndarray, common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams of words of one length, by the place where they start: whether kept, hash, and how common (as in ``sizes``).

    A gram is as long as it has to be to be rare, at most ``limit``, and kept
    if no gram that starts before it contains it.
    """
    width = letters.shape[1]
    starts = width - SHORTEST_GRAM + 1
    grams = gram_hashes(letters, SHORTEST_GRAM)
    ends = np.tile(np.arange(starts) + SHORTEST_GRAM, (len(letters), 1))
    held = sizes[grams % np.uint64(len(sizes))]
    growing = 2.0 ** held > common
    for span in range(SHORTEST_GRAM + 1, limit + 1):
        growing[:, width - span + 1:] = False
        longer = gram_hashes(letters, span)
        row, start = np.nonzero(growing)
        grams[row, start] = longer[row, start]
        held[row, start] = sizes[longer[row, start] % np.uint64(len(sizes))]
        ends[row, start] = start + span
        growing[row, start] = 2.0 ** held[row, start] > common
    before = np.maximum.accumulate(np.pad(ends, ((0, 0), (1, 0)))[:, :-1], axis=1)
    kept = ends > before
    return np.where(kept, ends, 0), grams, held


def affected(ends: np.ndarray, limit: int, width: int) -> np.ndarray:
    """The most grams of each word that one edit can change: those that end within ``limit`` letters behind it."""
    at = np.zeros((len(ends), width + limit + 1), np.int64)
    row, start = np.nonzero(ends)
    at[row, ends[row, start]] = 1
    sums = np.cumsum(at, axis=1)
    return (sums[:, limit:] - sums[:, :-limit]).max(axis=1)


def gram_lists(words: DataFrame, common: int = COMMON) -> DataFrame:
    """The lists to merge: word, size, gram. ``size`` is the limit of gram length.

    Each word is read with the limit for pairs in which it is the shorter word
    and with that for pairs in which it is the longer one. The n-th occurrence
    of a gram in a word counts as a gram of its own.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_counts(words))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            for places, letters in by_length(batch["word"]):
                width = letters.shape[1]
                for limit in {longest_gram(width - 2), longest_gram(width - 3)}:
                    ends, grams, held = kept_grams(letters, limit, shared.value, common)
                    lists = affected(ends, limit, width) + 1
                    row, start = np.nonzero(ends)
                    gram = grams[row, start]
                    order = np.lexsort((start, gram, row))
                    row, gram, rarity = row[order], gram[order], held[row, start][order]
                    first = np.append(True, (row[1:] != row[:-1]) | (gram[1:] != gram[:-1]))
                    turn = np.arange(len(row)) - np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
                    gram = mix(gram + turn.astype(np.uint64))
                    order = np.lexsort((gram, rarity, row))
                    row, gram = row[order], gram[order]
                    taken = np.arange(len(row)) - np.searchsorted(row, row) < lists[row]
                    row, gram = row[taken], gram[taken]
                    yield pa.RecordBatch.from_arrays(
                        [batch["word"].take(pa.array(places[row])), pa.array(np.full(len(row), limit, np.int32)),
                         pa.array(gram.view(np.int64))], ["word", "size", "gram"])

    return words.select("word").mapInArrow(choose, "word string, size int, gram long")


def near_words(words: DataFrame, common: int = COMMON) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced letter tells apart: a, b, each pair both ways.

    ``words`` are distinct and have at least ``MIN_LENGTH`` letters; half of
    such a word is longer than a gram, so that one edit never affects them all.
    """
    with_workers(words.sparkSession)
    lists = stored(gram_lists(words, common), "grams").withColumn("length", F.length("word"))
    a, b = (lists.select("size", "gram", F.col("word").alias(x), F.col("length").alias(f"length_{x}")) for x in "ab")
    alike = (F.col("a") < F.col("b")) & F.col("length_b").between(F.col("length_a") - 1, F.col("length_a") + 1)
    met = a.join(b, ["size", "gram"]).filter(alike & (F.levenshtein("a", "b", 1) == 1))
    pairs = stored(met.select("a", "b").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def variant_groups(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each frequent word with the form it is a variant of: word, form, root, n, n_near, form_n.

    ``words`` has a row for each occurrence, in the column ``word``; shorter
    words than ``MIN_LENGTH`` letters, rarer ones than ``min_count`` and nulls
    are left out. A word's form is its most frequent near word (of equally
    frequent ones the first in code-point order), if that is at least ``ratio``
    times as frequent; else it has none. ``root`` follows the forms to the last.
    """
    counted = words.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    known = stored(counted.filter(F.col("n") >= min_count), "words")
    pairs = near_words(known).join(known.withColumnRenamed("word", "b"), "b")
    best = pairs.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), 
        F.min(F.struct((-F.col("n")).alias("negated"), "b")).alias("best"))
    found = known.join(best, "word", "left")
    is_form = -F.col("best.negated") >= ratio * F.col("n")
    forms = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(is_form, F.col("best.b")).alias("form"),
                                F.when(is_form, -F.col("best.negated")).alias("form_n")), "forms")
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
