"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (one to three bytes) that
they contain: the kernel is the cosine of the presence vectors. A Nyström
approximation over landmark texts makes kernel ridge regression, one language
against the rest, small enough to solve on the driver. The landmark side of the
kernel is folded into one weight per n-gram and language, so a batch of texts
is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import read_table, with_workers
from .words import slices, text_bytes

SAMPLE_PER_LANGUAGE = 300
SAMPLE_BYTES = 20_000
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-4
UNKNOWN = "und"


class Grams(NamedTuple):
    """Numbers of the n-grams that landmarks contain; 0 stands for all others."""

    symbols: np.ndarray
    numbers: np.ndarray
    size: int

    def presence(self, texts: pa.Array) -> np.ndarray:
        """One row per text of unit length: which known n-grams it contains."""
        data, offsets = text_bytes(texts)
        found = np.zeros((len(texts), self.size), np.float32)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets)) * self.size
        flat = found.reshape(-1)
        for codes, count in codes_of(self.symbols[data], int(self.symbols.max()) + 1):
            inside = owner[:count] == owner[len(owner) - count:]
            flat[(owner[:count] + self.numbers[codes])[inside]] = 1
        found[:, 0] = 0
        return found / np.maximum(np.sqrt(found.sum(axis=1, keepdims=True)), 1)


def codes_of(symbols: np.ndarray, base: int) -> Iterator[tuple[np.ndarray, int]]:
    """Codes of all n-grams of one, two and three symbols, without clashes between lengths."""
    codes = symbols.astype(np.int64)
    for n in (1, 2, 3):
        if len(symbols) < n:
            return
        if n > 1:
            codes = (codes[:-1] + 1) * base + symbols[n - 1:]
        yield codes, len(codes)


class Model(NamedTuple):
    """Known n-grams, languages and the weight of each n-gram for each language."""

    grams: Grams
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.grams.presence(texts) @ self.weights


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> Model:
    """Kernel ridge regression on labelled texts; the first ``landmarks`` texts of each language are landmarks."""
    names = sorted(set(languages))
    given = np.array([names.index(x) for x in languages], int)
    chosen = np.concatenate([np.flatnonzero(given == k)[:landmarks] for k in range(len(names))]) if names else given
    column = pc.ascii_lower(pa.array(texts, pa.string()))
    data, _ = text_bytes(column.take(pa.array(chosen)))
    used = np.unique(data)
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    base = len(used) + 1
    numbers = np.zeros((base + 1) ** 3, np.int64)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *(codes for codes, _ in codes_of(symbols[data], base))]))
    numbers[known] = np.arange(1, len(known) + 1)
    grams = Grams(symbols, numbers, len(known) + 1)
    if not names:
        return Model(grams, names, np.zeros((grams.size, 0), np.float32))
    rows = grams.presence(column).astype(np.float64)
    marks = rows[chosen]
    to_marks, among = rows @ marks.T, marks @ marks.T
    wanted = np.where(given[:, None] == np.arange(len(names)), 1.0, -1.0)
    factors = np.linalg.lstsq(to_marks.T @ to_marks + ridge * len(rows) * among, to_marks.T @ wanted, rcond=None)[0]
    return Model(grams, names, (marks.T @ factors).astype(np.float32))


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """At most ``per_language`` different whole texts of each language, chosen by a hash of the text.

    Texts of more than ``SAMPLE_BYTES`` are taken only where a language has too
    few shorter ones. Hashes are chosen first, so only the texts of the sample
    move between executors.
    """
    labelled = (docs.select("lang", "text").filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
                .withColumns({"hash": F.xxhash64("text"), "long": F.octet_length("text") > SAMPLE_BYTES}))
    first = Window.partitionBy("lang").orderBy("long", "hash")
    chosen = (labelled.select("lang", "long", "hash").distinct()
              .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language))
    # The broadcast side has at most per_language rows of three numbers for each language.
    rows = (labelled.join(F.broadcast(chosen), ["lang", "long", "hash"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
            .orderBy("lang", "place").collect())
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score (0 to 1; from 0.5 on, the text looks like the language) to all rows.

    A text that is null or has no letter gets ``und`` with score 0, as all do
    if the model knows no language. Only ``text`` is read for the prediction.
    """
    with_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, languages, _ = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in slices(batches):
            texts = pc.fill_null(batch["text"], "")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if languages:
                scores = shared.value.scores(pc.ascii_lower(texts))
                best, top = scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
            else:
                best, top, letters = np.zeros(len(texts), int), np.zeros(len(texts)), letters & False
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in kept), pa.array(names[np.where(letters, best, len(languages))], pa.string()),
                pa.array(np.where(letters, top, 0.0).astype(np.float64))], [*kept, "lang_pred", "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.select(kept).mapInArrow(predict, f"{fields}lang_pred string, score double")


def identified_documents(spark, data_dir: str) -> DataFrame:
    """Language of all documents; a quarter of them, by a checksum of doc_id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(*labelled_sample(docs.filter("not held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
