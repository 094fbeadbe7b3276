"""Near duplicates by weighted MinHash over bags of word shingles.

A document is the multiset of its five-word shingles. Its signature comes from
Poisson processes: every unit of a shingle's count owns a process of points in
time, units are grouped in blocks of doubling size that share one process, and
a point counts if its unit is within the document's count. Each point falls
into a random signature place, and the place keeps its earliest point. Two
documents agree in a place with probability equal to their weighted Jaccard
similarity. Points are drawn in order of time, so a document stops as soon as
later points cannot change its signature.

Bands of the signature propose pairs. Pairs whose signatures differ in too many
places are dropped where they meet; of the rest, texts are fetched and the exact
overlap of the multisets decides. Within a band's bucket documents are compared
with a leader first, not with each other, so a large class is joined at once.
Buckets that still hold several classes elect a few further leaders, which join
every class that makes up a good part of its bucket; after that, documents of
different classes are compared with each other. These documents get longer
signatures, which leave fewer pairs just below the threshold. So no pair is left
out that could still join two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components, joined
from .tables import read_table, stored, with_workers
from .words import Words, mix, shingles, slices, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 27, 7
# Bits kept of each signature place, to compare signatures in a few operations.
PLANES = 4
# A pair at the wanted similarity differs in more places than allowed once in 30,000 times.
DEVIATIONS = 4
# Further leaders of a bucket in each round; in the round after these, every document left is one.
LEADERS = (4, 32)
# Documents of one bucket that a task compares with the leaders.
BUCKET_PART = 1024
# Signature places of documents in buckets that one leader does not settle.
FINE_PLACES = 1024


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash, count."""
    owners = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    keys = mix(words.hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return owners[first], words.hashes[first], counts


def signatures(owners: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Weighted MinHash signatures, one row of ``places`` point times per text (infinite without words)."""
    earliest = np.full(texts * places, np.inf)
    blocks = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    item = np.repeat(np.arange(len(counts)), blocks)
    block = np.arange(len(item)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    size = np.left_shift(1, block)
    stream = mix(hashes[item] + block.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    row, limit = owners[item], counts[item] - size + 1
    time = np.zeros(len(item))
    turn = 0
    while len(stream):
        turn += 1
        draw = mix(stream + np.uint64(turn * 0xE7037ED1A0B428DB & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / size
        draw = mix(draw)
        place = row * places + ((draw >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        unit = ((draw & np.uint64(0xFFFFFFFF)).astype(np.int64) * size) >> 32
        counted = unit < limit
        np.minimum.at(earliest, place[counted], time[counted])
        useful = time < earliest.reshape(texts, places).max(axis=1)[row]
        stream, row, size, limit, time = (x[useful] for x in (stream, row, size, limit, time))
    return earliest.reshape(texts, places)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    bits = signature.view(np.uint64).reshape(len(signature), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return keys.view(np.int64)


def signature_bits(signature: np.ndarray) -> np.ndarray:
    """``PLANES`` bits of every place, as rows of 64-bit numbers: all first bits, then all second ones, and so on."""
    hashed = mix(signature.view(np.uint64))
    padded = np.pad(hashed, ((0, 0), (0, -hashed.shape[1] % 64)))
    return np.hstack([np.packbits((padded >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64) for k in range(PLANES)])


def may_be_near(places: int, similarity: float) -> Column:
    """Whether the signature bits in the columns ``bits`` and ``lead_bits`` allow for that similarity."""
    words = -(-places // 64)
    unlike = [" | ".join(f"(bits[{k * words + w}] ^ lead_bits[{k * words + w}])" for k in range(PLANES)) for w in range(words)]
    share = (1 - similarity) * (1 - 0.5**PLANES)
    most = places * share + DEVIATIONS * (places * share * (1 - share)) ** 0.5
    return F.expr(" + ".join(f"bit_count({u})" for u in unlike) + f" <= {int(most)}")


def overlap(left: pa.Array, right: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    totals, found = [], []
    for texts in (left, right):
        words = shingles(word_hashes(texts), size)
        owners, hashes, counts = bags(words)
        keys = mix(hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys)
        found.append((keys[order], owners[order], counts[order]))
        totals.append(np.diff(words.bounds))
    _, i, j = np.intersect1d(found[0][0], found[1][0], assume_unique=True, return_indices=True)
    shared = np.bincount(found[0][1][i], np.minimum(found[0][2][i], found[1][2][j]), len(left))
    return shared / np.maximum(totals[0] + totals[1] - shared, 1)


def signed(docs: DataFrame, shingle: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per distinct text: id, doc_id (the smallest), digest, signature bits and band keys."""
    with_workers(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = shingles(word_hashes(batch["text"]), shingle)
            signature = signatures(*bags(words), batch.num_rows, bands * rows)
            keys, bits = band_keys(signature, bands, rows), signature_bits(signature)
            bits = pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1) * bits.shape[1], pa.int32()), pa.array(bits.ravel()))
            kept = np.repeat(np.diff(words.bounds) > 0, bands)
            bounds = np.concatenate(([0], np.cumsum(kept.reshape(-1, bands).sum(axis=1))))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.reshape(-1)[kept]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], bits, lists], ["doc_id", "digest", "bits", "keys"])

    rows_signed = docs.select("doc_id", "digest", "text").mapInArrow(
        sign, "doc_id long, digest binary, bits array<long>, keys array<long>")
    texts = rows_signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"),
                                               F.first("keys").alias("keys"))
    return stored(texts.withColumn("id", F.monotonically_increasing_id()), "signatures")


def compared(pairs: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Of the pairs (a, b), those whose texts overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            near = overlap(batch["text_a"], batch["text_b"], shingle) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = [texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return stored(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(verify, "a long, b long"), "links")


def unsettled(waiting: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``waiting`` in buckets that still hold several components, each with its component."""
    known = waiting.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    return known.join(mixed.select("key"), "key")


def fine_bits(texts: DataFrame, shingle: int) -> DataFrame:
    """Signature bits of ``FINE_PLACES`` places for each text: id, bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                words = shingles(word_hashes(part["text"]), shingle)
                bits = signature_bits(signatures(*bags(words), part.num_rows, FINE_PLACES))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(list(bits), pa.list_(pa.int64()))], ["id", "bits"])

    return stored(texts.select("id", "text").mapInArrow(sign, "id long, bits array<long>"), "fine-bits")


def text_digest(text: str) -> Column:
    """128 bits that tell texts apart; null counts as the empty text."""
    return F.unhex(F.substring(F.sha2(F.coalesce(F.col(text), F.lit("")), 256), 1, 32))


def near_classes(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE,
                 bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: doc_id, digest, copies, class_id (smallest doc_id of its class), class_size, kept.

    ``digest`` is the :func:`text_digest` of the document and ``copies`` the
    number of rows with the same doc_id and text. Classes are the connected groups of near duplicates. Equal texts are one
    class at once; null counts as empty, and texts without words are near only
    to their equals. One row of each class is kept, also where rows repeat its
    doc_id. Columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       text_digest("text").alias("digest"))
    nodes = signed(docs, shingle, bands, rows)
    entries = nodes.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = stored(entries.join(shared, "key"), "buckets")
    wanted = nodes.join(members.select("id").distinct(), "id").select("id", "digest", F.col("doc_id").alias("_first"))
    same = docs["digest"].eqNullSafe(wanted["digest"]) & docs["doc_id"].eqNullSafe(wanted["_first"])
    texts = stored(docs.join(wanted, same).select("id", "text").dropDuplicates(["id"]), "candidates")

    # Most documents share no bucket, so signatures are fetched for pairs only and not sent along with every key.
    met = members.filter("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = stored(met.join(nodes.select(F.col("id").alias("a"), "bits"), "a")
                   .join(nodes.select(F.col("id").alias("b"), F.col("bits").alias("lead_bits")), "b")
                   .filter(may_be_near(bands * rows, similarity)).select("a", "b"), "pairs")
    labels = components(compared(pairs, texts, similarity, shingle))
    tested = pairs
    turn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) * F.col("n")
    waiting = stored(unsettled(members.filter("id <> leader").select("key", "id", "n", turn.alias("turn")), labels), "waiting").drop("component")
    bits = fine_bits(texts.join(waiting.select("id").distinct(), "id"), shingle)
    near = may_be_near(FINE_PLACES, similarity)
    for leaders in (*LEADERS, None):
        known = stored(unsettled(waiting, labels), "waiting")
        if known.isEmpty():
            break
        signed_rows = known.withColumn("parts", F.expr(f"n div {BUCKET_PART} + 1")).join(bits, "id")
        elected = signed_rows.filter(F.col("turn") < leaders) if leaders else signed_rows
        lead = elected.select("key", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.col("id").alias("lead"),
                              F.col("bits").alias("lead_bits"), F.col("component").alias("led"), F.col("turn").alias("lead_turn"))
        # Buckets are dealt out in parts here already, so both sides are partitioned by them and not split again.
        further = (signed_rows.withColumn("part", F.pmod("id", "parts")).repartition("key", "part")
                   .join(lead.repartition("key", "part"), ["key", "part"])
                   .filter("component <> led and (lead_turn, lead) < (turn, id)").filter(near)
                   .select(F.greatest("id", "lead").alias("a"), F.least("id", "lead").alias("b")).distinct()
                   .join(tested, ["a", "b"], "left_anti"))
        further = stored(further, "pairs")
        tested = tested.unionByName(further)
        labels = joined(labels, compared(further, texts, similarity, shingle))
        if leaders:
            waiting = known.filter(F.col("turn") >= leaders).drop("component")

    owned = nodes.select("id", "digest", "doc_id").join(labels, "id", "left")
    owned = owned.select("digest", F.coalesce("component", "id").alias("component"))
    rows_by_class = stored(docs.groupBy("doc_id", "digest").agg(F.count("*").alias("rows")).join(owned, "digest"), "classes")
    sizes = rows_by_class.groupBy("component").agg(
        F.min(F.struct("doc_id", "digest")).alias("keep"), F.sum("rows").alias("class_size"))
    return (rows_by_class.join(sizes, "component")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "digest", F.col("rows").alias("copies"), F.col("keep.doc_id").alias("class_id"), "class_size",
                    (F.struct("doc_id", "digest").eqNullSafe(F.col("keep")) & (F.col("copy") == 1)).alias("kept")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    A row is known by its doc_id, which may be null or repeated, together with
    its text. Of rows alike in both, any one stays.
    """
    kept = near_classes(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "copies")
    keyed = docs.withColumn("_own", text_digest("text"))
    same = keyed["doc_id"].cast("long").eqNullSafe(kept["_id"]) & (keyed["_own"] == kept["_digest"])
    single = keyed.join(kept.filter("copies = 1"), same, "left_semi")
    several = keyed.join(kept.filter("copies > 1"), same, "left_semi").dropDuplicates(["doc_id", "_own"])
    return single.unionByName(several).select(docs.columns)


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_classes(read_table(spark, data_dir, "documents")).drop("digest", "copies")
