"""Removal of byte strings that occur earlier in the corpus, found with suffix arrays.

A repeat of ``length`` bytes can begin anywhere in any document, so the corpus
is first dealt out such that equal strings meet: each window of ``length``
bytes belongs to its anchor, the inner byte group with the smallest hash.
Windows next to each other mostly share an anchor, so a document becomes a row
of segments. Anchors that occur once cannot repeat and drop out. Equal
segments of an anchor are merged with their earliest place, and a suffix array
over the different segments of an anchor shows which windows they have in
common: these stand together in it. The earliest place of a window keeps its
bytes and all others lose them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import likely_among
from .suffixes import suffix_array
from .tables import read_table, stored, with_workers
from .words import byte_hashes, slices, text_bytes

LENGTH = 100
POSITION_BITS = 24
SECTION = 1 << 22
SUFFIX_BYTES = 4_000
STRETCHES = 5
TEXT = ["_doc", "_body"]


def anchor_size(length: int) -> int:
    """Bytes of an anchor for windows of ``length`` bytes."""
    return max(1, length // 4)


def windows_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first byte in the text, windows, anchor's place from there, its hash."""
    inner = anchor_size(length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    hashes = byte_hashes(data, inner)
    least = (hashes & ~np.uint64((1 << POSITION_BITS) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - inner + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(room)), room)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
    anchor = anchor[offsets[owner] + at]
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(owner, prepend=-1))
    begin = offsets[owner[first]] + at[first]
    return owner[first], at[first], np.diff(first, append=len(owner)), anchor[first] - begin, hashes[anchor[first]]


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """All runs of windows: hash, _body, span (first byte, the anchor's place from there and the number of windows)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            for base in range(0, max(1, len(data)), SECTION if batch.num_rows == 1 else max(1, len(data))):
                part, bounds = data, offsets
                if batch.num_rows == 1:
                    part = data[base:base + SECTION + length - 1]
                    bounds = np.array([0, len(part)])
                owner, start, count, inside, hashes = windows_of(part, bounds, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), batch["_body"].take(pa.array(owner)),
                    pa.array((start + base << 32) + (inside << 16) + count)], ["hash", "_body", "span"])

    return docs.select("_body", "text").mapInArrow(find, "hash long, _body long, span long")


def segments(docs: DataFrame, length: int) -> DataFrame:
    """The bytes under each run listed in ``runs``: hash, _doc, _body, start, end, anchor, content."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            raw, runs = data.tobytes(), batch["runs"]
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
            hashes, spans = runs.flatten().flatten()
            start = spans.to_numpy() >> 32
            end = start + (spans.to_numpy() & 0xFFFF) + length - 1
            anchor = pa.array(spans.to_numpy() >> 16 & 0xFFFF)
            base = offsets[owner]
            content = [raw[a:b] for a, b in zip((base + start).tolist(), (base + end).tolist())]
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays([hashes, batch["_doc"].take(owner), batch["_body"].take(owner),
                                              pa.array(start), pa.array(end), anchor, pa.array(content, pa.binary())],
                                             ["hash", *TEXT, "start", "end", "anchor", "content"])

    return docs.select(*TEXT, "text", "runs").mapInArrow(
        cut, "hash long, _doc long, _body long, start long, end long, anchor long, content binary")


def alike(parts: list[tuple], length: int) -> list[tuple]:
    """What is left of the parts (content, anchor, place) of one anchor where they can have a window in common.

    Windows are sorted by their bytes before the anchor into ``STRETCHES``
    ranges. All windows of a range have a stretch around the anchor in common,
    almost as long as themselves. Only ranges whose stretch stands in another
    part too are kept, with all bytes of their windows.
    """
    inner = anchor_size(length)
    step = -(-(length - inner + 1) // STRETCHES)
    ranges = [(most - step + 1, max(inner, length - most)) for most in range(step - 1, length - inner + step, step)]
    stretches = [[content[anchor - before:anchor + after] if before <= anchor <= len(content) - after else None
                  for content, anchor, _ in parts] for before, after in ranges]
    kept = {}
    for (before, _), found in zip(ranges, stretches):
        times = Counter(found)
        times[None] = 0
        for number, stretch in enumerate(found):
            if times[stretch] > 1:
                kept[number] = (kept.get(number, (before,))[0], before + step - 1)
    trimmed = []
    for number, (least, most) in kept.items():
        content, anchor, (doc, start, body) = parts[number]
        cut = max(0, anchor - most)
        trimmed.append((content[cut:anchor - least + length], anchor - cut, (doc, start + cut, body)))
    return trimmed


def common_windows(parts: list[tuple], length: int) -> list[tuple[int, int, int, int]]:
    """Spans (_doc, _body, start, end) of windows in ``parts`` that also stand at an earlier place.

    Each part is a stretch of bytes, the place of its anchor and the place
    (_doc, start, _body) it was taken from.
    """
    text, begins, whole = [], [], bytearray()
    for content, _, _ in parts:
        begins.append(len(whole))
        whole += content + b"\0"
        text += [b + 1 for b in content]
        text.append(0)
    owner = [-1] * len(text)
    for number, (content, _, _) in enumerate(parts):
        windows = len(content) - length + 1
        owner[begins[number]:begins[number] + windows] = [number] * windows
    whole = bytes(whole)
    later: dict[int, list[int]] = {}

    def settle(same: list[int]) -> None:
        places = [(parts[owner[s]][2][0], parts[owner[s]][2][1] + s - begins[owner[s]]) for s in same]
        first = min(places)
        for suffix, place in zip(same, places):
            if place > first:
                later.setdefault(owner[suffix], []).append(place[1])

    same, last = [], None
    for suffix in suffix_array(text):
        if owner[suffix] < 0:
            continue
        window = whole[suffix:suffix + length]
        if window != last:
            if len(same) > 1:
                settle(same)
            same, last = [], window
        same.append(suffix)
    if len(same) > 1:
        settle(same)
    found = []
    for number, starts in later.items():
        doc, _, body = parts[number][2]
        starts.sort()
        begin = end = starts[0]
        for start in [*starts[1:], None]:
            if start is None or start > end + 1:
                found.append((doc, body, begin, end + length))
                begin = start
            end = start
    return found


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Bytes to remove from each distinct text: _doc, _body, spans (start, end; apart from each other)."""
    with_workers(docs.sparkSession)
    dealt = anchors(docs, length).repartition("hash")
    shared = dealt.groupBy("hash").agg(*[f(c).alias(f"{n}_{c}") for c in ("_body", "span") for n, f in
                                         (("low", F.min), ("high", F.max))])
    shared = shared.filter("low__body <> high__body or low_span <> high_span").select("hash")
    runs = stored(dealt.join(shared, "hash").groupBy("_body").agg(F.collect_set(F.struct("hash", "span")).alias("runs")), "runs")
    firsts = docs.groupBy("_body").agg(F.min("_doc").alias("_doc"))
    texts = likely_among(docs, "_body", runs).join(firsts.join(runs, "_body"), TEXT).dropDuplicates(TEXT)
    cut = stored(segments(texts, length).withColumn("same", F.xxhash64("content")), "segments")

    place = F.struct("_doc", "start", "_body")
    merged = stored(cut.groupBy("hash", "same").agg(F.min(place).alias("first"), F.first(F.struct("anchor", "content")).alias("part")), "merged")
    copies = cut.join(merged.drop("part"), ["hash", "same"]).filter(
        F.struct("_doc", "start") > F.struct("first._doc", "first.start")).select(*TEXT, "start", "end")
    several = merged.groupBy("hash").count().filter("count > 1").select("hash")
    different = merged.join(several, "hash").select(
        "hash", "part.content", "part.anchor", "first._doc", "first.start", "first._body")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(parts: list) -> pa.RecordBatch:
            columns = list(zip(*common_windows(parts, length))) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*TEXT, "start", "end"])

        ready, size = [], 0
        group, last = [], None
        for batch in chain(batches, [None]):
            rows = zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None,) * 6]
            for name, content, anchor, *place in rows:
                if name != last:
                    kept = alike(group, length) if group else []
                    ready += kept
                    size += sum(len(part[0]) for part in kept)
                    group, last = [], name
                    if size > SUFFIX_BYTES or name is None:
                        yield result(ready)
                        ready, size = [], 0
                group.append((content, anchor, place))

    common = (different.repartition("hash").sortWithinPartitions("hash")
              .mapInArrow(compare, "_doc long, _body long, start long, end long"))
    by_start = Window.partitionBy(*TEXT).orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = copies.unionByName(common).withColumn("begins", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("run", F.sum("begins").over(by_start)).groupBy(*TEXT, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return stored(spans.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts earlier: in a document with a smaller doc_id (null first), or before
    in the same one. Of equal texts only the first takes part in the search,
    as the others lose all their bytes if they have ``length`` of them. Rows
    with the same doc_id are never earlier than each other. A null text is
    empty. Columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_body"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_doc"))
    spans = repeated_spans(docs.filter(F.octet_length("text") >= length), length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                raw, at, kept = content.encode(), 0, hashlib.sha256()
                for span in sorted(found, key=lambda s: s["start"]):
                    kept.update(raw[at:span["start"]])
                    at = span["end"]
                kept.update(raw[at:])
                rows.append((sum(s["end"] - s["start"] for s in found), len(found), kept.hexdigest()))
            removed, count, digest = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["_doc"], batch["_body"], pa.array(removed, pa.int64()),
                                              pa.array(count, pa.int64()), pa.array(digest, pa.string())],
                                             [*TEXT, "removed", "count", "digest"])

    cleaned = (likely_among(docs, "_body", spans).join(spans, TEXT).dropDuplicates(TEXT).select(*TEXT, "text", "spans")
               .mapInArrow(remove, "_doc long, _body long, removed long, count long, digest string"))
    rows = docs.select("doc_id", *TEXT, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("own"))
    rows = stored(rows, "texts")
    firsts = rows.groupBy("_body").agg(F.min("_doc").alias("_first"))
    joined = rows.join(firsts, "_body").join(cleaned, TEXT, "left")
    copy = (F.col("_doc") > F.col("_first")) & (F.col("n_bytes") >= length)
    return joined.select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("count", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("digest", "own")).alias("kept_sha256"))


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that occur earlier."""
    return without_repeats(read_table(spark, data_dir, "documents"))
