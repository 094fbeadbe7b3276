"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents are cut only where they are longer than a sequence. Items above a
third of the capacity are matched greedily, at most two to a sequence; smaller
items then go, longest first, where they leave the smallest gap. Only the
number of items of each length matters for that, so the plan is made from a
histogram with at most ``capacity`` entries, however many documents there are,
and each item finds its place from its number among the items of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import numbered
from .tables import read_table, stored, with_workers
from .words import slices

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
TOKENIZER_BATCH_BYTES = 8_000_000

# Letters of which each is one code point in either case, then any ASCII punctuation but the apostrophe.
_PLAIN = re.compile(r"([a-zß-öø-ÿÀ-ÖØ-Þ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Ids of whole texts from a tokenizer file, each distinct word encoded once.

    For tokenizers that drop white space and never join letters with
    punctuation in a token, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.single = Tokenizer.from_file(path)
        self.single.encode_special_tokens = True
        self.model = self.single.model
        self.to_model = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.cache: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.cache.get(word)
        if ids is None:
            known = word if word.isascii() else self.to_model(word.lower())[0][0]
            ids = self.cache[word] = array("I", [t.id for t in self.model.tokenize(known)]).tobytes()
        return ids

    def _chunk(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk)
        if plain:
            word, stop = plain.groups()
            return self._word(word) + self._word(stop) if stop else self._word(word)
        return array("I", self.single.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``end_id``, and where each text begins."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        texts = pc.fill_null(texts, "")
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if marked.any():
            texts = pc.if_else(pa.array(marked), "", texts) if not marked.all() else pa.array([""] * len(texts))
        chunks = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        per_text = pc.list_value_length(chunks).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = chunks.flatten().dictionary_encode()
        known = [self._chunk(c) if c else b"" for c in coded.dictionary.to_pylist()]
        known.append(array("I", [end_id]).tobytes())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        flat = np.frombuffer(b"".join(known), np.uint32)
        begins = np.cumsum(sizes) - sizes
        codes = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(per_text), len(known) - 1)
        lengths = sizes[codes]
        places = np.cumsum(lengths) - lengths
        ids = flat[np.repeat(begins[codes] - places, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate((places, [len(ids)]))[np.concatenate(([0], np.cumsum(per_text + 1)))]
        return ids, bounds

    def encode_marked(self, text: str, end_id: int) -> np.ndarray | None:
        """Ids of a text that spells one of the tokenizer's special tokens, else None."""
        if not any(token in text for token in self.special):
            return None
        return np.array([*self.whole.encode(text, add_special_tokens=False).ids, end_id], np.uint32)


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32, and ids if asked for.

    A null text counts as empty and has the end id alone. Repeated rows each
    give their own pieces. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers.
    """
    with_workers(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        words = _tokenizers[tokenizer]
        for batch in slices(batches, most=TOKENIZER_BATCH_BYTES):
            ids, bounds = words.encode(batch["text"], end_id)
            rows: list[tuple] = []
            for i, doc in enumerate(batch["doc_id"].to_pylist()):
                own = ids[bounds[i]:bounds[i + 1]]
                if len(own) == 1 and batch["text"][i].is_valid:
                    marked = words.encode_marked(batch["text"][i].as_py(), end_id)
                    own = own if marked is None else marked
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()),
                                 part.astype(np.int32) if with_ids else None))
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                      *(pa.array(columns[k], pa.int64()) for k in (2, 3, 4))]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names[:len(arrays)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equally filled sequences: (number of sequences, [(length, items of it), ...])."""
    left = {s: n for s, n in counts.items() if n}
    by_gap: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    gaps: list[int] = []

    def put(gap: int, number: int, layout: list[tuple[int, int]]) -> None:
        if number:
            if not by_gap[gap]:
                insort(gaps, gap)
            by_gap[gap].append((number, layout))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        s = large[-1]
        i = bisect_right(large, capacity - s) - 1
        if i >= 0 and large[i] == s and left[s] == 1:
            i -= 1
        if i < 0:
            put(capacity - s, left.pop(s), [(s, 1)])
            large.pop()
            continue
        p = large[i]
        pairs = left[s] // 2 if p == s else min(left[s], left[p])
        put(capacity - s - p, pairs, [(s, 2)] if p == s else [(s, 1), (p, 1)])
        for size in (s, p):
            left[size] -= pairs
        for size in {s, p}:
            if not left[size]:
                del left[size]
                large.remove(size)

    for s in sorted(left, reverse=True):
        n = left[s]
        while n:
            i = bisect_left(gaps, s)
            if i == len(gaps):
                put(capacity, -(-n // (capacity // s)), [])
                continue
            gap = gaps[i]
            number, layout = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(i)
            fit = min(gap // s, n)
            filled = min(number, n // fit)
            n -= filled * fit
            put(gap - fit * s, filled, [*layout, (s, fit)])
            put(gap, number - filled, layout)
    return [group for groups in by_gap.values() for group in groups]


def placed(items: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Give each item of ``length`` 1 to ``capacity`` a sequence_id and an offset, without gaps.

    ``order`` names columns that tell items apart.
    """
    counts = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    sequence, taken, steps = 0, defaultdict(int), []
    for number, layout in packing_plan(counts, capacity):
        offset = 0
        for size, fit in layout:
            steps.append((size << 44 | taken[size], sequence, fit, offset, size))
            taken[size] += number * fit
            offset += size * fit
        sequence += number
    plan = np.array(sorted(steps), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = rows["length"].to_numpy().astype(np.int64) << 44 | rows["number"].to_numpy().astype(np.int64)
            step = plan[np.searchsorted(plan[:, 0], keys, "right") - 1] if len(keys) else plan[:0]
            along = keys - step[:, 0]
            sequences = step[:, 1] + along // np.maximum(step[:, 2], 1)
            offsets = step[:, 3] + along % np.maximum(step[:, 2], 1) * step[:, 4]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in names), pa.array(sequences), pa.array(offsets)],
                                             [*names, "sequence_id", "offset"])

    names = items.columns
    ranked = numbered(items, "length", order, "number")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return ranked.select(*items.columns, "number").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole documents and place all their pieces: one row per piece.

    An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return placed(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents of the folder in sequences of 4,096 tokens."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
