"""Words and word shingles of whole Arrow columns as numpy arrays of 64-bit hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
capitals count as small letters. All functions work on a batch of texts at
once, so no step runs per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT_VALUES = _BYTE_VALUES.copy()
for _capital in range(ord("A"), ord("Z") + 1):
    _BYTE_VALUES[_capital] = _BYTE_VALUES[_capital + 32]
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


class Words(NamedTuple):
    """Hashes of the words of a batch; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, BATCH_BYTES * 5 // 4), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, letters in either case apart."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    starts = len(data) - size + 1
    return mix((sums[size:] - sums[:starts]) * powers(_BASE_INVERSE, len(data))[:starts])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of less than twice ``most`` bytes of text; a text of more than ``most`` is alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // most
        alone = sizes > most
        cuts = [0, *(np.flatnonzero((np.diff(group) > 0) | alone[1:] | alone[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array) -> Words:
    """One hash per word: a polynomial over the word's bytes, read from running sums."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of a text.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    hashes, bounds = words
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(per_text)))
    at = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], per_text)
    reach = np.repeat(np.minimum(counts, size), per_text)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    whole = len(at) == 0 or reach.min() == size
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = padded[at + k]
        total = total * np.uint64(_BASE) + (part if whole else np.where(reach > k, part, np.uint64(0)))
    return Words(mix(total), out_bounds)


def hash_words(text: str) -> np.ndarray:
    """Word hashes of a single text."""
    return word_hashes(pa.array([text], pa.string())).hashes
