"""License scan with marked-up templates.

A template is the wording of a license in which parts may be missing or
replaced: ``[...]`` marks optional words and ``{n}`` stands for up to ``n``
words of any kind, such as names and years. Templates are compiled to automata
over word hashes. A text has the license when an automaton accepts a stretch of
it, so all mandatory words stand there exactly and in order. A license with
words added, changed or left out is not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .license_texts import FULL, NOTICES
from .tables import read_table, with_workers
from .words import hash_words, slices, word_hashes

# Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

ANY = None


class Automaton:
    """A template as states with word steps; several states can be active at once."""

    def __init__(self, template: str) -> None:
        self.steps: list[dict[int | None, set[int]]] = [{}]
        self.free: list[set[int]] = [set()]
        tokens = re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template)
        opened: list[int] = []
        state = 0
        for token in tokens:
            if token == "[":
                opened.append(state)
            elif token == "]":
                self.free[opened.pop()].add(state)
            elif token.startswith("{"):
                start = state
                between = [start]
                for _ in range(int(token[1:-1])):
                    state = self._step(state, ANY)
                    between.append(state)
                for earlier in between[:-1]:
                    self.free[earlier].add(state)
            else:
                for word in hash_words(token).tolist():
                    state = self._step(state, word)
        self.final = state

    def _step(self, state: int, word: int | None) -> int:
        self.steps.append({})
        self.free.append(set())
        self.steps[state].setdefault(word, set()).add(len(self.steps) - 1)
        return len(self.steps) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for following in self.free[todo.pop()] - states:
                states.add(following)
                todo.append(following)
        return states

    def openings(self) -> set[int]:
        """Words an accepted stretch can begin with."""
        return {w for s in self._closed({0}) for w in self.steps[s] if w is not ANY}

    def accepts(self, words: np.ndarray) -> int:
        """Length of the shortest accepted stretch that begins with the first word, or 0."""
        states = self._closed({0})
        for length, word in enumerate(words.tolist(), 1):
            states = self._closed({t for s in states for key in (word, ANY) for t in self.steps[s].get(key, ())})
            if self.final in states:
                return length
            if not states:
                return 0
        return 0

    def longest(self) -> int:
        """The most words that an accepted stretch can have."""
        return len(self.steps)


def phrase_places(hashes: np.ndarray, bounds: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Positions in a batch of texts where the phrase's words stand consecutively in one text."""
    places = np.flatnonzero(hashes == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        places = places[places + k < len(hashes)]
        places = places[hashes[places + k] == word]
    ends = bounds[np.searchsorted(bounds, places, "right")] if len(places) else places
    return places[places + len(phrase) <= ends]


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, full: dict[str, str] = FULL,
         notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per document: where license phrases stand and which licenses it has or names.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels,
    labels (phrases, licenses and notices), score (1 for the whole wording of a
    license, 0.75 for a notice that names one, 0.5 for phrases only, 0 for none).
    A null text is empty. Repeated rows get a result each. Other columns are not read.
    """
    with_workers(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = [(hash_words(phrase), label) for phrase, label in phrases.items()]
        automata = [(Automaton(text), label, 1.0) for label, text in full.items()]
        automata += [(Automaton(text), label, 0.75) for label, texts in notices.items() for text in texts]
        openings = np.array(sorted({w for a, *_ in automata for w in a.openings()}), np.uint64)
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch["text"])
            rows = batch.num_rows
            count = np.zeros(rows, np.int64)
            first = np.full(rows, np.iinfo(np.int64).max)
            last = np.full(rows, -1)
            base: list[set[str]] = [set() for _ in range(rows)]
            stated: list[dict[str, float]] = [{} for _ in range(rows)]
            for phrase, label in named:
                places = phrase_places(hashes, bounds, phrase)
                owner = np.searchsorted(bounds, places, "right") - 1
                np.add.at(count, owner, 1)
                np.minimum.at(first, owner, places - bounds[owner])
                np.maximum.at(last, owner, places - bounds[owner])
                for doc in np.unique(owner).tolist():
                    base[doc].add(label)
            starts = np.flatnonzero(np.isin(hashes, openings))
            owners = np.searchsorted(bounds, starts, "right") - 1
            by_word = {w: [x for x in automata if w in x[0].openings()] for w in openings.tolist()}
            for start, doc, word in zip(starts.tolist(), owners.tolist(), hashes[starts].tolist()):
                for automaton, label, score in by_word[word]:
                    end = min(bounds[doc + 1], start + automaton.longest())
                    if stated[doc].get(label, 0) < score and automaton.accepts(hashes[start:end]):
                        stated[doc][label] = score
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(bounds)), pa.array(count),
                pa.array(first, mask=count == 0), pa.array(last, mask=count == 0),
                pa.array([",".join(sorted(x)) for x in base]),
                pa.array([",".join(sorted(x | y.keys())) for x, y in zip(base, stated)]),
                pa.array([max(y.values(), default=0.5 if x else 0.0) for x, y in zip(base, stated)])], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        read, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def scanned_documents(spark, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan(read_table(spark, data_dir, "documents"))
