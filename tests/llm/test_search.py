"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from dockcast.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, count):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            damping = 8 * (10 + 90 * sum(c.values()) * total // length)
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in o for _, o in counted) + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + damping))
            if score > 0:
                scores.append((-score, i))
        found += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scores)[:count])]
    return sorted(found)


@pytest.mark.parametrize("most", [search.BLOCK_TERMS, 5])
def test_equals_scoring_every_document(spark, most, monkeypatch):
    dice = random.Random(3)
    words = [f"w{int(dice.paretovariate(0.7)) % 60}" for _ in range(400)]
    docs = [(i, " ".join(dice.choices(words, k=dice.choice([1, 5, 40])))) for i in range(300)]
    docs += [(300 + i, docs[i][1].upper()) for i in range(40)] + [(900, None), (901, ""), (902, "?!"), (903, "w1 " * 50_000), (904, "Ünï w2")]
    items = [(i, " ".join(dice.choices(words, k=6))) for i in range(12)] + [(20, "ünï Ünï"), (21, None), (22, "unknown"), (23, "w1")]
    monkeypatch.setattr(search.blocks, "__defaults__", (most,))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = search.ranked(frame, spark.createDataFrame(items + items[:2], "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect())) == by_brute_force(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search.ranked(docs.limit(0), items).count() == 0
    assert search.ranked(docs, items.limit(0)).count() == 0
