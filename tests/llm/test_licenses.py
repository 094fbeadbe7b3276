"""Whole licenses are accepted with names filled in, altered ones are not."""

import itertools
import random
import re

import pytest

from dockcast.llm import licenses
from dockcast.llm.license_texts import FULL
from dockcast.llm.words import hash_words


def filled(template, optional=False):
    """The license as a project would carry it, with a made-up name for every replaceable part."""
    text = re.sub(r"\[([^\[\]]*)\]", r"\1" if optional else "", template)
    return re.sub(r"\{(\d+)\}", lambda m: "1" if m[1] == "1" else "Example Authors", text)


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(set(r["labels"].split(",")), r["score"]) for r in licenses.scan(docs).orderBy("doc_id").collect()]


def test_whole_licenses(spark):
    texts = [f"Copyright 2020 Example\n\n{filled(text, optional)}\nint main;" for text in FULL.values() for optional in (False, True)]
    for (found, score), label in zip(labels(spark, texts), [x for x in FULL for _ in range(2)]):
        assert label in found and score == 1.0
        assert ("bsd-2-clause" in found) == (label == "bsd-2-clause")


def test_altered_licenses_are_not_accepted(spark):
    chance = random.Random(3)
    altered, names = [], []
    for label, template in FULL.items():
        mandatory = re.sub(r"\[[^\]]*\]", "", template)
        pieces = [p.split() for p in re.split(r"\{\d+\}", mandatory)]
        for _ in range(6):
            longest = max(pieces, key=len)
            at = chance.randrange(1, len(longest) - 1)
            changed = longest[:at] + ["never"] + longest[at + chance.randint(0, 1):]
            altered.append(" Example ".join(" ".join(changed if p is longest else p) for p in pieces))
            names.append(label)
    for (found, score), label in zip(labels(spark, altered), names):
        assert score < 1.0, label
    added = filled(FULL["mit"]).replace("without restriction,", "without restriction but never for commercial use,")
    assert labels(spark, [added, filled(FULL["mit"])[:900]]) == [({""}, 0.0)] * 2


@pytest.mark.parametrize("template, pattern", [
    ("a [b] c", "a (b )?c "),
    ("a {2} c", "a ([a-d] ){0,2}c "),
    ("[a] b [c d]", "(a )?b "),
    ("a [b {1}] c", "a (b ([a-d] )?)?c "),
    ("{1} a b", "([a-d] )?a b "),
])
def test_templates_equal_regular_expressions(template, pattern):
    automaton = licenses.Automaton(template)
    for size in range(1, 6):
        for words in itertools.product("abcd", repeat=size):
            text = " ".join(words)
            assert bool(automaton.accepts(hash_words(text))) == bool(re.match(pattern, text + " ")), text
