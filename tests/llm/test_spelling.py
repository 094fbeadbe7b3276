"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from dockcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_brute_force(counts):
    known = {w: n for w, n in counts.items() if w and len(w) >= 6 and n >= 5}
    near = {w: [o for o in known if o != w and one_edit(w, o)] for w in known}
    form = {w: min(near[w], key=lambda o: (-known[o], o), default=None) for w in known}
    form = {w: f if f and known[f] >= 5 * known[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items())


@pytest.mark.parametrize("letters", ["ab", "abé", "abcdefgh"])
def test_equals_comparing_all_pairs(spark, letters):
    dice = random.Random(len(letters))
    counts = Counter()
    for _ in range(60):
        word = "".join(dice.choices(letters, k=dice.choice([5, 6, 7, 8, 12, 17, 30])))
        counts[word] += dice.choice([4, 5, 30, 200])
        at = dice.randrange(len(word))
        for variant in (word[:at] + word[at + 1:], word[:at] + dice.choice(letters) + word[at:], word[:at] + "x" + word[at + 1:]):
            counts[variant] += dice.choice([1, 5, 6, 40])
    counts["aaaaaaa"] += 5
    counts["aaaaaaaa"] += 25
    counts["aaaaaaaaa"] += 125
    counts["z" * 5000], counts["z" * 4999] = 5, 25
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 9
    found = spelling.variant_groups(spark.createDataFrame(rows, "word string"))
    assert sorted(map(tuple, found.collect())) == by_brute_force(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉd 1x×", "w"), (2, None, "w"), (3, "", None), (None, "Ab", "w")], "doc_id long, text string, word string")
    found = spelling.words_of(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "ab"), (1, "cÉd"), (1, "x×"), (None, "ab")], key=str)
    assert spelling.variant_groups(found.limit(0)).count() == 0
