"""Language model of trusted text against one worked out in plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from dockcast.llm import quality


def plain_model(texts, order):
    """A function of (context, word) with the interpolated probability."""
    counts = [Counter() for _ in range(order + 1)]
    for text in filter(None, texts):
        row = ["<"] * order + list(text.encode()) + [">"]
        for k in range(order, len(row)):
            counts[order][tuple(row[k - order + 1:k + 1])] += 1
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    off, total, given = {}, defaultdict(int), defaultdict(float)
    for k in range(1, order + 1):
        n = Counter(counts[k].values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        off[k] = [0] + [min(max(j - (j + 1) * y * n[j + 1] / n[j], 0.1), j - 0.1) if n[j] and n[j + 1] else j / 2 for j in (1, 2, 3)]
        for gram, times in counts[k].items():
            total[gram[:-1]] += times
            given[gram[:-1]] += off[k][min(times, 3)]

    def chance(context, word):
        below = chance(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        if context not in total:
            return below
        times = counts[len(context) + 1][(*context, word)]
        return (times - off[len(context) + 1][min(times, 3)] + given[context] * below) / total[context]

    return chance


@pytest.mark.parametrize("order, frequent", [(1, 1e-6), (2, 1e-6), (2, 0.01), (3, 2.0), (5, 1e-4)])
def test_perplexity_equals_the_plain_model(documents, order, frequent):
    rows = documents.selectExpr("doc_id", "text", "xxhash64(text) as _text").filter("text is not null")
    trusted = rows.filter("doc_id % 3 <> 0")
    chance = plain_model([r["text"] for r in trusted.collect()], order)
    found = {r["_text"]: r["perplexity"] for r in
             quality.perplexities(rows, quality.kneser_ney(trusted, order), order, frequent).collect()}
    for row in rows.collect():
        symbols = list(row["text"].encode())
        if not symbols:
            assert row["_text"] not in found
            continue
        symbols = ["<"] * order + symbols + [">"]
        logs = [math.log(chance(tuple(symbols[k - order + 1:k]), symbols[k])) for k in range(order, len(symbols))]
        assert found[row["_text"]] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9)


def test_every_row_is_judged(documents, nothing):
    ids = documents.select("doc_id")
    rows = quality.judged(documents, ids).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in ids.collect())
    assert quality.judged(nothing, ids).count() == 0
    untrained = quality.judged(documents, nothing)
    assert untrained.filter("kept").count() == sum(bool(r["text"]) for r in documents.collect())


def test_texts_are_not_shuffled_to_find_the_trusted_ones(documents, monkeypatch, capsys):
    ids = documents.select("doc_id").filter("doc_id % 3 = 0").distinct()
    expected = sorted(r["text"] or "" for r in documents.filter("doc_id % 3 = 0").collect())
    seen = []
    learn = quality.kneser_ney
    monkeypatch.setattr(quality, "kneser_ney", lambda texts: seen.append(texts) or learn(texts))
    quality.judged(documents, ids)
    seen[0].explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    monkeypatch.setattr(quality, "IDS_AT_ONCE", 3)
    assert sorted(r["text"] or "" for r in quality.listed(documents, ids).collect()) == expected


def test_only_the_key_of_an_n_gram_travels(documents):
    assert quality.counted(documents, 5).columns == ["gram", "n"]
