"""Corpus operators against brute-force versions on small tables with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dockcast.llm import decontaminate, exact, language, licenses, line_dedup, near_dedup, packing, quality, repeats, sharding
from dockcast.llm.components import components, joined
from dockcast.llm.suffixes import suffix_array

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    found = words(text)
    return collections.Counter(tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))) if found else collections.Counter()


def test_packing_is_a_round_trip_without_overlaps(documents, nothing):
    capacity = 512
    pieces = packing.token_pieces(documents, TOKENIZER, capacity, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = collections.Counter()
    for doc, text in documents.select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), capacity):
            expected[doc, k // capacity, k, tuple(ids[k:k + capacity])] += 1
    assert collections.Counter((p["doc_id"], p["piece"], p["start"], tuple(p["ids"])) for p in pieces) == expected
    assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in pieces)
    taken = collections.defaultdict(list)
    for row in packing.pack(documents, TOKENIZER, capacity).collect():
        taken[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in taken.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(len(x) for x in taken.values()) == len(pieces)
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_packing_plan_comes_close_to_the_fewest_sequences():
    chance = random.Random(3)
    counts = collections.Counter(min(100, int(chance.expovariate(1 / 30)) + 1) for _ in range(5000))
    plan = packing.packing_plan(dict(counts), 100)
    packed = collections.Counter()
    for number, layout in plan:
        assert sum(size * fit for size, fit in layout) <= 100
        for size, fit in layout:
            packed[size] += number * fit
    assert packed == counts
    assert sum(n for n, _ in plan) <= sum(s * n for s, n in counts.items()) / 100 * 1.02 + 1


def test_exact_groups(documents, nothing):
    groups = collections.defaultdict(list)
    for doc, text in documents.select("doc_id", "text").collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    expected = collections.Counter()
    for text, docs in groups.items():
        keep = min((d for d in docs if d is not None), default=None)
        for doc in docs:
            expected[doc, keep, len(docs), hashlib.sha256(text.encode()).hexdigest()] += 1
    rows = exact.exact_groups(documents).collect()
    assert collections.Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)
    assert exact.exact_groups(nothing).count() == 0


def test_near_classes_equal_connected_pairs(documents, nothing):
    texts = documents.select("doc_id", "text").dropna(subset=["doc_id"]).distinct().collect()
    bags = {r["doc_id"]: shingles(r["text"]) or collections.Counter([r["text"] or ""]) for r in texts}
    label = {d: d for d in bags}
    for _ in bags:
        for a in bags:
            for b in bags:
                shared = sum((bags[a] & bags[b]).values())
                if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_dedup.near_classes(documents.dropna(subset=["doc_id"])).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == label
    assert sum(r["kept"] for r in rows) == len(set(label.values()))
    assert near_dedup.near_classes(nothing).count() == 0


def test_signatures_are_not_sent_along_with_every_key(documents, monkeypatch):
    written, stored = {}, near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda frame, name: written.setdefault(name, frame) and stored(frame, name))
    near_dedup.near_classes(documents)
    assert set(written["buckets"].columns) == {"key", "id", "leader", "n"}


def test_near_pairs_meet_in_a_bucket_of_many_classes(spark):
    common = [f"all{k}" for k in range(60)]
    texts = [" ".join([*common, *(f"own{pair}x{k}" for k in range(40)), f"last{pair}{side}"]) for side in "ab" for pair in range(20)]
    bags = near_dedup.bags(near_dedup.shingles(near_dedup.word_hashes(pa.array(texts)), 1))
    keys = near_dedup.band_keys(near_dedup.signatures(*bags, len(texts), 1), 1, 1)[:, 0]
    together = [k for k in range(20) if keys[k] == keys[k + 20]]
    assert max(collections.Counter(keys[together].tolist()).values()) > 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_classes(docs, shingle=1, bands=1, rows=1).collect()}
    assert [k for k in range(20) if found[k + 20] == found[k] == k] == together


def test_components_found_in_two_steps_equal_those_of_all_edges(spark):
    chance = random.Random(4)
    edges = [(chance.randrange(60), chance.randrange(60)) for _ in range(45)]
    edges = [(a, b) for a, b in edges if a != b]
    first, more, every = (spark.createDataFrame(rows, "a long, b long") for rows in (edges[:25], edges[25:], edges))
    expected = {tuple(r) for r in components(every).collect()}
    assert {tuple(r) for r in joined(components(first), more).collect()} == expected
    assert all(component <= node for node, component in expected)


def test_signatures_estimate_weighted_similarity():
    left, right = np.array([9, 1, 4, 30, 2]), np.array([3, 1, 8, 20, 5])
    hashes = np.tile(np.arange(11, 16, dtype=np.uint64), 2)
    signature = near_dedup.signatures(np.repeat([0, 1], 5), hashes, np.concatenate([left, right]), 2, 4000)
    exact_value = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signature[0] == signature[1]).mean() - exact_value) < 0.04


def test_benchmark_items_are_found_in_long_documents(spark, documents, nothing):
    long_text = next(r["text"] for r in documents.collect() if r["text"] and len(r["text"]) > 30_000)
    inside = " ".join(long_text.split()[4000:4035])
    items = spark.createDataFrame([(1, inside), (2, "none of this stands in any of the documents at hand"), (3, None), (4, "")],
                                  "item_id long, text string")
    wanted = set(shingles(inside))
    expected = {(d, 1) for d, t in documents.select("doc_id", "text").collect()
                if d is not None and len(wanted & set(shingles(t))) >= 0.8 * len(wanted)}
    assert expected
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contained(documents, items).collect()} == expected
    assert decontaminate.contained(nothing, items).count() == 0
    assert decontaminate.contained(documents, items.limit(0)).count() == 0


def test_repeated_lines_keep_their_first_place(spark, nothing):
    lines = ["a line that is long enough", "short", "tiny", "another line of some length", "only here, and long enough"]
    docs = spark.createDataFrame([(1, "\n".join(lines[:4])), (2, "\n".join([lines[4], "short", "", "tiny"])), (3, "short\n" + lines[0]),
                                  (4, None), (5, ""), (6, "tiny\ntiny\ntiny\ntiny")], "doc_id long, text string")
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeats(docs).collect()}
    assert rows == {1: ("\n".join(lines[:4]), 0), 2: (lines[4], 3), 3: ("short", 1), 4: (None, 0), 5: ("", 0), 6: ("tiny", 3)}
    assert line_dedup.without_repeats(nothing).columns[:7] == nothing.columns


def test_shards_are_even_and_keep_groups(spark, nothing):
    rows = [(k, k % 90 if k < 240 else None) for k in range(997)] + [(k, 1000) for k in range(997, 1500)]
    items = spark.createDataFrame(rows, "doc_id long, group long")
    placed = sharding.balanced_shards(items, ["doc_id"], shards=7).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 1500 and len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    small = placed[placed.group < 1000].groupby("group").shard.nunique()
    assert (small > 1).mean() < 0.1
    assert sharding.balanced_shards(items.limit(0), ["doc_id"]).count() == 0


def test_license_phrases_and_templates(spark, nothing):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "an apache licensed thing",
             "the General-Public/License? MIT license", None, "is licensed under the terms of the GNU Lesser General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in licenses.scan(docs).collect()}
    assert rows[0] == (5, 1, 3, 3, "mit", "mit", 0.75)
    assert rows[1] == (8, 1, 3, 3, "apache", "apache,apache-2.0", 0.75)
    assert rows[2] == (4, 0, None, None, "", "", 0.0)
    assert rows[3] == (6, 2, 1, 4, "gpl,mit", "gpl,mit", 0.5)
    assert rows[4] == (0, 0, None, None, "", "", 0.0)
    assert rows[5][5] == "gpl" and rows[5][6] == 0.75
    assert licenses.scan(nothing).count() == 0


def test_language_on_held_out_documents(spark, data_root, documents, nothing):
    result = language.identified_documents(spark, f"{data_root}/sf0.01").filter("held_out").toPandas()
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas()
    both = result.merge(truth)
    assert (both.lang == both.lang_pred).mean() > 0.97
    unknown = language.identify(documents, language.fit([], []))
    assert {r["lang_pred"] for r in unknown.collect()} == {"und"}
    assert language.identify(nothing, language.fit(["abc"], ["en"])).count() == 0


def test_quality_rejects_junk_and_keeps_prose(spark, data_root, documents, nothing):
    rows = quality.judged_documents(spark, f"{data_root}/sf0.01").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas()
    both = rows.merge(labels)
    assert both[(both.quality == 1) & (both.toxic == 0)].kept.mean() > 0.95
    assert both[both.quality == 0].kept.mean() < 0.2
    assert quality.judged(documents, nothing).count() == documents.count()


def test_suffix_array_equals_sorting():
    chance = random.Random(7)
    for _ in range(500):
        text = [chance.randint(0, chance.choice([1, 2, 4])) for _ in range(chance.randint(0, 50))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


@pytest.mark.parametrize("length", [20, 100])
def test_bytes_that_occur_earlier_are_removed(documents, nothing, length):
    texts = sorted({(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").dropna(subset=["doc_id"]).collect()},
                   key=lambda r: r[0])
    seen, expected = set(), {}
    for doc, text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if raw[k:k + length] in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(raw[k:k + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    rows = repeats.without_repeats(documents.dropna(subset=["doc_id"]), length).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    assert repeats.without_repeats(nothing).count() == 0
