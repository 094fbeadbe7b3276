"""Short benchmark items, ids next to null ids, and languages that have only long texts."""

import os

from dockcast.llm import decontaminate, language, packing

from .conftest import prose


def test_short_items_are_found_inside_longer_texts(spark):
    text = prose(1, 300)
    docs = spark.createDataFrame([(1, text + " Zebra quokka! " + text), (2, text + " quokka zebra"), (3, "zebra quokka"), (4, None),
                                  (5, "quokka"), (6, "one zebra quokka lemur two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "zebra quokka"), (2, "Zebra quokka lemur"), (3, ""), (4, None), (1, "zebra quokka")],
                                  "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["share"]) for r in decontaminate.contained(docs, items).collect()]
    assert sorted(found) == [(1, 1, 1.0), (3, 1, 1.0), (6, 1, 1.0), (6, 2, 1.0)]


def test_columns_of_any_name_survive_the_removal_of_items(spark):
    docs = spark.createDataFrame([(1, prose(2, 50), 7, "a"), (None, prose(3, 50), 8, "b")], "doc_id long, text string, body long, row string")
    items = spark.createDataFrame([(1, prose(2, 50))], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.without_items(docs, items).collect()] == [(None, prose(3, 50), 8, "b")]


def test_large_ids_stay_exact_next_to_null_ids(spark):
    ids = [2**60 + 1, None, 2**60 + 3]
    docs = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string").coalesce(1)
    packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)).collect()
    assert {r["doc_id"] for r in packed} == set(ids)


def test_a_language_with_only_long_texts_is_learned(spark):
    long = "жук лежит на траве и ждёт " * 1000
    rows = [(f"{prose(k, 60)}", "en") for k in range(8)] + [(long + str(k), "ru") for k in range(2)] + [(prose(0, 60), "en")]
    texts, languages = language.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), per_language=5)
    assert languages == ["en"] * 5 + ["ru"] * 2
    assert len(set(texts)) == 7
