"""Stages of the corpus preparation on rows whose doc_id is null or repeated."""

import corpus_pipeline

from .conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicates_keep_one_row_of_each_class(spark):
    texts = [prose(k, 60) for k in range(5)]
    rows = [(None, texts[0]), (1, texts[0]), (None, texts[1]), (2, texts[2]), (2, texts[3]), (2, texts[3]), (3, texts[3]),
            (4, texts[4]), (4, texts[4] + " more"), (5, None), (6, "")]
    docs = spark.createDataFrame([(d, t, "en", "made up", 1) for d, t in rows], SCHEMA)
    left = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    kept = sorted((r["text"] or "").removesuffix(" more") for r in left)
    assert kept == sorted([*texts, ""])
    assert {r["doc_id"] for r in left} == {None, 2, 4, 5}


def test_benchmark_texts_go_whatever_their_doc_id(spark, scratch):
    item, other = prose(1, 60), prose(2, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(d, t, "en", "made up", 1) for d in (None, 7) for t in (item, other)], SCHEMA)
    left = corpus_pipeline.remove_benchmark_texts(spark, docs, scratch).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, other), (7, other)]


def test_documents_without_labels_stay(spark):
    rows = [(1, "A plain text.", None), (None, "Another one.", None), (1, "12 34", None), (2, None, "en"), (3, "", None)]
    docs = spark.createDataFrame([(*r, "s", 9) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r["text"], r["lang"]) for r in kept.collect()) == [("A plain text.", None), ("Another one.", None)]
    labelled = spark.createDataFrame([(k, f"der und die {k}" if k % 2 else f"the and of {k}", ["en", "de"][k % 2] if k > 3 else None, "s", 9)
                                      for k in range(60)], docs.schema)
    found = corpus_pipeline.identify_language(spark, labelled, "").where("doc_id < 4").collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {0: "en", 1: "de", 2: "en", 3: "de"}
    assert corpus_pipeline.identify_language(spark, docs.limit(0), "").count() == 0
