"""Other columns pass line deduplication unchanged, whatever their names."""

from pyspark.sql import functions as F

from dockcast.llm import line_dedup


def test_columns_with_clashing_names_keep_their_values(documents):
    names = ["_doc", "_body", "_removed", "_row", "line", "a.b"]
    extra = documents.select("doc_id", "text", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    result = line_dedup.without_repeats(extra)
    assert result.columns == [*extra.columns, "n_lines", "n_removed"]
    rows = result.collect()
    assert len(rows) == documents.count()
    assert all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in names)
    plain = line_dedup.without_repeats(documents.select("doc_id", "text")).collect()
    assert sorted(map(str, plain)) == sorted(str(r) for r in result.select("doc_id", "text", "n_lines", "n_removed").collect())
