"""Repeats next to a text of more than 16 MiB."""

import random

from dockcast.llm import repeats


def test_repeats_behind_a_very_long_text_are_found(spark):
    chance = random.Random(5)
    long, short = (chance.randbytes(size).hex() for size in (8_500_000, 300))
    docs = spark.createDataFrame([(1, long), (2, short), (3, short + "."), (4, long[-500:])], "doc_id long, text string").coalesce(1)
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(docs).collect()}
    assert removed == {1: 0, 2: 0, 3: 600, 4: 500}
