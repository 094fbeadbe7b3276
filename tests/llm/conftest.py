"""Small document tables with odd rows, made up for these tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string, length long"


def prose(seed: int, words: int) -> str:
    """Made-up sentences from a small vocabulary, one line for every fifth sentence."""
    chance = random.Random(seed)
    names = ["".join(chance.choice(["ta", "mi", "lor", "en", "sku"]) for _ in range(chance.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if k % 50 == 49 else ". " if k % 10 == 9 else " ") for k, w in enumerate(names)).strip()


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls, empty and long texts, ties, repeated rows, near copies, and columns whose names could clash."""
    base = [prose(k, 40 + 12 * k) for k in range(24)]
    texts = [*base, base[3], base[3].replace(" ", "  "), None, None, "", "...", "mit license", "Été 42", prose(99, 9000),
             base[20].replace("ta ", "zu ", 2), "und " * 600, base[5] + "\n" + base[6], "aaaa" * 200, "<|endoftext|> a"]
    rows = [(k * 7 % 101, t, [None, "en", "fr"][k % 3], "s", 1, "k", 5) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], rows[2], (None, base[8], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
