from __future__ import annotations

import random

import pytest

TEXTS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, count string, a string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents from (id, text) pairs, with extra columns named like the operators' own."""

    def make(rows):
        full = [(i, text, "en", f"s{i % 3}" if i is not None else None, len(text or ""), "x", "x", "x", "x") for i, text in rows]
        return spark.createDataFrame(full, TEXTS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blanks, one word, repeated rows, a null id, a very long text, other scripts."""
    words = random.Random(5)
    long = " ".join(f"w{words.randrange(5000)}" for _ in range(60_000))
    plain = " ".join(f"word{words.randrange(300)}" for _ in range(120))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, plain), (5, plain), (6, plain), (7, long), (8, "日本語 😀 é x \x1c"), (None, plain)]
