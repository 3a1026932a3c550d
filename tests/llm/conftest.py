"""Rows that the tests of this folder share."""

from __future__ import annotations

import pytest

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, short and long texts, copies, near copies, repeated rows, a null id,
    and columns whose names clash with results."""
    changed = " ".join([*WORDS[:200], "changed", *WORDS[201:]])
    texts = [
        (1, LONG), (2, LONG), (3, changed), (4, ""), (5, None), (6, "a b"), (7, "A  b"), (8, "é" * 700 + " x" * 90),
        (9, "before " + " ".join(WORDS[:60]) + " after"), (None, "no id here"), (6, "a b"), (10, "<|endoftext|> it's 12 o'clock\n\n"),
    ]
    return spark.createDataFrame([(k, t, 0.5, "x") for k, t in texts], "doc_id long, text string, score double, kept string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
