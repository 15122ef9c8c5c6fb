"""Rows with odd values, invented for the tests, that every operator must take."""

from __future__ import annotations

import pytest

ODD_TEXTS = [
    None, "", " \t\n", "word", "one two", "the same text twice over and over", "the same text twice over and over",
    "Ünïcödé çà 東京    end", "<|im_end|> <\\| 'll '' 's  x  \n\n y", "long " * 30_000, "a" * 5_000, "0 1 2 !!! ??? | | |",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, a repeated id and columns named like results."""
    ids = [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    rows = [(i, t, "x", -1.0, "mine", 7) for i, t in zip(ids, ODD_TEXTS, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, shard string, n_words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame(
        [(None, 1, 1), (0, None, None), (1, 1, 0), (2, 0, 1), (4, 1, 0), (5, 1, 0), (6, 0, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
