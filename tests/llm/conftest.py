"""Small documents with the odd rows that every text operator must handle."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, row string, group string"


@pytest.fixture()
def table(spark):
    """Build documents from texts; the extra columns bear names that operators use themselves."""
    def build(texts, first=0, lang="en"):
        rows = [(first + i, text, lang, None, None if text is None else len(text), "own", "own", "own") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)
    return build


@pytest.fixture()
def words():
    """Made-up words without repeats, so that every run of them is new."""
    def build(start, count):
        return " ".join(f"w{start + i}" for i in range(count))
    return build


@pytest.fixture()
def odd_texts(words):
    """Null, empty, white space only, repeated, very long, and in several scripts."""
    return [None, "", "  \t\n ", "one", "one", "one  two", "one\ttwo", "one two ", "x" * 20_000, words(0, 5_000), words(0, 5_000),
            "zażółć 日本語 😀 　 b", "▁ a  b", "<|endoftext|> it's", "a\x00b", "|"]
