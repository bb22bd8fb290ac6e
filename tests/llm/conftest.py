"""Small documents tables for the text jobs."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source) rows."""

    def build(rows):
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """NULLs, empty and very long texts, ties and repeated rows, made up for the tests."""
    words = [f"word{i}" for i in range(60)]
    long = " ".join(f"w{i * 7919 % 10007}" for i in range(30000))
    return documents(
        [
            (1, " ".join(words), "en", "a"),
            (2, "\t".join(words) + "\n", "en", "b"),
            (3, " ".join([*words[:58], "other", "end"]), None, "a"),
            (4, None, "en", None),
            (5, "", None, "b"),
            (6, " \n ", "en", "b"),
            (7, long, "en", "a"),
            (8, "short", "de", "c"),
            (8, "short", "de", "c"),
            (9, "12 34 !?", "de", "c"),
            (10, "same line\n" * 200, "fr", None),
        ]
    )


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
