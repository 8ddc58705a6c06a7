"""Odd documents that every step must cope with."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, common long, spans string, vec long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, and columns named like the steps' own."""
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [(1, None, None), (2, "", "en"), (3, " \n\t", "en"), (4, long, "en"), (5, "one", "de"),
            (6, "the same text twice over here", "en"), (6, "the same text twice over here", "en"), (7, "x" * 50_000, None)]
    return spark.createDataFrame([(i, t, lang, None, 0, 1, "s", 2) for i, t, lang in rows], COLUMNS)
