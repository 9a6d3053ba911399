"""Document tables that the tests build."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows, extra: str = ""):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with NULLs, empty texts, a repeated row, ties and one very long text. Made up for the tests."""
    long_text = " ".join(f"w{i % 977}" for i in range(60_000))
    return [(1, "one two three four five six seven"), (1, "one two three four five six seven"), (2, None), (3, ""),
            (4, " \n\t "), (None, "one two three four five six seven"), (5, long_text), (6, long_text), (7, None, None),
            (8, "a <|im_end|> b <\\| c"), (9, "é ß 漢字   x")]
