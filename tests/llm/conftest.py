"""Small tables that the tests make up."""

from __future__ import annotations

import pytest
from made_up import ODD_TEXTS

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, ties, repeated rows and columns whose names operators use inside."""
    rows = [(k, text, "en", f"src{k % 3}", 0) for k, text in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[3], (3, "another", None, None, None), (None, None, None, None, None), (None, "some words here", "en", None, 1)]
    extra = ", score int, id int, size int, length int, _row int, fingerprint int, shards int, `a b` int"
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5, 6, 7, 8) for r in rows], DOCS + extra)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
