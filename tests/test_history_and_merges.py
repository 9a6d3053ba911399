"""Histories of titles, merged people and the worklist of the date lookup, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from filmlake.plans.history import add_release, title_history, titles_as_of
from filmlake.sources.catalog_store import CatalogStore
from tests.conftest import as_bag


def test_history_gives_every_release_back(spark):
    schema, root = "tconst string, title string, year int", tempfile.mkdtemp(prefix="filmlake-test-history-")
    releases = [[("a", "x", 1), ("b", None, 2), ("c", "x", 3)], [("a", "x", 1), ("b", "y", 2)], [("a", "x", 1), ("b", None, 2), ("c", "x", 3), (None, "n", 1)],
                [("a", "x", 1), ("b", None, 2), ("c", "x", 3)]]
    for number, rows in enumerate(releases, 1):
        assert add_release(spark, root, spark.createDataFrame(rows, schema), number)
    assert not add_release(spark, root, spark.createDataFrame([], schema), 4)
    with pytest.raises(ValueError):
        add_release(spark, root, spark.createDataFrame([], schema), 6)
    found = title_history(spark, root).select("tconst", "first_release", "last_release", "title", "year").collect()
    assert as_bag(found) == as_bag([("a", 1, 4, "x", 1), ("b", 1, 1, None, 2), ("b", 2, 2, "y", 2), ("b", 3, 4, None, 2), ("c", 1, 1, "x", 3), ("c", 3, 4, "x", 3)])
    for number, rows in enumerate(releases, 1):
        assert as_bag(titles_as_of(spark, root, number).collect()) == as_bag([r for r in rows if r[0]])
    store = CatalogStore(spark, root)
    assert store.manifest(3) == store.manifest(4)  # nothing changed, so nothing was written
