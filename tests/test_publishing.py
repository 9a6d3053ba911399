"""The published catalogue: text files in, clean tables out, and reports and SQL over what is stored."""

from __future__ import annotations

import json
import tempfile

import pytest

from filmlake import jobs
from filmlake.plans import dump_checks
from filmlake.plans.catalog import Catalog
from filmlake.schemas import  DUMP_COLUMNS
from filmlake.sources.dumps import read_dump
from filmlake.sources.raw import RawTables
from tests.conftest import as_bag


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"filmlake-test-{prefix}-")


def test_fields_keep_carriage_returns(spark):
    # A made-up file with a bare carriage return inside a field.
    path = _fresh("returns") + "/ratings.tsv"
    spark.createDataFrame([("tt1\t7\r.5\t10",), ("tt2\ta\\tb\\\\\t\\N",)], "value string").write.option("lineSep", "\n").text(path)
    assert as_bag(read_dump(spark, path, ["a", "b", "c"]).collect()) == as_bag([("tt1", "7\r.5", "10"), ("tt2", "a\tb\\", None)])


def test_title_changes_name_the_columns(spark):
    schema = "tconst string, title string, year int"
    old = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("c", "x", 3), (None, "x", 4), ("e", None, None)], schema)
    new = spark.createDataFrame([("b", "y", None), ("c", "x", 3), ("d", "x", 3), (None, "z", 5), ("e", None, None)], schema)
    found = dump_checks.changed_rows(old, new, "tconst").collect()
    assert as_bag(found) == as_bag([("a", "removed", []), ("b", "changed", ["title", "year"]), ("d", "added", [])])


def test_profile_counts_every_column(spark, small_dir):
    # A made-up dump with its header line, a missing, an empty, a long and repeated values.
    rows = [("tconst", "averageRating", "numVotes"), ("tt1", "7.5", "\\N"), ("tt2", "n/a", ""), ("tt2", "7.5", "9" * 90), ("tt3", "\\N", "9" * 90)]
    table = spark.createDataFrame(rows, "tconst string, average_rating string, num_votes string")
    found = {r["column_name"]: tuple(r)[2:] for r in dump_checks.profile_table("title_ratings", table).collect()}
    assert found == {"tconst": (4, 0, 0, 3, 0), "average_rating": (4, 1, 0, 2, 1), "num_votes": (4, 1, 1, 2, 0)}
    assert {tuple(r)[2:] for r in dump_checks.profile_table("title_ratings", table.limit(0)).collect()} == {(0, 0, 0, 0, 0)}
    plan = dump_checks.profile_table("title_basics", spark.read.parquet(f"{small_dir}/title_basics.parquet"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert jobs.profile_raw_dumps(spark, small_dir).count() == sum(map(len, DUMP_COLUMNS.values())) + 6


def test_box_office_per_company(spark):
    """Names made up for the test: case, spacing and composed accents make no difference."""
    raw = RawTables({
        "title_basics": spark.createDataFrame([(f"tt{i}", "movie", "t", "t", "0", "\\N", "\\N", "\\N", "\\N") for i in range(4)],
                                              ", ".join(f"{c} string" for c in DUMP_COLUMNS["title_basics"])),
        "title_companies": spark.createDataFrame(
            [("tt0", "production", "Él  Sol "), ("tt0", "production", "ÉL SOL"), ("tt1", "production", "él sol"),
             ("tt1", "production", "Big\tCo"), ("tt2", "production", "BIG CO"), ("tt3", "soundtrack", "Big Co"), ("tt9", "production", "Big Co")],
            "tconst string, role string, company_name string"),
        "title_finance": spark.createDataFrame([("tt0", 10, 25), ("tt0", 10, 30), ("tt1", 5, 1), ("tt2", None, 7)],
                                               "tconst string, budget bigint, collections bigint")})
    from filmlake.plans.analytics import company_box_office
    found = company_box_office(Catalog(raw, 2021)).collect()
    assert as_bag(found) == as_bag([("él sol", 2, 2, 15.0, 31.0, 16.0), ("big co", 2, 1, 5.0, 1.0, -4.0)])


def test_display_titles(spark):
    akas = [("tt1", "10", "ten", "DE"), ("tt1", "9", "nine", "de"), ("tt1", "x", "odd", "DE"), ("tt1", "1", "", "DE"), ("tt1", "2", "us", "US"),
            ("tt2", "b", "b", "De"), ("tt2", "a", "a", "DE")]
    raw = RawTables({
        "title_basics": spark.createDataFrame([(f"tt{i}", "movie", f" own {i}", "t", "0", "\\N", "\\N", "\\N", "\\N") for i in (1, 2, 3)],
                                              ", ".join(f"{c} string" for c in DUMP_COLUMNS["title_basics"])),
        "title_akas": spark.createDataFrame([(*a, "\\N", "\\N", "\\N", "0") for a in akas],
                                            ", ".join(f"{c} string" for c in DUMP_COLUMNS["title_akas"]))})
    from filmlake.plans.analytics import display_titles_for_region
    for region in ("DE", "de"):
        assert as_bag(display_titles_for_region(Catalog(raw, 2021), region).collect()) == as_bag(
            [("tt1", "nine", True), ("tt2", "a", True), ("tt3", " own 3", False)])
