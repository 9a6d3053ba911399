"""Reports and edge rules with small inputs made up for the tests, against the rows they should give."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from filmlake.functions.dates import age, year_span
from filmlake.functions.lookup import release_info
from filmlake.plans.catalog import Catalog
from filmlake.sources.catalog_store import BUCKETS_SETTING, CatalogStore
from filmlake.sources.files import read_csv, write_csv
from filmlake.sources.raw import RawTables

N = r"\N"


@pytest.fixture(scope="module")
def catalog(spark):
    def table(columns, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    def title(tconst, kind, adult="0", start="2000", end=N):
        return (tconst, kind, f"name {tconst}", f"name {tconst}", adult, start, end, "90", "Drama")

    raw = {
        "title_basics": table(
            "tconst title_type primary_title original_title is_adult start_year end_year runtime_minutes genres",
            [title("tt1", "movie", "1"), title("tt2", "movie", "1"), title("tt3", "movie"), title("tt4", "tvSeries", "1", "1990", "1999"),
             title("tt5", "tvSeries", "0", "2015"), title("tt6", "tvSeries", "0", N)]),
        "title_ratings": table("tconst average_rating num_votes", [("tt1", "6.0", "5"), ("tt2", "3.5", "5"), ("tt5", "2.0", "9")]),
        "title_episode": table("tconst parent_tconst season_number episode_number", [("tt9", N, N, N)]),
        "name_basics": table(
            "nconst primary_name birth_year death_year primary_profession known_for_titles",
            [("nm1", "A", "1980", "2020", "actor,writer", N), ("nm2", "B", "1990", "2020", "actor", N),
             ("nm3", "C", "2019", "2020", "actor,editor", N), ("nm4", "D", N, N, "editor", N)]),
        "title_principals": table(
            "tconst ordering nconst category job characters",
            [("tt1", "1", "nm1", "actor", N, N), ("tt5", "1", "nm1", "actor", N, N), ("tt3", "1", "nm2", "actor", N, N),
             ("tt3", "2", "nm3", "editor", N, N), ("tt4", "1", "nm3", "actor", N, N)]),
        "title_companies": table("tconst role company_name", [("tt4", "production", "X"), ("tt4", "production", "X"),
                                                               ("tt5", "production", "X"), ("tt5", "soundtrack", "X")]),
        "title_locations": table("tconst location_name certificate",
                                 [(t, "Oslo", None) for t in ("tt4", "tt5") for _ in range(3)] + [("tt3", "Oslo", "A"), ("tt4", "Oslo", "A")]),
        "award_records": table("nconst award_name category is_winner tconst issued_year",
                               [("nm1", "X", None, "True", t, "2001") for t in ("tt1", "tt1", "tt2", "tt7", None, None)]),
        "title_finance": spark.createDataFrame([("tt1", 10, 50), ("tt2", 90, 20), ("tt3", None, 999)],
                                               "tconst string, budget long, collections long"),
    }
    return Catalog(RawTables(raw), as_of_year=2021)


def test_years_out_of_range_give_null(spark):
    row = spark.createDataFrame([("-2147483648", "2000", -2147483648, 5)], "b string, d string, s int, e int").select(
        age(F.col("b"), F.col("d"), 2021), year_span(F.col("s"), F.col("e"), 2021)).first()
    assert tuple(row) == (None, None)


def test_only_a_single_json_object_counts(spark):
    answer = '{"movie_results": [{"release_date": "2001-02-03"}]}'
    bodies = [answer, answer + " x", answer + answer, f"[{answer}]", f"{answer}, 1", None]
    found = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string").select(
        "i", release_info(F.col("b"))["found"].alias("f")).collect()
    assert [bool(r["f"]) for r in sorted(found)] == [True, False, False, False, False, False]


def test_csv_keeps_spaces_and_line_breaks(spark):
    rows = [("a", "  both  "), ("b", "two\nlines"), ("c", 'quo"te'), ("d", None), ("e", "")]
    folder = f"{tempfile.mkdtemp(prefix='filmlake-test-csv-')}/out"
    write_csv(spark.createDataFrame(rows, "k string, v string"), folder)
    assert sorted(tuple(r) for r in read_csv(spark, folder, ["k", "v"]).collect()) == rows


def test_bucket_number_stays_with_the_table(spark):
    root = tempfile.mkdtemp(prefix="filmlake-test-buckets-")
    rows = spark.range(101).withColumnRenamed("id", "k")
    store = CatalogStore(spark, root, buckets=4)
    store.publish_tables({"t": store.stage("t", rows, ["k"])[1]}, {"t": rows.schema})
    spark.conf.set(BUCKETS_SETTING, "8")
    try:
        later = CatalogStore(spark, root)
        assert later.buckets == 4
        later.publish_tables({"t": later.stage("t", rows, ["k"], only=[0, 1, 2, 3])[1]}, {}, partial=True)
        assert sorted(r["k"] for r in later.read("t").collect()) == list(range(101))
    finally:
        spark.conf.unset(BUCKETS_SETTING)
