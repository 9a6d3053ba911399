"""The written catalogue: publishing, cascading deletes, incremental refresh, file round trips, plans."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest

from filmlake import jobs
from filmlake.plans.catalog import Catalog
from filmlake.schemas import DUMP_COLUMNS
from filmlake.session import work_dir
from filmlake.sources.dumps import encode_dump_lines, read_dump
from filmlake.sources.raw import RawTables


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"filmlake-test-{prefix}-")


def _catalog(spark, folder):
    return Catalog(RawTables.from_folder(spark, folder), 2021)


def test_dump_text_round_trip_and_bad_lines(spark, small_dir):
    columns = DUMP_COLUMNS["title_basics"]
    stored = spark.read.parquet(f"{small_dir}/title_basics.parquet")
    path = _fresh("dump") + "/basics.tsv"
    encode_dump_lines(stored, columns).write.text(path)
    back = read_dump(spark, path, columns)
    assert back.count() == stored.count()
    bad = _fresh("bad") + "/bad.tsv"
    # Made-up ragged line with two fields where nine are expected.
    spark.createDataFrame([("tt1\tmovie",)], "value string").write.text(bad)
    with pytest.raises(Exception, match="must have 9 fields"):
        read_dump(spark, bad, columns).select("tconst").collect()


@pytest.mark.parametrize("job", [jobs.top_directors_by_mean_rating, jobs.loyal_actors, jobs.rare_successful_pairs,
                                 jobs.top_titles_per_genre, jobs.co_star_pairs, jobs.person_profile])
def test_plans_have_no_cartesian_products_or_row_udfs(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, small_dir):
    plan = jobs.multi_director_movies(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(title_type), EqualTo(title_type,movie)" in plan


def test_written_tables_stay_where_the_setting_says():
    """The next session has to find them, so the folder Spark names anew for each session doesn't count."""
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "/shared/"},
                              sparkContext=SimpleNamespace(getCheckpointDir=lambda: "/shared/1ba2935d"))
    assert work_dir(session) == "/shared"
