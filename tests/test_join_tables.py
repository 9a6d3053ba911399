"""Tables stored in buckets of their join column."""

from __future__ import annotations

import pytest
from filmlake.plans.join_tables import open_join_tables, write_join_tables
from tests.conftest import as_bag


@pytest.fixture
def no_broadcasts(spark):
    """Tables too large to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_unfinished_copy_cannot_be_opened(spark, tmp_path):
    titles = spark.createDataFrame([("tt1", "a"), (None, "b"), ("tt1", "a")], "tconst string, name string")
    broken = titles.selectExpr("raise_error('made up for the test') as nconst")
    with pytest.raises(Exception, match="made up"):
        write_join_tables(spark, f"{tmp_path}/t", {"titles": titles, "people": broken})
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        open_join_tables(spark, f"{tmp_path}/t")


def test_empty_tables_and_null_keys(spark, tmp_path):
    rows = spark.createDataFrame([("tt1", "a"), (None, "b"), ("tt1", "a")], "tconst string, name string")
    write_join_tables(spark, f"{tmp_path}/t", {"titles": rows, "writers": rows.limit(0)})
    found = open_join_tables(spark, f"{tmp_path}/t")
    assert as_bag(found["titles"].collect()) == as_bag(rows.collect()) and found["writers"].count() == 0
