"""Large inputs are planned in more partitions, and the graph jobs deal their rows out once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmlake import session
from filmlake.plans import analytics, audit, graph
from filmlake.plans.catalog import catalog_from_folder
from tests.conftest import as_bag


@pytest.mark.parametrize("job", [lambda c: audit.catalog_reference_violations(c.tables()), lambda c: audit.catalog_key_violations(c.tables()),
                                 analytics.busiest_people_per_year], ids=["references", "keys", "busiest people"])
def test_partitions_follow_the_size_of_the_input(spark, small_dir, monkeypatch, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    want = as_bag(job(catalog_from_folder(spark, small_dir, 2021)).collect())
    monkeypatch.setattr(session, "INPUT_PER_PARTITION", 2_000)
    found = job(catalog_from_folder(spark, small_dir, 2021))
    assert int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")) > int(before)
    assert as_bag(found.collect()) == want
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_rows_laid_out_by_a_key_are_not_shuffled_for_it_again(spark):
    graph._ensure_checkpoints(spark)
    rows = spark.range(100).select((F.col("id") % 7).alias("src"), "id")
    with graph._layout_kept(spark):
        laid_out = rows.repartition(8, "src").checkpoint()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    plan = laid_out.groupBy("src").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_scans_of_a_large_input_are_short(spark, monkeypatch):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    assert session.session_for(spark, 1) is spark
    monkeypatch.setattr(session, "SCANNED_PER_TASK", 1_000)
    larger = session.session_for(spark, 1_000_000)
    assert int(larger.conf.get(setting).rstrip("b")) == 1_000
    assert larger.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get(setting) == before


@pytest.mark.parametrize("rows", [graph.credit_pairs, lambda c: c.directors], ids=["credits", "directors"])
def test_pairs_are_dealt_out_before_they_are_compared(spark, small_dir, rows):
    plan = rows(catalog_from_folder(spark, small_dir, 2021))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    dealt = next(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    assert any("Aggregate" in line for line in lines[:dealt])
    assert not any("Aggregate" in line for line in lines[dealt:])
