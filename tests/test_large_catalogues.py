"""What keeps the writing of a large catalogue small: answers parsed once, compressed dumps, no needless shuffles."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from filmlake import jobs, session
from filmlake.plans.catalog import Catalog
from filmlake.schemas import DUMP_COLUMNS
from filmlake.sources.catalog_store import CatalogStore
from filmlake.sources.raw import RawTables
from filmlake.streaming.catalog_streams import merge_ratings
from tests.conftest import as_bag


def test_lookup_answers_are_parsed_once(spark, small_dir):
    dates = Catalog(RawTables.from_folder(spark, small_dir), 2021).release_dates
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_dumps_are_written_compressed_and_read_back(spark, small_dir):
    raw, folder = RawTables.from_folder(spark, small_dir), tempfile.mkdtemp(prefix="filmlake-test-dumps-")
    raw.write_text(folder)
    again = RawTables.from_text(spark, folder)
    for name in DUMP_COLUMNS:
        files = list(Path(folder, f"{name}.tsv").glob("part-*"))
        assert files and all(f.suffix == ".gz" for f in files), name
        assert as_bag(again.dump(name).collect()) == as_bag(raw.dump(name).collect()), name


def test_rows_that_are_dealt_out_are_written_without_another_shuffle(spark):
    rows = spark.range(0, 3, 1, 3).select(F.lit("a").alias("key"), "id")
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="filmlake-test-dealt-"), buckets=4)
    for dealt, files in ((True, 3), (False, 1)):
        folder, written = store.stage("t", rows, ["key"], dealt=dealt)
        assert len(written) == 1 and len(list(Path(folder).glob("*/part-*"))) == files
        assert as_bag(store.read_staged(written, rows.schema).collect()) == as_bag(rows.collect())


def test_loads_of_a_large_input_use_more_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "INPUT_PER_PARTITION", 2_000)
    stats = jobs.load_catalog(spark, small_dir)
    assert int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions")) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_tasks_write_rows_that_are_dealt_out(spark):
    rows = spark.range(0, 400, 1, 40).select(F.lit("a").alias("key"), "id")
    store = CatalogStore(spark, tempfile.mkdtemp(prefix="filmlake-test-writers-"), buckets=4)
    folder, written = store.stage("t", rows, ["key"], dealt=True)
    assert len(list(Path(folder).glob("*/part-*"))) <= spark.sparkContext.defaultParallelism
    assert as_bag(store.read_staged(written, rows.schema).collect()) == as_bag(rows.collect())


def test_many_small_files_are_read_by_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="filmlake-test-small-files-") + "/t"
    spark.range(0, 400, 1, 100).write.parquet(folder)
    larger = session.session_for(spark, 1 << 30)
    assert larger.read.parquet(folder).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_arriving_ratings_are_merged_into_few_files(spark):
    """Without adaptive execution, as in a stream, and with ratings that are too many to be copied."""
    stream = session.separate_session(spark)
    for key, value in {"adaptive.enabled": "false", "shuffle.partitions": "40", "autoBroadcastJoinThreshold": "-1"}.items():
        stream.conf.set(f"spark.sql.{key}", value)
    root = tempfile.mkdtemp(prefix="filmlake-test-merge-")
    titles = stream.range(400).select(F.col("id").cast("string").alias("tconst"), F.lit(1).cast("decimal(18,6)").alias("rating"))
    store = CatalogStore(stream, root, buckets=1)
    store.publish_tables({"titles": store.stage("titles", titles, ["tconst"])[1]}, {"titles": titles.schema})
    ratings = titles.where("tconst < 100").withColumn("rating", F.lit(2).cast("decimal(18,6)"))
    assert merge_ratings(stream, root, ratings, "ratings", 0)
    [folder] = store.entries("titles").values()
    assert len(list(Path(folder).glob("part-*"))) <= spark.sparkContext.defaultParallelism
    assert as_bag(store.read("titles").groupBy("rating").count().collect()) == [(1.0, 300), (2.0, 100)]
