"""Streaming jobs: arrival in any order, restarts from the checkpoint, replayed batches."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import jobs
from filmlake.plans.catalog import Catalog
from filmlake.sources.catalog_store import CatalogStore
from filmlake.sources.keyed_table import KeyedTable
from filmlake.sources.raw import RawTables
from filmlake.streaming import catalog_streams as S
from tests.conftest import as_bag


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _land(df, landing, pieces):
    """Write ``df`` under ``landing`` as one file per value of a made-up arrival number."""
    df.repartition(pieces, "_arrival").drop("_arrival").write.mode("append").parquet(landing)


def test_award_summary_counts_every_arrival_once_across_a_restart(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/award_records.parquet")
    # Every row twice, and a made-up arrival number that ignores the years.
    doubled = raw.unionByName(raw).withColumn("_arrival", F.pmod(F.xxhash64(*raw.columns), F.lit(4)))
    root = tempfile.mkdtemp(prefix="filmlake-test-awards-")
    _land(doubled.where(F.col("_arrival") < 2), f"{root}/landing", 2)
    _run(S.stream_award_summary(spark, f"{root}/landing", raw.schema, root, max_files=1))
    _land(doubled.where(F.col("_arrival") >= 2), f"{root}/landing", 2)
    _run(S.stream_award_summary(spark, f"{root}/landing", raw.schema, root, max_files=1))
    _run(S.stream_award_summary(spark, f"{root}/landing", raw.schema, root, max_files=1))
    got = S.award_summary_table(spark, root).read()
    batch = jobs.award_summary_per_person(spark, small_dir)
    want = batch.select("nconst", "award_name", (F.col("nominations") * 2).alias("nominations"),
                        (F.col("wins") * 2).alias("wins"), "first_year", "last_year")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_late_older_answer_never_replaces_a_newer_one(spark, small_dir):
    schema = "tconst string, fetched_at timestamp, body string"
    # Made-up lookup answers: a newer one that resolves, then a late older one with another date,
    # and for a second title a newer answer that resolves to nothing.
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    movie = '{"movie_results":[{"release_date":"%s"}],"tv_results":[],"tv_episode_results":[]}'
    empty = '{"movie_results":[],"tv_results":[],"tv_episode_results":[]}'
    titles = spark.createDataFrame([("tt0000001",), ("tt0000002",)], "tconst string")
    root = tempfile.mkdtemp(prefix="filmlake-test-dates-")
    waves = [[("tt0000001", t1, movie % "2001-01-01"), ("tt0000002", t0, movie % "1999-09-09"),
              ("tt0000099", t0, movie % "1980-01-01")],
             [("tt0000001", t0, movie % "1990-01-01"), ("tt0000002", t1, empty)]]
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        _run(S.stream_release_dates(spark, f"{root}/landing", T._parse_datatype_string(schema), root))
    got = [tuple(r) for r in S.current_release_dates(spark, root, titles).collect()]
    assert got == [("tt0000001", "Movie", "2001-01-01")]


def _unrated_catalog(spark, folder, root):
    raw = RawTables.from_folder(spark, folder)
    unrated = Catalog(raw.replace(title_ratings=raw.stored("title_ratings").limit(0)), 2021)
    store = CatalogStore(spark, root)
    _, staged = store.stage("titles", unrated.titles, ["tconst"])
    store.publish_tables({"titles": staged}, {"titles": unrated.titles.schema})


def test_rating_stream_brings_the_written_titles_to_the_batch_build(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/title_ratings.parquet")
    root = tempfile.mkdtemp(prefix="filmlake-test-ratings-")
    _unrated_catalog(spark, small_dir, f"{root}/catalog")
    # A made-up arrival number, so that the rows come in two runs with a restart in between.
    waves = raw.withColumn("_arrival", F.pmod(F.xxhash64("num_votes", "tconst"), F.lit(2)))
    for wave in range(2):
        _land(waves.where(F.col("_arrival") == wave), f"{root}/landing", 1)
        _run(S.stream_rating_updates(spark, f"{root}/landing", f"{root}/catalog", root))
    titles = CatalogStore(spark, f"{root}/catalog").read("titles")
    assert as_bag(titles.select("tconst", "rating").collect()) == as_bag(jobs.titles_with_ratings(spark, small_dir).collect())
    assert as_bag(titles.drop("rating").collect()) == as_bag(jobs.open_catalog(spark, small_dir).titles.drop("rating").collect())


def test_a_rating_batch_keeps_what_another_writer_changed_and_applies_once(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="filmlake-test-merge-") + "/catalog"
    _unrated_catalog(spark, small_dir, root)
    store = CatalogStore(spark, root)
    first = store.read("titles").first()["tconst"]
    ratings = spark.createDataFrame([(first, Decimal("7.5")), ("tt-unknown", Decimal("1"))], "tconst string, rating decimal(18,6)")
    real, interrupted = CatalogStore.stage, []

    def stage(self, name, *args, **kwargs):
        if not interrupted:  # someone else renames all titles while the batch is merged
            interrupted.append(True)
            other = CatalogStore(spark, root)
            renamed = other.read("titles").withColumn("primary_title", F.lit("renamed"))
            other.publish_tables({"titles": real(other, "titles", renamed, ["tconst"])[1]}, {"titles": renamed.schema})
        return real(self, name, *args, **kwargs)

    monkeypatch.setattr(CatalogStore, "stage", stage)
    assert S.merge_ratings(spark, root, ratings, "ratings", 0)
    titles = store.read("titles")
    assert titles.where("primary_title <> 'renamed'").count() == 0
    assert [tuple(r) for r in titles.where("rating is not null").select("tconst", "rating").collect()] == [(first, Decimal("7.5"))]
    assert not S.merge_ratings(spark, root, ratings.withColumn("rating", F.lit(None).cast("decimal(18,6)")), "ratings", 0)
    assert store.read("titles").where("rating is not null").count() == 1



def test_replayed_batch_is_not_applied_twice(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="filmlake-test-keyed-"), ["k"], schema, buckets=4)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    assert table.merge(0, upserts=first)
    assert not table.merge(0, upserts=spark.createDataFrame([("a", 100)], schema))
    assert table.merge(1, deletes=spark.createDataFrame([("b",)], "k string"),
                       updates=spark.createDataFrame([("a", 5), ("zz", 9)], schema))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 5)]
    assert table.last_batch() == 1
