"""Structured Streaming jobs that keep catalogue tables current as raw rows arrive.

Each job reads arriving files of one raw table, keeps per-key state with a streaming aggregate (so
the newest answer, the best rating row or the award counts survive restarts in the checkpoint),
and merges each micro-batch's changed keys into a :class:`KeyedTable`, or, for ratings, into the titles table
of the written catalogue. Rows may arrive in any
order: the aggregates are order-free (a maximum over a struct, counts, minimum and maximum), so a
late, older row never wins over a newer one. Merges are published with their batch id, so a batch
Spark replays after a failure is not applied twice.

A job returns the running :class:`StreamingQuery`; with ``available_now`` it processes what has
arrived and stops. The results live under ``root``: ``root/table`` (the kept table) and
``root/checkpoint`` (the stream's offsets and state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filmlake.functions.casts import safe_decimal
from filmlake.functions.lookup import release_info
from filmlake.operators.relational import update_from
from filmlake.schemas import DUMP_COLUMNS
from filmlake.sources.catalog_store import CatalogStore, OutdatedError, bucket_of, entry_name
from filmlake.sources.dumps import decode_dump
from filmlake.sources.keyed_table import KeyedTable

RELEASE_DATE_SCHEMA = T.StructType([T.StructField("tconst", T.StringType()),
                                    T.StructField("title_type", T.StringType()),
                                    T.StructField("release_date", T.StringType())])
AWARD_SUMMARY_SCHEMA = T.StructType([T.StructField("nconst", T.StringType()),
                                     T.StructField("award_name", T.StringType()),
                                     T.StructField("nominations", T.LongType()),
                                     T.StructField("wins", T.LongType()),
                                     T.StructField("first_year", T.IntegerType()),
                                     T.StructField("last_year", T.IntegerType())])


def _source(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(updates: DataFrame, root: str, name: str, apply_batch, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
              .foreachBatch(apply_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def release_date_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root.rstrip('/')}/table", ["tconst"], RELEASE_DATE_SCHEMA)


def stream_release_dates(spark: SparkSession, source: str, schema: T.StructType, root: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep (tconst, title_type, release_date) current from lookup answers arriving under ``source``.

    Per tconst only the answer with the greatest (fetched_at, body) counts. When it changes, the
    row is replaced by what the answer resolves to, or removed when it resolves to nothing. A
    micro-batch touches only its own keys' buckets, so its cost does not grow with the catalogue;
    :func:`current_release_dates` limits the table to catalogue titles when it is read.
    """
    table = release_date_table(spark, root)
    answers = _source(spark, source, schema, max_files)
    latest = answers.groupBy("tconst").agg(F.max(F.struct("fetched_at", "body")).alias("latest"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = batch.select("tconst", release_info(F.col("latest.body")).alias("info")).persist()
        try:
            upserts = resolved.where(F.col("info.found")).select(
                "tconst", F.col("info.title_type").alias("title_type"),
                F.col("info.release_date").alias("release_date"))
            deletes = resolved.where(~F.col("info.found")).select("tconst")
            table.merge(batch_id, upserts=upserts, deletes=deletes)
        finally:
            resolved.unpersist()

    return _start(latest, root, "release_dates", apply_batch, available_now)


def current_release_dates(spark: SparkSession, root: str, titles: DataFrame) -> DataFrame:
    """The kept release dates of catalogue titles: answers for unknown tconsts are left out."""
    return release_date_table(spark, root).read().join(titles.select("tconst"), "tconst", "left_semi")


def merge_ratings(spark: SparkSession, catalog: str, ratings: DataFrame, stream: str, batch_id: int, attempts: int = 5) -> bool:
    """Overwrite the ratings of titles in the catalogue written at ``catalog``; False if the batch was applied before.

    ``ratings`` has one row per tconst. Only the buckets of the titles table that hold one of them are written again, and published
    together with the batch id of this ``stream``. If another writer publishes a version in the meantime, the merge starts over
    from that one, so neither change is lost.
    """
    applied = f"batch of {stream}"
    for attempt in range(attempts):
        store = CatalogStore(spark, catalog)
        version = store.versions()[-1]
        meta = store.meta(version)
        if batch_id <= meta.get(applied, -1):
            return False
        schema, entries = store.schemas(version)["titles"], store.entries("titles", version)
        bucket = bucket_of(["tconst"], store.buckets)
        touched = [b for (b,) in ratings.select(bucket).distinct().collect()]  # at most a small number for each bucket
        old = {entry_name("titles", b): entries[entry_name("titles", b)] for b in touched if entry_name("titles", b) in entries}
        merged = update_from(store.read_staged(old, schema), ratings, "tconst", ["rating"]).select(*schema.names)
        _, written = store.stage("titles", merged, ["tconst"], only=touched, dealt=True) if old else ("", {})
        try:
            store.commit(written, meta={**meta, applied: batch_id}, based_on=version)
            return True
        except OutdatedError:
            if attempt == attempts - 1:
                raise
    return False


def stream_rating_updates(spark: SparkSession, source: str, catalog: str, root: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Merge ratings arriving as stored dump rows under ``source`` into the titles table of the catalogue at ``catalog``.

    Per tconst the arrived row with the greatest (average_rating, num_votes) raw text wins, and its validated
    rating overwrites the title's rating; rows of unknown tconsts change nothing.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DUMP_COLUMNS["title_ratings"]])
    rows = decode_dump(_source(spark, source, schema, max_files), "title_ratings")
    best = (rows.where(F.col("tconst").isNotNull()).groupBy("tconst")
            .agg(F.max(F.struct("average_rating", "num_votes")).alias("best")))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ratings = batch.select("tconst", safe_decimal(F.col("best.average_rating")).alias("rating")).persist()
        try:
            merge_ratings(batch.sparkSession, catalog, ratings, root.rstrip("/"), batch_id)
        finally:
            ratings.unpersist()

    return _start(best, root, "rating_updates", apply_batch, available_now)


def award_summary_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root.rstrip('/')}/table", ["nconst", "award_name"], AWARD_SUMMARY_SCHEMA)


def stream_award_summary(spark: SparkSession, source: str, schema: T.StructType, root: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep per (nconst, award_name) nominations, wins and year range as award rows arrive.

    Every arriving row counts, repeats included; wins are rows whose is_winner is exactly 'True'.
    """
    table = award_summary_table(spark, root)
    rows = _source(spark, source, schema, max_files)
    summary = rows.groupBy("nconst", "award_name").agg(
        F.count(F.lit(1)).alias("nominations"),
        F.count(F.when(F.col("is_winner") == F.lit("True"), F.lit(1))).alias("wins"),
        F.min("issued_year").cast("int").alias("first_year"),
        F.max("issued_year").cast("int").alias("last_year"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, upserts=batch.select(*[f.name for f in AWARD_SUMMARY_SCHEMA.fields]))

    return _start(summary, root, "award_summary", apply_batch, available_now)
