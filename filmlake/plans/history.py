"""The history of titles over successive releases of the dumps.

A version of a title lasts from the first release that had it to the last. Versions of the latest release have no
end yet, so a title that a new release doesn't change is not written again. Each release is one published version of the
history, with its number, so that a release is added as a whole or not at all, and only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from filmlake.plans.dump_checks import changed_rows
from filmlake.sources.catalog_store import CatalogStore, bucket_of, entry_name

TITLES, RELEASE, KEY = "title_versions", "release", "tconst"
FIRST, LAST = "first_release", "last_release"


def add_release(spark: SparkSession, root: str, records: DataFrame, release: int) -> bool:
    """Add the titles of the next release to the history at ``root``; False if it was added before.

    ``records`` has one row per tconst; rows without one are left out. Releases are numbered from 1 without gaps. Only
    buckets with an added, removed or changed title are written again.
    """
    store = CatalogStore(spark, root)
    versions = store.versions()
    latest = store.meta().get(RELEASE, 0)
    if release <= latest:
        return False
    if release != latest + 1:
        raise ValueError(f"release {release} can't follow release {latest}")
    columns = [c for c in records.columns if c != KEY]
    schema = StructType([records.schema[KEY], StructField(FIRST, IntegerType()), StructField(LAST, IntegerType()), *[records.schema[c] for c in columns]])
    known = store.read(TITLES) if versions else spark.createDataFrame([], schema)
    bucket = bucket_of([KEY], store.buckets)
    changes = changed_rows(known.where(F.col(LAST).isNull()).select(KEY, *columns), records, KEY).select(KEY, "change", bucket.alias("b")).persist()
    try:
        touched = sorted(b for (b,) in changes.select("b").distinct().collect())  # one small number for each bucket at most
        entries = store.entries(TITLES) if versions else {}
        old = store.read_staged({e: entries[e] for b in touched if (e := entry_name(TITLES, b)) in entries}, schema)
        ended = changes.where(F.col("change") != "added").select(KEY, F.lit(latest).alias("_end"))
        kept = old.join(ended, KEY, "left").withColumn(LAST, F.coalesce(LAST, "_end")).select(*schema.names)
        begun = changes.where(F.col("change") != "removed").select(KEY)
        new = records.join(begun, KEY, "left_semi").withColumn(FIRST, F.lit(release)).withColumn(LAST, F.lit(None).cast("int"))
        written = store.stage(TITLES, kept.unionByName(new.select(*schema.names)), [KEY], only=touched)[1] if touched else {}
        store.commit(written, schemas={TITLES: schema}, meta={RELEASE: release}, based_on=versions[-1] if versions else None)
    finally:
        changes.unpersist()
    return True


def title_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of a title: tconst, first_release, last_release and the record."""
    store = CatalogStore(spark, root)
    return store.read(TITLES).withColumn(LAST, F.coalesce(LAST, F.lit(store.meta()[RELEASE])))


def titles_as_of(spark: SparkSession, root: str, release: int) -> DataFrame:
    """The titles exactly as a past release had them."""
    return title_history(spark, root).where(F.lit(release).between(F.col(FIRST), F.col(LAST))).drop(FIRST, LAST)
