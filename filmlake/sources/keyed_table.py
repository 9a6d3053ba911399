"""A Parquet table kept by key and changed in place by merges, one hash bucket at a time.

Rows live in ``buckets`` hash buckets of their key. A merge rewrites only the buckets its changed
keys fall in and publishes them through a :class:`CatalogStore` manifest, which also records the
last stream batch applied. Replaying a batch that was already published changes nothing, so a
stream restarted from its checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.sources.catalog_store import BUCKET, CatalogStore


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.store = CatalogStore(spark, self.root, buckets)
        self.buckets = self.store.buckets

    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _name(self, bucket: int) -> str:
        return f"bucket-{bucket:05d}"

    def read(self) -> DataFrame:
        paths = sorted(self.store.manifest().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def last_batch(self) -> int:
        return int(self.store.meta().get("batch_id", -1))

    def is_written(self) -> bool:
        return bool(self.store.versions())

    def merge(self, batch_id: int, upserts: DataFrame | None = None, deletes: DataFrame | None = None,
              updates: DataFrame | None = None) -> bool:
        """Apply one batch of changes and publish it; returns False when the batch was applied before.

        ``upserts`` are whole rows that replace or add the row of their key; ``deletes`` are keys whose
        rows go; ``updates`` are keys with some columns that overwrite those columns of existing rows
        only (keys not in the table change nothing). Each frame holds at most one row per key.
        """
        if batch_id <= self.last_batch():
            return False
        cols = [f.name for f in self.schema.fields]
        touched_keys = []
        if upserts is not None:
            touched_keys.append(upserts.select(*self.keys))
        if deletes is not None:
            touched_keys.append(deletes.select(*self.keys))
        if updates is not None:
            touched_keys.append(updates.select(*self.keys))
        if not touched_keys:
            self.store.commit({}, meta={"batch_id": batch_id})
            return True
        changed = touched_keys[0]
        for more in touched_keys[1:]:
            changed = changed.unionByName(more)
        changed = changed.withColumn(BUCKET, self._bucket_of()).persist()
        try:
            # At most ``buckets`` small values reach the driver.
            touched = sorted(r[0] for r in changed.select(BUCKET).distinct().collect())
            current = self.store.manifest()
            old_paths = [current[self._name(b)] for b in touched if self._name(b) in current]
            old = (self.spark.read.schema(self.schema).parquet(*old_paths) if old_paths
                   else self.spark.createDataFrame([], self.schema))
            rows = old
            if updates is not None:
                upd_cols = [c for c in updates.columns if c not in self.keys]
                src = updates.select(*self.keys, F.lit(True).alias("_hit"),
                                     *[F.col(c).alias(f"_new_{c}") for c in upd_cols])
                rows = rows.join(src, self.keys, "left").select(*[
                    F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in upd_cols
                    else F.col(c) for c in cols])
            gone = None
            if upserts is not None:
                gone = upserts.select(*self.keys)
            if deletes is not None:
                gone = deletes.select(*self.keys) if gone is None else gone.unionByName(deletes.select(*self.keys))
            if gone is not None:
                rows = rows.join(gone, self.keys, "left_anti")
            if upserts is not None:
                rows = rows.unionByName(upserts.select(*cols))
            folder = f"{self.root}/tables/merge-{batch_id}-{uuid.uuid4().hex}"
            (rows.withColumn(BUCKET, self._bucket_of()).hint("rebalance", BUCKET)
             .write.mode("errorifexists").partitionBy(BUCKET).parquet(folder))
            written = {self._name(b): f"{folder}/{BUCKET}={b}" for b in touched
                       if self.store.exists(f"{folder}/{BUCKET}={b}")}
            emptied = [self._name(b) for b in touched if self._name(b) not in written]
            self.store.commit(written, removed=emptied, meta={"batch_id": batch_id})
            return True
        finally:
            changed.unpersist()

    def initialise(self, rows: DataFrame) -> None:
        """Write the table's first version from ``rows`` when nothing is written yet."""
        if self.is_written():
            return
        cols = [f.name for f in self.schema.fields]
        folder = f"{self.root}/tables/initial-{uuid.uuid4().hex}"
        (rows.select(*cols).withColumn(BUCKET, self._bucket_of()).hint("rebalance", BUCKET)
         .write.mode("errorifexists").partitionBy(BUCKET).parquet(folder))
        written = {self._name(b): f"{folder}/{BUCKET}={b}" for b in range(self.buckets)
                   if self.store.exists(f"{folder}/{BUCKET}={b}")}
        self.store.commit(written, meta={"batch_id": -1})
