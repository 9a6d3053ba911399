"""A written catalogue: Parquet tables in hash buckets plus numbered manifests that name the files.

Each table is stored in ``buckets`` hash buckets of its key (of the whole row for tables without
a key), so a change rewrites only the buckets it touches and every other file stays as it was.
Files are written to fresh folders first. A change becomes visible only when a new manifest is
created, so a job that stops half way leaves the previous catalogue in place and a rerun yields the
same tables, never partial ones. Several tables change together or not at all.

Layout under ``root``::

    tables/<table>/<write id>/_bucket=<b>/part-*.parquet
    manifests/<n>.json   {"tables": {"<table>#<b>": "tables/<table>/<write id>/_bucket=<b>", ...},
                          "schemas": {"<table>": <schema json>}, "meta": {...}}

The number of buckets comes from ``spark.filmlake.tableBuckets`` (default 16); on a large cluster
it should grow with the data so that a bucket stays a few files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
BUCKETS_SETTING = "spark.filmlake.tableBuckets"
DEFAULT_BUCKETS = 16
#: The bucket of rows that are written with a table but don't belong to it.
ASIDE = -1
#: Shuffle partitions that one task writes where rows aren't dealt out by bucket, as each task writes a file for each bucket.
PARTITIONS_PER_WRITER = 8


def bucket_of(columns: list[str], buckets: int) -> Column:
    """The bucket of a row: a 64-bit hash of ``columns`` modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def entry_name(name: str, bucket: int) -> str:
    return f"{name}#{bucket:05d}"


class OutdatedError(RuntimeError):
    """Another writer published a version since the one a change is based on."""


class CatalogStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm
        # The number of buckets is fixed by the first write: entries of another number wouldn't match.
        self.buckets = (self._read_manifest(None).get("buckets") or buckets
                        or int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))))

    # --- manifests -------------------------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.root}/manifests"

    def versions(self) -> list[int]:
        folder = self._Path(self._manifest_dir())
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                found.append(int(name[:-5]))
        return sorted(found)

    def _read_manifest(self, version: int | None) -> dict:
        versions = self.versions()
        if not versions:
            return {"tables": {}, "schemas": {}, "meta": {}}
        version = versions[-1] if version is None else version
        stream = self._fs.open(self._Path(f"{self._manifest_dir()}/{version}.json"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def manifest(self, version: int | None = None) -> dict[str, str]:
        """Entry name to absolute folder, for ``version`` or the latest; empty when nothing is written."""
        return {name: f"{self.root}/{rel}" for name, rel in self._read_manifest(version)["tables"].items()}

    def meta(self, version: int | None = None) -> dict:
        """Values published with a version, such as the last stream batch applied."""
        return self._read_manifest(version).get("meta", {})

    def schemas(self, version: int | None = None) -> dict[str, T.StructType]:
        return {name: T.StructType.fromJson(json.loads(text))
                for name, text in self._read_manifest(version).get("schemas", {}).items()}

    def commit(self, changed: dict[str, str], removed: list[str] | tuple[str, ...] = (),
               meta: dict | None = None, schemas: dict[str, T.StructType] | None = None,
               based_on: int | None = None) -> int:
        """Publish a new version in which ``changed`` entries point at their new folders and
        ``removed`` entries are gone; ``meta`` replaces the published values when given, and
        ``schemas`` adds or replaces table schemas. With ``based_on`` the change is refused with an
        :class:`OutdatedError` when that isn't the latest version any more."""
        versions = self.versions()
        if based_on is not None and versions[-1:] != [based_on]:
            raise OutdatedError(f"{self.root} has changed since version {based_on}")
        previous = self._read_manifest(versions[-1] if versions else None)
        current = dict(previous["tables"])
        current.update({name: path[len(self.root) + 1:] for name, path in changed.items()})
        for name in removed:
            current.pop(name, None)
        known = dict(previous.get("schemas", {}))
        known.update({name: schema.json() for name, schema in (schemas or {}).items()})
        version = (versions[-1] + 1) if versions else 1
        body = json.dumps({"tables": current, "schemas": known, "buckets": self.buckets,
                           "meta": previous.get("meta", {}) if meta is None else meta},
                          sort_keys=True).encode("utf-8")
        tmp = self._Path(f"{self._manifest_dir()}/.{version}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(f"{self._manifest_dir()}/{version}.json")):
            self._fs.delete(tmp, False)
            raise OutdatedError(f"another writer published version {version} of {self.root}")
        return version

    # --- bucketed tables ---------------------------------------------------------------------

    def entries(self, name: str, version: int | None = None) -> dict[str, str]:
        """The bucket entries of table ``name`` and their folders."""
        return {e: p for e, p in self.manifest(version).items() if e.split("#", 1)[0] == name}

    def new_folder(self, name: str) -> str:
        """A fresh folder for something to publish under ``name``."""
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def stage(self, name: str, df: DataFrame, bucket_columns: list[str],
              only: list[int] | None = None, aside: Column | None = None, dealt: bool = False) -> tuple[str, dict[str, str]]:
        """Write ``df`` in buckets of ``bucket_columns`` to a new folder; invisible until committed.

        With ``only`` just those buckets are written. Rows for which ``aside`` holds are written apart, where
        :meth:`read_aside` finds them, and never become part of the table. Returns the folder and the entry of each
        bucket that received rows. The rebalance hint lets adaptive execution split a large bucket
        over several files and merge small ones. It shuffles all rows, so it is left out when a join or grouping has
        ``dealt`` them out already: then each task writes a file for each bucket, and few tasks write.
        """
        folder = self.new_folder(name)
        rows = df.withColumn(BUCKET, bucket_of(bucket_columns, self.buckets))
        if aside is not None:
            rows = rows.withColumn(BUCKET, F.when(aside, F.lit(ASIDE)).otherwise(F.col(BUCKET)))
        if only is not None:
            rows = rows.where(F.col(BUCKET).isin(*only))
        (rows.coalesce(self._writers()) if dealt else rows.hint("rebalance", BUCKET)).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        written = {}
        for b in (only if only is not None else range(self.buckets)):
            path = f"{folder}/{BUCKET}={b}"
            if self.exists(path):
                written[entry_name(name, b)] = path
        return folder, written

    def _writers(self) -> int:
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(self.spark.sparkContext.defaultParallelism, partitions // PARTITIONS_PER_WRITER)

    def read_staged(self, written: dict[str, str], schema: T.StructType) -> DataFrame:
        """Staged buckets as a table, whether or not they are published."""
        return self._read(sorted(written.values()), schema)

    def read_aside(self, folder: str, schema: T.StructType) -> DataFrame:
        """The rows that were written apart when ``folder`` was staged."""
        path = f"{folder}/{BUCKET}={ASIDE}"
        return self._read([path] if self.exists(path) else [], schema)

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish_tables(self, staged: dict[str, dict[str, str]], schemas: dict[str, T.StructType],
                       partial: bool = False) -> int:
        """Publish staged tables together. A full table replaces every old bucket entry; with
        ``partial`` only the buckets named in ``staged`` are replaced."""
        removed = []
        if not partial:
            for name, written in staged.items():
                removed += [e for e in self.entries(name) if e not in written]
        changed = {e: p for written in staged.values() for e, p in written.items()}
        return self.commit(changed, removed=removed, schemas=schemas)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def discard(self, paths: list[str]) -> None:
        """Remove folders this job staged and will not commit."""
        for path in paths:
            self._fs.delete(self._Path(path), True)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        schemas = self.schemas(version)
        if name not in schemas:
            raise KeyError(f"table '{name}' is not in the catalogue at {self.root}")
        return self.read_staged(self.entries(name, version), schemas[name])

    def read_all(self, version: int | None = None) -> dict[str, DataFrame]:
        return {name: self.read(name, version) for name in self.schemas(version)}
