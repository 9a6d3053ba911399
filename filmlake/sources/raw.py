"""The raw inputs of a catalogue load, read lazily from one folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmlake.schemas import AWARD_CSV_COLUMNS, DUMP_COLUMNS, SIDE_INPUTS
from filmlake.session import session_for
from filmlake.sources.dumps import decode_dump, encode_dump_lines, read_dump_fields
from filmlake.sources.files import read_csv, write_csv


ROWS_PER_FILE = 500_000


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's own file systems have ``path``, whatever store it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """The size of the raw input tables in ``folder``, as stored."""
    total = 0
    for name in list(DUMP_COLUMNS) + SIDE_INPUTS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(path):
            total += store.getContentSummary(path).getLength()
    return total


def session_for_folder(spark: SparkSession, folder: str) -> SparkSession:
    """``spark``, or a session with as many shuffle partitions as the raw input tables in ``folder`` ask for."""
    return session_for(spark, stored_bytes(spark, folder))


class MissingInputError(RuntimeError):
    """An input table a job needs is not present."""

    def __init__(self, name: str, where: str = ""):
        super().__init__(f"missing input table '{name}'" + (f" in {where}" if where else ""))
        self.name = name


class RawTables:
    """Named raw inputs. Dumps come back decoded, with their header rows dropped.

    ``tables`` maps a name to a DataFrame of stored dump text (string columns, ``\\N`` tokens) or of a
    side input. Use :meth:`from_folder` to read ``<folder>/<name>.parquet`` files.
    """

    def __init__(self, tables: dict[str, DataFrame], where: str = ""):
        self._tables = dict(tables)
        self.where = where

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RawTables:
        tables = {}
        for name in list(DUMP_COLUMNS) + SIDE_INPUTS:
            path = f"{folder.rstrip('/')}/{name}.parquet"
            if _exists(spark, path):
                tables[name] = _LazyParquet(spark, path)
        return cls(tables, where=folder)

    @classmethod
    def from_text(cls, spark: SparkSession, folder: str) -> RawTables:
        """Text files as the dumps and the crawlers write them: ``<folder>/<dump name>.tsv`` for the seven dumps and
        ``<folder>/award_records.csv``, all read by position."""
        folder = folder.rstrip("/")
        tables = {name: read_dump_fields(spark, f"{folder}/{name}.tsv", columns) for name, columns in DUMP_COLUMNS.items()}
        tables["award_records"] = read_csv(spark, f"{folder}/award_records.csv", AWARD_CSV_COLUMNS)
        return cls(tables, where=folder)

    def write_text(self, folder: str) -> None:
        """Write the files that :meth:`from_text` reads. Further columns of the award records are left out.

        Dumps are compressed, as they are delivered. One task reads a compressed file, so none holds more than ``ROWS_PER_FILE`` lines.
        """
        folder = folder.rstrip("/")
        for name, columns in DUMP_COLUMNS.items():
            lines = encode_dump_lines(self.stored(name), columns).write.option("maxRecordsPerFile", ROWS_PER_FILE)
            lines.text(f"{folder}/{name}.tsv", compression="gzip")
        write_csv(self.stored("award_records").select(*AWARD_CSV_COLUMNS), f"{folder}/award_records.csv")

    def has(self, name: str) -> bool:
        return name in self._tables

    def stored(self, name: str) -> DataFrame:
        """The table as stored, before any dump rule."""
        if name not in self._tables:
            raise MissingInputError(name, self.where)
        table = self._tables[name]
        return table.load() if isinstance(table, _LazyParquet) else table

    def dump(self, name: str) -> DataFrame:
        """A dump after the dump rules: header row dropped, null tokens and escapes decoded."""
        return decode_dump(self.stored(name), name)

    def replace(self, **tables: DataFrame) -> RawTables:
        merged = dict(self._tables)
        merged.update(tables)
        return RawTables(merged, self.where)

    @cached_property
    def names(self) -> list[str]:
        return sorted(self._tables)


class _LazyParquet:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._df: DataFrame | None = None

    def load(self) -> DataFrame:
        if self._df is None:
            self._df = self.spark.read.parquet(self.path)
        return self._df
