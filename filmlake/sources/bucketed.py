"""Tables laid out by a key once, so that later joins and groupings on that key don't shuffle them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_bucketed(df: DataFrame, path: str, column: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in Spark's own buckets of ``column`` and read it back.

    Each bucket is one sorted file. The number of buckets is that of the session's shuffle partitions unless
    given, so that the other side of a join is dealt out to match. All rows of one key are in one bucket: choose a
    column whose values don't repeat without bound.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"laid_out_{uuid.uuid4().hex}"
    (df.repartition(buckets, F.col(column)).write.bucketBy(buckets, column).sortBy(column)
     .format("parquet").option("path", path).saveAsTable(name))
    return _opened(df.sparkSession, name)


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, column: str, buckets: int) -> DataFrame:
    """A table that :func:`write_bucketed` wrote to ``path``, in this or another session."""
    name = f"laid_out_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{column}`) SORTED BY (`{column}`) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return _opened(spark, name)


def _opened(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name``, whose entry in the session's catalogue isn't needed once it is resolved. Its files stay."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
