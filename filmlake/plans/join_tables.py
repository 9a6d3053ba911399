"""The catalogue stored for reports: tables that are joined on their key lie in buckets of it.

The catalogue store keeps versions and changes single buckets, but Spark doesn't know its layout and shuffles both
sides of each join. Reports that run often can read this copy instead, where the shuffle was done once at writing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filmlake.sources.bucketed import read_bucketed, write_bucketed

#: Tables in buckets and their column. Credits, awards and other titles stay plain: a title or person can have very many.
JOIN_COLUMNS = {"titles": "tconst", "title_genres": "tconst", "directors": "tconst", "writers": "tconst",
                "people": "nconst", "person_professions": "nconst", "person_known_for": "nconst"}
_LAYOUT = "table_name string, row_schema string, join_column string, buckets int"


def write_join_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], buckets: int | None = None) -> None:
    """Write ``tables`` under the new folder ``root``. Nothing can be opened there until all of them are written.

    ``buckets`` should be the number of shuffle partitions that the reports will run with, which is the default.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = []
    for name, df in tables.items():
        column = JOIN_COLUMNS.get(name)
        if column:
            write_bucketed(df, f"{root}/{name}", column, buckets)
        else:
            df.write.parquet(f"{root}/{name}")
        layout.append((name, df.schema.json(), column, buckets if column else None))
    spark.createDataFrame(layout, _LAYOUT).coalesce(1).write.parquet(f"{root}/layout")


def open_join_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that :func:`write_join_tables` wrote to ``root``, in this or an earlier session."""
    tables = {}
    for row in spark.read.schema(_LAYOUT).parquet(f"{root}/layout").collect():
        schema, path = T.StructType.fromJson(json.loads(row["row_schema"])), f"{root}/{row['table_name']}"
        tables[row["table_name"]] = (read_bucketed(spark, path, schema, row["join_column"], row["buckets"])
                                     if row["join_column"] else spark.read.schema(schema).parquet(path))
    return tables
