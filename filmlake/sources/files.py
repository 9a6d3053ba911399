"""CSV sources and sinks, and plain table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A null marker that never occurs in data: with it, an unquoted empty CSV field reads as NULL while
# a quoted empty field reads as an empty string.
_NO_NULL_MARKER = "\u0001"


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read quoted CSV with a header line by position, all columns as text.

    An unquoted empty field is NULL and ``""`` is an empty string; doubled quotes escape a quote.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("escape", '"')
            .option("nullValue", _NO_NULL_MARKER)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path))


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None) -> None:
    """Write rows as CSV with one header line per file, replacing earlier output at ``path``."""
    if header_names is not None:
        df = df.toDF(*header_names)
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str) -> None:
    """Full refresh of one table stored as Parquet."""
    df.write.mode("overwrite").parquet(path)
