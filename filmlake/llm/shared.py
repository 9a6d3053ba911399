"""Reading text tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared working folder and read back, so that later steps neither repeat its
    work nor depend on the executors that did it. Meant for narrow tables, not for texts.

    A written table is read in as few tasks as its size needs, and only the columns in use. As its size is known,
    Spark broadcasts it in joins when it is small and shuffles it otherwise.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no such column, whatever its case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
