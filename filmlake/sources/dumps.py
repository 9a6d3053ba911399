"""Dump sources: text dumps read by position, and dumps already stored column by column.

A dump writes ``\\N`` for a missing value, escapes backslash, tab, newline and carriage return with a
backslash, and may carry its header line as an ordinary row. Both readers apply the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import decode_dump_sql
from filmlake.schemas import DUMP_COLUMNS, DUMP_HEADER_LABELS


def read_dump_fields(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The fields of a tab-separated dump as they are stored, by position; a header line is a row, too.

    Lines end with a newline only, so a carriage return belongs to its field. A line with too few or too
    many fields fails the read, whichever columns are used later: the field count is checked in a
    filter, which column pruning never removes.
    """
    n = len(columns)
    parts = F.split(F.col("value"), "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(path).select(parts.alias("fields"))
    checked = lines.where(
        F.when(F.size("fields") == n, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"dump line must have {n} fields, found "),
                                   F.size("fields").cast("string"))))
    )
    return checked.selectExpr(*[f"fields[{i}] AS `{name}`" for i, name in enumerate(columns)])


def read_dump(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """:func:`read_dump_fields` with null tokens and escapes decoded."""
    return decode_columns(read_dump_fields(spark, path, columns), columns)


def decode_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` after the dump field rules, in that order, built as one projection."""
    return df.selectExpr(*[f"{decode_dump_sql(c)} AS `{c}`" for c in columns])


def decode_dump(df: DataFrame, name: str, drop_header: bool = True) -> DataFrame:
    """Apply the dump rules to a dump stored as string columns named as in ``DUMP_COLUMNS``."""
    columns = DUMP_COLUMNS[name]
    if drop_header:
        df = drop_header_row(df, columns[0], DUMP_HEADER_LABELS[name])
    return decode_columns(df, columns)


def drop_header_row(df: DataFrame, column: str, label: str) -> DataFrame:
    """Remove every row whose key equals the header label; NULL keys stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(label)))


def encode_dump_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """The inverse of the reader for stored dump text: fields joined by tabs, NULL as the token.

    A tab, newline or carriage return inside a field is written as its escape.
    """
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name), F.lit("\\N"))
        for char, escape in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(char), F.lit(escape))
        return text

    return df.select(F.concat_ws("\t", *[field(c) for c in columns]).alias("value"))
